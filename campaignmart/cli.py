"""The jobs as commands for a scheduler. Each exits with 0 for success and 1 for failure."""

import logging
from argparse import Action, ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial

from campaignmart.domain import CONSENT_GIVEN, DEFAULT_SEED, LISTED_PRODUCTS
from campaignmart.errors import DataError
from campaignmart.plans.consent.delivery import EXPORT_PREFIX
from campaignmart.plans.consent.extract import ACTIVITY
from campaignmart.plans.consent.feed import run_consent_feed
from campaignmart.plans.consent.history import HISTORY_TABLE, erase_withdrawn
from campaignmart.plans.consent.reconcile import reconcile_deliveries
from campaignmart.plans.cycle import run_cycle
from campaignmart.plans.enrichment.backfill import (
    backfill_enrichment,
    catch_up_late_responses,
)
from campaignmart.plans.enrichment.weekly import enrich_week
from campaignmart.plans.responses.ingest import STAGING_TABLE, ingest_response_files
from campaignmart.plans.responses.maintenance import (
    append_arrivals,
    insert_new_responses,
)
from campaignmart.plans.sampling.weekly import catch_up, sample_week
from campaignmart.plans.tiers.family import repair_family
from campaignmart.plans.tiers.repair import (
    MOBILE_LINE_PATTERN,
    backfill_tiers,
    quarantine_unreadable,
    repair_snapshot,
)
from campaignmart.session import build_session
from campaignmart.sources.audit import run_with_exit_code
from campaignmart.sources.sinks import compact, create_table_as
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse
from campaignmart.streaming import consent, responses, snapshots
from campaignmart.streaming.runtime import StreamOptions

STREAMS = {
    "tier-repair": snapshots.start_tier_repair,
    "enrichment": responses.start_enrichment,
    "stratum-counts": responses.start_stratum_counts,
    "stratum-sample": responses.start_stratum_sample,
    "weekly-conversion": responses.start_weekly_conversion,
    "consent-feed": consent.start_consent_feed,
    "consent-state": consent.start_consent_state,
    "call-matching": consent.start_call_matching,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return its exit code."""
    logging.basicConfig(level=logging.WARNING)
    options = vars(build_parser().parse_args(argv))
    spark = build_session(f"campaignmart {options.pop('command')}")
    warehouse = Warehouse(spark, options.pop("warehouse"))
    store = Store(spark, options.pop("store"))
    return run_with_exit_code(partial(options.pop("job"), warehouse, store, **options))


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job. Subcommand options are passed to the job as keyword arguments."""
    parser = ArgumentParser(prog="campaignmart", description=__doc__)
    parser.add_argument("--warehouse", required=True, help="folder of the input tables")
    parser.add_argument(
        "--store",
        required=True,
        help="folder of the published tables, state and audit trail",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    date_arg = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    flag_arg = {"action": "store_true"}
    option_specs = {
        "--snapshot-date": {**date_arg, "required": True},
        "--dates": {**date_arg, "nargs": "+", "required": True},
        "--weeks": {
            **date_arg,
            "nargs": "+",
            "help": "the weeks' Sundays; all weeks by default",
        },
        "--until": {**date_arg, "required": True, "help": "the cursor date to stop at"},
        "--line-pattern": {
            "default": MOBILE_LINE_PATTERN,
            "help": "LIKE pattern of the mobile product lines",
        },
        "--products": {
            "nargs": "+",
            "default": LISTED_PRODUCTS,
            "help": "all listed products by default",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(),
            "help": "repeat it to restart a run",
        },
        "--run-id": {"help": "repeat it to restart a run"},
        "--seed": {"type": int, "default": DEFAULT_SEED},
        "--n-weeks": {
            "type": int,
            "default": 1,
            "help": "how many weeks to run in a row",
        },
        "--conditions": {
            **_key_value_option(int, "RULE_KEY=SQL"),
            "help": "use these conditions in place of the rule table's",
        },
        "--tables": {
            **_key_value_option(date.fromisoformat, "YYYY-MM-DD=PATH"),
            "required": True,
        },
        "--landing-folder": {
            "help": "where new Parquet files arrive; the warehouse's table by default"
        },
        "--export-folder": {"required": True},
        "--outcome-code": {
            "default": CONSENT_GIVEN,
            "help": "the call outcome to extract",
        },
        "--activity": {
            "default": ACTIVITY,
            "help": "the activity under which the partner books the contacts",
        },
        "--prefix": {"default": EXPORT_PREFIX, "help": "how the export's name starts"},
        "--unquoted": {
            **flag_arg,
            "help": "quote nothing, and hold back rows with a comma or line break",
        },
        "--as-of-run-time": {
            **flag_arg,
            "help": "leave out calls made at or after the run time",
        },
        "--log-draws": {
            **flag_arg,
            "help": "record for every stratum row whether it was barred or drawn",
        },
        "--paths": {
            "nargs": "+",
            "required": True,
            "help": "delimited files, or folders of them",
        },
        "--replace": {**flag_arg, "help": "replace the table if it exists"},
        "--strict": {**flag_arg, "help": "fail if any row is rejected"},
        "--single-file": {
            **flag_arg,
            "help": "export one file instead of a folder of parts",
        },
        "--share-exclusions": {
            **flag_arg,
            "help": "keep one exclusion list for all products",
        },
        "--last-rate-wins": {**flag_arg, "help": "use the legacy quotas"},
        "--stop-before-sampling": flag_arg,
        "--interval": {
            "help": "keep running, with a batch at each interval, such as '5 minutes'"
        },
        "--files-per-batch": {"type": int, "default": StreamOptions.files_per_batch},
        "--partitions": {
            "nargs": "+",
            "default": (),
            "help": "values of the first partition column; all by default",
        },
        "name": {"choices": STREAMS},
        "table": {},
    }

    def add_command(
        name: str, job: Callable[..., object], summary: str, *option_names: str
    ) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for option in option_names:
            subparser.add_argument(option, **option_specs[option])

    weekly_args = ("--products", "--run-time")
    sampling_args = (
        *weekly_args,
        "--seed",
        "--conditions",
        "--share-exclusions",
        "--last-rate-wins",
    )
    feed_args = (
        "--single-file",
        "--outcome-code",
        "--activity",
        "--prefix",
        "--unquoted",
        "--as-of-run-time",
    )
    add_command(
        "repair-tiers",
        repair_snapshot,
        "repair one snapshot",
        "--snapshot-date",
        "--line-pattern",
        "--replace",
    )
    add_command(
        "backfill-tiers",
        backfill_tiers,
        "repair many snapshots",
        "--dates",
        "--line-pattern",
        "--run-id",
    )
    add_command(
        "repair-family",
        _repair_family,
        "repair a family of dated tables",
        "--tables",
        "--line-pattern",
    )
    add_command(
        "check-tiers",
        quarantine_unreadable,
        "quarantine rows with an unreadable allowance",
        "--strict",
    )
    add_command(
        "enrich",
        enrich_week,
        "enrich the due week and merge the broadband group back",
        *weekly_args,
    )
    add_command(
        "backfill-enrichment", backfill_enrichment, "rebuild enriched weeks", "--weeks"
    )
    add_command(
        "enrich-late",
        catch_up_late_responses,
        "enrich the responses that missed their run",
    )
    add_command(
        "sample", sample_week, "sample the due week", *sampling_args, "--log-draws"
    )
    add_command(
        "catch-up", catch_up, "sample week after week", *sampling_args, "--until"
    )
    add_command(
        "cycle",
        run_cycle,
        "enrich, then sample",
        *sampling_args,
        "--log-draws",
        "--n-weeks",
        "--stop-before-sampling",
    )
    add_command(
        "consent-feed",
        run_consent_feed,
        "deliver the feed",
        "--run-time",
        "--export-folder",
        *feed_args,
    )
    add_command(
        "reconcile-feed",
        _reconcile_feed,
        "compare the delivered lines with the feed history",
    )
    add_command(
        "erase-withdrawn",
        erase_withdrawn,
        "take withdrawn contacts out of the feed history",
    )
    add_command(
        "ingest",
        ingest_response_files,
        "stage response extracts",
        "--paths",
        "--run-time",
    )
    add_command(
        "insert-staged",
        _insert_staged,
        "add the staged responses with a new key to the stored table",
    )
    add_command(
        "load-responses",
        append_arrivals,
        "load each new response file once",
        "--landing-folder",
    )
    add_command(
        "stream",
        _run_stream,
        "run a streaming job",
        "name",
        "--interval",
        "--files-per-batch",
    )
    add_command(
        "compact",
        _compact,
        "rewrite a stored table into large files",
        "table",
        "--partitions",
    )
    add_command(
        "retired",
        _print_retired_folders,
        "list a stored table's folders that can be reclaimed",
        "table",
    )
    return parser


class _StoreDictAction(Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, dict(values))


def _key_value_option(key_type: Callable[[str], object], metavar: str) -> dict:
    """Return ``add_argument`` kwargs for an option that parses ``key=value`` pairs into a dict."""

    def parse_pair(argument: str) -> tuple[object, str]:
        key, value = argument.split("=", 1)
        return key_type(key), value

    return {
        "nargs": "+",
        "type": parse_pair,
        "action": _StoreDictAction,
        "metavar": metavar,
    }


def _repair_family(
    warehouse: Warehouse, store: Store, tables: Mapping[date, str], line_pattern: str
) -> None:
    if errors := repair_family(
        store, tables, warehouse.table("promotions"), line_pattern
    ):
        raise DataError(
            "; ".join(
                f"{day} ({tables[day]}) failed: {error}"
                for day, error in errors.items()
            )
        )


def _reconcile_feed(warehouse: Warehouse, store: Store) -> None:
    history_df = (
        store.read(HISTORY_TABLE)
        if store.has(HISTORY_TABLE)
        else warehouse.table(HISTORY_TABLE)
    )
    report_df = reconcile_deliveries(
        store, warehouse.table("delivered_lines"), history_df
    )
    create_table_as(store, "delivery_report", report_df, replace=True)


def _run_stream(
    warehouse: Warehouse,
    store: Store,
    name: str,
    interval: str | None,
    files_per_batch: int,
) -> None:
    STREAMS[name](
        warehouse, store, StreamOptions(files_per_batch, interval)
    ).awaitTermination()


def _insert_staged(_: Warehouse, store: Store) -> None:
    insert_new_responses(store, store.read(STAGING_TABLE))


def _compact(_: Warehouse, store: Store, table: str, partitions: Sequence[str]) -> None:
    compact(store, table, partitions)


def _print_retired_folders(_: Warehouse, store: Store, table: str) -> None:
    for folder in store.retired_folders(table):
        print(folder)
