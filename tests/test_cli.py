"""Tests for the command-line interface."""

import inspect
from datetime import date, datetime

import pytest

from campaignmart.cli import build_parser, main
from campaignmart.plans.weeks import get_stored_cursor
from campaignmart.sources.audit import read_audit
from campaignmart.sources.literals import create_literal_df
from tests.support.results import to_multiset, column
from tests.support.tables import call, make_response, rule

COMMANDS = [
    "repair-tiers --snapshot-date 2018-12-30 --replace",
    "backfill-tiers --dates 2018-12-23 2018-12-30 --run-id night",
    "check-tiers --strict",
    "enrich",
    "backfill-enrichment --weeks 2019-02-03",
    "enrich-late",
    "sample --seed 1 --share-exclusions",
    "catch-up --until 2019-03-03",
    "cycle --stop-before-sampling",
    "consent-feed --export-folder out --single-file",
    "erase-withdrawn",
    "reconcile-feed",
    "repair-family --tables 2018-12-30=a",
    "ingest --paths a b",
    "stream enrichment --files-per-batch 5",
    "insert-staged",
    "load-responses",
    "compact sample --partitions SIMO",
    "retired sample",
]


@pytest.mark.parametrize("command", COMMANDS)
def test_command_options_match_job_signature(command):
    options = vars(
        build_parser().parse_args(
            ["--warehouse", "w", "--store", "s", *command.split()]
        )
    )
    job, _, warehouse, store = (
        options.pop(name) for name in ("job", "command", "warehouse", "store")
    )
    inspect.signature(job).bind(warehouse, store, **options)


def run_command(warehouse, store, command, *extra_args):
    return main(
        [
            "--warehouse",
            warehouse.folder,
            "--store",
            store.root,
            *command.split(),
            *extra_args,
        ]
    )


def test_commands_exit_with_0_on_success_and_1_on_failure(
    build_warehouse, store, tmp_path, capsys
):
    warehouse = build_warehouse(
        responses=[make_response(1)],
        sampling_rules=[rule(1, "100")],
        consent_responses=[call(1)],
    )

    def run(command):
        return run_command(warehouse, store, command)

    assert run("enrich --products Landline") == 1
    assert run("cycle --products SIMO --run-time 2019-02-04T06:00") == 0
    assert (
        column(store.read("sample"), "response_id"),
        get_stored_cursor(store, "SIMO"),
    ) == ([1], date(2019, 2, 10))
    assert (
        run(
            f"consent-feed --run-time 2019-02-25T06:00 --export-folder {tmp_path} --single-file"
        )
        == 0
    )
    assert (tmp_path / "CONSENT_FEED_20190225_060000.dat").is_file()
    assert (
        run("stream consent-feed")
        == run("compact live_consent_feed")
        == run("retired live_consent_feed")
        == 0
    )
    assert "live_consent_feed/write_id=" in capsys.readouterr().out


def test_consent_feed_applies_options_and_exports_unquoted(
    build_warehouse, store, tmp_path
):
    # Synthetic phone numbers, intentionally malformed.
    outcome_override = {"call_consent_outcome_cd": "OC010"}
    calls = [
        call(1, telephone_no='"1"', **outcome_override),
        call(2, telephone_no="1,2", **outcome_override),
        call(3),
    ]
    warehouse = build_warehouse(
        consent_responses=[
            *calls,
            call(4, call_dt=datetime(2019, 2, 25, 6), **outcome_override),
        ]
    )
    options = "--unquoted --single-file --as-of-run-time --outcome-code OC010 --activity WINBACK --prefix P_"
    command = (
        f"consent-feed --run-time 2019-02-25T06:00 --export-folder {tmp_path} {options}"
    )
    assert run_command(warehouse, store, command) == 0
    _, *lines = (tmp_path / "P_20190225_060000.dat").read_text().split("\n")
    assert lines == [',,,,,,,WINBACK,,,,,,,,,1,1,"1",,,,,,,,,Y,OC010,,', ""]
    assert column(store.read("feed_export_rejects"), "contact_key") == [2]
    expected_counts = {("extract", 2), ("history", 2), ("export", 1), ("prune", 0)}
    assert (
        set(to_multiset(read_audit(store).select("step", "number_of_records")))
        == expected_counts
    )


@pytest.mark.parametrize("command", ["cycle", "catch-up --until 2019-02-10"])
def test_scheduled_sampling_applies_conditions_legacy_quotas_and_shared_exclusions(
    build_warehouse, store, command
):
    responses = [make_response(n) for n in range(4)]
    responses += [
        make_response(10 + n, product_name="TV", billing_account_key=n)
        for n in range(4)
    ]
    rules = [rule(1, "1"), rule(3, "100"), rule(5, "100", product_name="TV")]
    command_line = (
        f"{command} --products SIMO TV --last-rate-wins --share-exclusions --conditions"
    )
    warehouse = build_warehouse(responses=responses, sampling_rules=rules)
    assert (
        run_command(warehouse, store, command_line, "1=response_id <= 2", "5=true") == 0
    )
    assert column(store.read("sample"), "response_id") == [0, 1, 2, 13]
    assert column(store.read("exclusions"), "billing_account_key") == [3]


def test_repair_family_continues_after_failed_week_and_completes_on_rerun(
    spark, build_warehouse, store, tmp_path
):
    promotion = {
        "edw_product_key": 1,
        "promotion_product_line": "Mobile",
        "promotion_group_lvl1": "Handset",
    }
    warehouse = build_warehouse(promotions=[promotion])
    snapshot_path = f"{tmp_path}/week"
    create_literal_df(
        spark, [("L", 1)], "MOB_GSM_SERVICE_STATUS string, mob_promotion_key int"
    ).write.parquet(snapshot_path)
    assert (
        run_command(
            warehouse,
            store,
            f"repair-family --tables 2018-12-23={snapshot_path}_typo 2018-12-30={snapshot_path}",
        )
        == 1
    )
    assert not store.has("repaired_tiers_20181223") and store.has(
        "repaired_tiers_20181230"
    )
    assert column(read_audit(store).filter("status = 'FAILED'"), "table_name") == [
        f"{snapshot_path}_typo"
    ]
    assert (
        run_command(
            warehouse,
            store,
            f"repair-family --tables 2018-12-23={snapshot_path} 2018-12-30={snapshot_path}",
        )
        == 0
    )
    for table in ("repaired_tiers_20181223", "repaired_tiers_20181230"):
        assert column(store.read(table), "prom_group_prev") == ["Handset"]
