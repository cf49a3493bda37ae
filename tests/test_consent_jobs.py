"""Tests for the consent feed's exports, history table and audit trail."""

import csv
from collections import Counter
from datetime import date, timedelta
from itertools import product
from pathlib import Path

import pytest

from campaignmart.errors import DataError
from campaignmart.plans.consent import delivery, history, queries, reconcile, sql
from campaignmart.plans.consent.extract import extract_feed
from campaignmart.plans.consent.feed import FEED_TABLE, run_consent_feed
from campaignmart.sources import delimited
from campaignmart.sources.audit import AuditedRun, read_audit
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.schemas import FEED_FILE
from campaignmart.sources.sinks import quarantine_table_name
from campaignmart.sources.store import Store
from tests.support.results import (
    assert_results_equal,
    to_multiset,
    column,
    run_sql,
    to_tuples,
)
from tests.support.tables import call, make_history_row

RUN_TIME = queries.DEFAULT_RUN_TIME
EXPORT_NAME = "CONSENT_FEED_20190225_060000.dat"
HEADER = ",".join(FEED_FILE.names).upper()

# All strings of length 0-4 built from characters that commonly break delimited formats.
TRICKY_TEXTS = [
    "".join(text)
    for size in range(5)
    for text in product('é ,"\\\r\n\t#\U0001f4de\x00', repeat=size)
]


def visible(folder):
    return sorted(
        path for path in Path(folder).iterdir() if not path.name.startswith(("_", "."))
    )


def read_export_bodies(export_path):
    """Check the header of each export file and yield the text after it."""
    for file in (
        visible(export_path) if Path(export_path).is_dir() else [Path(export_path)]
    ):
        header, body = file.read_bytes().decode().split("\n", 1)
        assert header == HEADER
        yield body


def build_feed(warehouse):
    return extract_feed(warehouse.table("consent_responses"), RUN_TIME)


def test_export_round_trips_special_characters(spark, tmp_path):
    texts = [None, *TRICKY_TEXTS]
    df = create_literal_df(
        spark, [(text,) * 3 for text in texts], "a string, b string, c string"
    )
    delimited.export_delimited(df, f"{tmp_path}/texts")
    restored_df = delimited.read_delimited(
        spark, [f"{tmp_path}/texts"], df.schema
    ).drop(delimited.SOURCE_FILE)
    assert to_multiset(restored_df) == Counter(
        (text or None,) * 3 + (None,) for text in texts
    )


def test_part_files_respect_size_limit_with_consecutive_long_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "MAX_FILE_BYTES", 10_000, raising=False)
    note_expr = """if(id BETWEEN 100 AND 160, repeat('é"\\n', 200), 'short') AS note"""
    df = spark.range(0, 200, numPartitions=1).selectExpr("id", note_expr)
    delimited.export_delimited(df, f"{tmp_path}/x")
    assert (
        5_000
        < max(part.stat().st_size for part in (tmp_path / "x").glob("part-*"))
        <= 10_000
    )
    assert_results_equal(
        delimited.read_delimited(spark, [f"{tmp_path}/x"], df.schema).select(
            *df.columns
        ),
        df,
    )


def test_unquoted_export_preserves_text(spark, tmp_path):
    texts = [text for text in TRICKY_TEXTS if not set(text) & set(",\r\n")]
    df = create_literal_df(
        spark, [(text, text) for text in texts], "a string, b string"
    )
    delimited.export_delimited(df, f"{tmp_path}/texts", quoted=False, single_file=True)
    lines = (tmp_path / "texts").read_bytes().decode().split("\n")
    assert sorted(lines[1:-1]) == sorted(f"{text},{text}" for text in texts)


def test_export_is_readable_by_python_csv_reader(awkward, tmp_path):
    records = Counter()
    for file in visible(
        delivery.export_feed(build_feed(awkward), str(tmp_path), RUN_TIME)
    ):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert ",".join(header) == HEADER
        records.update(map(tuple, rows))
    expected = to_tuples(run_sql(awkward.folder, sql.CONSENT_FEED))
    assert records == Counter(
        tuple("" if value is None else str(value) for value in row[:31])
        for row in expected
    )


def test_export_quotes_values_only_when_needed(build_warehouse, tmp_path):
    # Synthetic phone numbers, deliberately malformed.
    expected_fields = {
        "1,2": '"1,2"',
        '1"2': '"1""2"',
        "1\r2": '"1\r2"',
        " 01\\2 ": " 01\\2 ",
        "": "",
        None: "",
    }
    warehouse = build_warehouse(
        consent_responses=[
            call(n, telephone_no=text) for n, text in enumerate(expected_fields)
        ]
    )
    (body,) = read_export_bodies(
        delivery.export_feed(
            build_feed(warehouse), str(tmp_path), RUN_TIME, single_file=True
        )
    )
    assert sorted(body.split("\n")[:-1]) == [
        f",,,,,,,TM_REPERMISSION,,,,,,,,,{n},{n},{field},,,,,,,,,Y,OC080,,"
        for n, field in enumerate(expected_fields.values())
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_unquoted_export_writes_valid_lines_and_rejects_the_rest(
    awkward, store, tmp_path, single_file
):
    export_path = delivery.export_feed_unquoted(
        store, build_feed(awkward), str(tmp_path), RUN_TIME, single_file
    )
    lines = Counter(
        line
        for body in read_export_bodies(export_path)
        for line in body.split("\n")[:-1]
    )
    expected = to_tuples(run_sql(awkward.folder, sql.FEED_EXPORT_UNQUOTED))
    assert lines == Counter(line for line, exported in expected if exported)
    assert any('"' in line for line in lines)
    assert (
        store.read(delivery.EXPORT_REJECTS_TABLE).count()
        == len(expected) - lines.total()
        > 0
    )
    assert (Path(export_path).name, Path(export_path).is_file()) == (
        EXPORT_NAME,
        single_file,
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_empty_feed_exports_header_only(build_warehouse, store, tmp_path, single_file):
    feed_df = build_feed(build_warehouse())
    assert list(
        read_export_bodies(
            delivery.export_feed(feed_df, str(tmp_path), RUN_TIME, single_file)
        )
    ) == [""]
    assert list(
        read_export_bodies(
            delivery.export_feed_unquoted(
                store, feed_df, str(tmp_path), RUN_TIME, single_file
            )
        )
    ) == [""]


@pytest.mark.parametrize("single_file", [False, True])
def test_failed_export_leaves_no_partial_output(spark, tmp_path, single_file):
    df = spark.range(0, 8, numPartitions=2).selectExpr(
        "if(id < 7, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        delimited.export_delimited(df, f"{tmp_path}/x", single_file=single_file)
    assert visible(tmp_path) == []


def test_single_file_export_concatenates_parts_with_one_header(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "MAX_RECORDS_PER_FILE", 3)
    delimited.export_delimited(
        spark.range(0, 50, numPartitions=4), f"{tmp_path}/x", single_file=True
    )
    assert (tmp_path / "x").read_text().split("\n") == ["ID", *map(str, range(50)), ""]


@pytest.mark.parametrize(
    ("content", "records"),
    [
        pytest.param(
            'A,B\r\n1,x\r\n2,"y\r\nz"\r\n',
            [(1, "x", False), (2, "y\nz", False)],
            id="CRLF",
        ),
        pytest.param(
            "A,B\n1,x\r\n", [(1, "x\r", False)], id="carriage return in an LF file"
        ),
        pytest.param(
            "A,B\n\n1,x\n\n2,y", [(1, "x", False), (2, "y", False)], id="blank lines"
        ),
        pytest.param(
            'A,B\n1,x\n"2,y\n3,z\n',
            [(1, "x", False), (None, None, True)],
            id="unclosed quote",
        ),
    ],
)
def test_reader_handles_line_endings_blank_lines_and_unclosed_quotes(
    spark, store, tmp_path, content, records
):
    # Synthetic files with deliberately irregular formatting.
    (tmp_path / "in.csv").write_bytes(content.encode())
    schema = create_literal_df(spark, [], "a int, b string").schema
    with store.publish() as publication:
        parsed_df = delimited.materialize_delimited(
            publication, [str(tmp_path / "in.csv")], schema
        )
        assert (
            to_tuples(
                parsed_df.selectExpr(
                    "a", "b", "coalesce(contains(raw_record, '3,z'), false)"
                )
            )
            == records
        )


def test_restore_quarantines_malformed_records_and_rejects_mismatched_header(
    store, tmp_path
):
    def make_line(key, field_count=31):
        return ",".join([""] * 16 + [key] + [""] * (field_count - 17))

    # Synthetic records; all but the first are deliberately malformed.
    records = [
        make_line("1"),
        make_line("one"),
        make_line("1.5"),
        make_line("2", field_count=30),
        make_line("3", field_count=32),
    ]
    (tmp_path / EXPORT_NAME).write_text("\n".join([HEADER, *records, ""]))
    (tmp_path / "notes.txt").write_text("no export")
    restored_df = delivery.restore_feed_files(store, str(tmp_path))
    assert to_tuples(restored_df.select("contact_key", "load_date")) == [
        (1, date(2019, 2, 25))
    ]
    quarantined = column(
        store.read(quarantine_table_name(delivery.RESTORED_FEED_TABLE)), "raw_record"
    )
    assert sorted(record.strip() for record in quarantined) == sorted(records[1:])

    (tmp_path / "CONSENT_FEED_20190304_060000.dat").write_text(
        f"{HEADER.replace('TITLE', 'RANK')}\n{make_line('4')}\n"
    )
    with pytest.raises(DataError, match="header of .*20190304_060000.dat differs"):
        delivery.restore_feed_files(store, str(tmp_path))
    assert column(store.read(delivery.RESTORED_FEED_TABLE), "contact_key") == [1]


def test_restart_audit_records_both_attempts(spark, awkward_dir):
    audit_df = queries.consent_feed_restart(spark, awkward_dir)
    clean_run = sorted(
        to_tuples(
            run_sql(
                awkward_dir, f"SELECT * EXCLUDE (table_name) FROM ({sql.FEED_AUDIT})"
            )
        )
    )
    extract_row, load_row = clean_run[:2]
    first_attempt = [extract_row, load_row, (3, "export", "FAILED", None, load_row[-1])]
    second_attempt = [(*extract_row[:-1], load_row[-1]), *clean_run[1:]]
    expected = [(1, *row) for row in first_attempt] + [
        (2, *row) for row in second_attempt
    ]
    assert (
        sorted(to_tuples(audit_df.drop("start_date", "end_date", "message")))
        == expected
    )
    assert audit_df.filter("start_date <= end_date").count() == 7
    assert "Cannot export" in audit_df.filter("status = 'FAILED'").first().message


def test_rerun_overwrites_feed_history_partition_and_export(
    build_warehouse, store, tmp_path
):
    export_dir = tmp_path / "exports"
    existing_history = [make_history_row(date(2019, 2, 18))]
    for calls in ([call(1), call(2)], [call(3)]):
        run_consent_feed(
            build_warehouse(consent_responses=calls, feed_history=existing_history),
            store,
            RUN_TIME,
            str(export_dir),
        )
    assert column(store.read(FEED_TABLE), "contact_key") == [3]
    assert column(store.read(history.HISTORY_TABLE), "contact_key") == [None, 3]
    assert visible(export_dir) == [export_dir / EXPORT_NAME]
    assert "".join(read_export_bodies(export_dir / EXPORT_NAME)).count("\n") == 1


@pytest.mark.parametrize(
    ("loads", "dropped"), [(1, False), (3, False), (4, True), (6, True)]
)
def test_retention_drops_only_second_oldest_partition_when_over_three_loads(
    build_warehouse, store, loads, dropped
):
    load_dates = [date(2019, 1, 7) + timedelta(weeks=week) for week in range(loads)]
    history.copy_history_if_absent(
        build_warehouse(feed_history=[make_history_row(day) for day in load_dates]),
        store,
    )
    history.prune_history(store, AuditedRun(store, "retention", RUN_TIME))
    retained_dates = [load_dates[0], *load_dates[2:]] if dropped else load_dates
    assert column(store.read(history.HISTORY_TABLE), "load_date") == retained_dates
    assert sorted(path.name for path in Path(store.root).rglob("load_date=*")) == [
        f"load_date={day}" for day in retained_dates
    ]
    assert ("2019-01-14" if dropped else "No partition") in read_audit(
        store
    ).first().message


def test_weekly_runs_apply_retention_policy(build_warehouse, store, tmp_path):
    warehouse = build_warehouse(consent_responses=[call(1)])
    run_times = [RUN_TIME + timedelta(weeks=week) for week in range(3)]
    for run_time in run_times:
        run_consent_feed(
            warehouse,
            store,
            run_time,
            str(tmp_path),
            retention=history.RetentionPolicy(2, 1),
        )
    assert column(store.read(history.HISTORY_TABLE), "created_date") == run_times[1:]


def test_prune_audits_retired_folders_and_is_idempotent_across_runs(
    spark, build_warehouse, store, tmp_path
):
    load_dates = [date(2019, 1, 7) + timedelta(weeks=week) for week in range(5)]
    warehouse = build_warehouse(
        consent_responses=[call(1)],
        feed_history=[make_history_row(day) for day in load_dates],
    )
    history.copy_history_if_absent(warehouse, store)
    for _ in range(2):
        run_consent_feed(warehouse, Store(spark, store.root), RUN_TIME, str(tmp_path))
    assert column(store.read(history.HISTORY_TABLE), "load_date") == [
        load_dates[0],
        *load_dates[2:],
        RUN_TIME.date(),
    ]
    drop_message, rerun_message = column(
        read_audit(store).filter("step = 'prune'"), "message"
    )
    (retired_folder,) = (
        folder
        for folder in store.retired_folders(history.HISTORY_TABLE)
        if folder.endswith("2019-01-14")
    )
    assert (
        drop_message.endswith(f"still on disk at {retired_folder}")
        and "an earlier attempt" in rerun_message
    )


def test_reconciliation_stores_all_reported_discrepancies(awkward, store):
    report = reconcile.reconcile_deliveries(
        store, *awkward.tables("delivered_lines", "feed_history")
    ).collect()
    count_diffs = column(
        store.read(reconcile.DIFFERENCES_TABLE).selectExpr(
            "times_stored - times_delivered AS gap"
        ),
        "gap",
    )
    assert (
        sum(diff for diff in count_diffs if diff > 0)
        == sum(load.missing for load in report)
        > 0
    )
    assert (
        sum(-diff for diff in count_diffs if diff < 0)
        == sum(load.unexpected for load in report)
        > 0
    )
    malformed_df = (
        store.read(reconcile.MALFORMED_LINES_TABLE)
        .select("file_name", "line_no")
        .distinct()
    )
    assert malformed_df.count() == sum(load.malformed_lines for load in report) > 0
    assert {load.status for load in report} == {
        "OK",
        "DIFFERS",
        "NOT_DELIVERED",
        "NOT_STORED",
    }


def test_erasure_matches_report_and_is_idempotent(awkward, store):
    report_df = history.erase_withdrawn(awkward, store)
    remaining_df = store.read(history.HISTORY_TABLE)
    assert to_multiset(remaining_df.groupBy("load_date").count()) == to_multiset(
        report_df.select("load_date", "rows_after")
    )
    assert_results_equal(
        remaining_df, remaining_df.intersectAll(awkward.table(history.HISTORY_TABLE))
    )
    assert set(column(history.erase_withdrawn(awkward, store), "rows_deleted")) == {0}
    assert sorted(store.read(history.HISTORY_TABLE).inputFiles()) == sorted(
        remaining_df.inputFiles()
    )
