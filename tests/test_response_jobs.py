"""Tests for the jobs that ingest and maintain the responses table."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from campaignmart.plans.responses import current, ingest, maintenance, sql
from campaignmart.plans.responses.table import RESPONSES_TABLE, read_responses
from campaignmart.plans.sql import HAS_MERGE_KEY
from campaignmart.sources import schemas
from campaignmart.sources.audit import read_audit
from campaignmart.sources.sinks import compact, copy_if_absent, quarantine_table_name
from tests.support.results import (
    assert_results_equal,
    to_multiset,
    column,
    run_sql,
    to_tuples,
)
from tests.support.settings import Stopped, recorded_writes, stop_before_publishing
from tests.support.tables import RUN_TIME, add_file, make_response


def test_update_and_delete_preserve_columns_and_rerun_rewrites_no_files(awkward, store):
    copy_if_absent(store, awkward, RESPONSES_TABLE)
    corrected_name = maintenance.corrected_product()
    files_per_run = []
    for _ in range(2):
        maintenance.update_responses(
            store, corrected_name.isNotNull(), {"product_name": corrected_name}
        )
        maintenance.delete_responses(store, F.col("conversion") == "N")
        files_per_run.append(set(store.read(RESPONSES_TABLE).inputFiles()))
    assert files_per_run[0] == files_per_run[1]
    expected_sql = "SELECT * EXCLUDE (product_name) FROM responses WHERE conversion IS DISTINCT FROM 'N'"
    assert_results_equal(
        read_responses(store).drop("product_name"),
        run_sql(awkward.folder, expected_sql),
    )


def test_product_name_correction_rewrites_only_affected_file(build_warehouse, store):
    warehouse = build_warehouse(responses=[make_response(1), make_response(2)])
    add_file(
        warehouse.folder, RESPONSES_TABLE, [make_response(3, product_name=" simo")]
    )
    add_file(
        warehouse.folder, RESPONSES_TABLE, [make_response(4, product_name="Landline")]
    )
    copy_if_absent(store, warehouse, RESPONSES_TABLE)
    maintenance.delete_responses(store, F.col("response_id") == 2)
    unaffected_files = {
        file
        for file in store.read(RESPONSES_TABLE).inputFiles()
        if not file.endswith("part-1.parquet")
    }
    maintenance.correct_product_names(store)
    assert len(unaffected_files) == 2 and unaffected_files < set(
        store.read(RESPONSES_TABLE).inputFiles()
    )
    assert column(read_responses(store, ["SIMO"]), "response_id") == [1, 3]
    assert column(read_responses(store), "response_id") == [1, 3, 4]


def test_inserts_only_responses_with_new_keys(build_warehouse, store):
    copy_if_absent(
        store,
        build_warehouse(responses=[make_response(1), make_response(2)]),
        RESPONSES_TABLE,
    )
    maintenance.delete_responses(store, F.col("response_id") == 2)
    duplicate_key_row = make_response(3, billing_account_key=1, treatment_id=1)
    source = build_warehouse(
        responses=[
            duplicate_key_row,
            make_response(4),
            make_response(5, product_name="Landline"),
        ]
    )
    assert column(
        maintenance.insert_new_responses(store, source.table(RESPONSES_TABLE)),
        "response_id",
    ) == [4, 5]
    assert column(read_responses(store, ["SIMO"]), "response_id") == [1, 4]
    assert column(read_responses(store, ["Landline"]), "response_id") == [5]


def test_tied_late_and_duplicate_rows_load_exactly_once_on_next_successful_run(
    build_warehouse, store
):
    warehouse = build_warehouse(responses=[make_response(1), make_response(2)])
    maintenance.append_arrivals(warehouse, store)
    add_file(
        warehouse.folder,
        RESPONSES_TABLE,
        [
            make_response(3),
            make_response(4, received_dt=datetime(2019, 1, 1)),
            make_response(2),
        ],
    )
    assert column(read_responses(store), "response_id") == [1, 2]

    maintenance.delete_responses(store, F.col("response_id") == 1)
    with stop_before_publishing(RESPONSES_TABLE), pytest.raises(Stopped):
        maintenance.append_arrivals(warehouse, store)
    assert column(read_responses(store), "response_id") == [2]
    for _ in range(2):
        maintenance.append_arrivals(warehouse, store)
        assert column(read_responses(store), "response_id") == [2, 2, 3, 4]
        compact(store, RESPONSES_TABLE)


def test_load_landed_files_scans_landing_directory_recursively(store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    assert (
        maintenance.load_landed_files(store, str(landing_dir)) == 0
        and read_responses(store).isEmpty()
    )
    for response_id, folder in enumerate([landing_dir, landing_dir / "monday"]):
        folder.mkdir(exist_ok=True)
        add_file(folder, RESPONSES_TABLE, [make_response(response_id)])
    assert [
        maintenance.load_landed_files(store, str(landing_dir)) for _ in range(2)
    ] == [2, 0]
    assert column(read_responses(store), "response_id") == [0, 1]


def test_upsert_handles_out_of_order_replayed_and_interrupted_batches(awkward, store):
    responses_df = awkward.table(RESPONSES_TABLE)
    is_early = F.col("received_dt") < "2019-02-01"
    current.upsert_responses(store, "late", responses_df.filter(~is_early))
    with stop_before_publishing(current.CURRENT_RESPONSES_TABLE.name):
        current.upsert_responses(store, "late", responses_df)
        with pytest.raises(Stopped):
            current.upsert_responses(store, "all", responses_df)
    current.upsert_responses(store, "all", responses_df)

    expected = run_sql(awkward.folder, sql.RESPONSE_UPSERT)
    assert_results_equal(
        current.CURRENT_RESPONSES_TABLE.read(store).select(expected.column_names),
        expected,
    )
    missing_key_rows = run_sql(
        awkward.folder, f"FROM responses WHERE NOT ({HAS_MERGE_KEY})"
    )
    assert_results_equal(
        store.read(quarantine_table_name(current.CURRENT_RESPONSES_TABLE.name)),
        missing_key_rows,
    )


def test_ingest_stages_valid_records_and_quarantines_invalid_with_reason(
    build_warehouse, store, tmp_path
):
    def make_csv_record(
        response_id, product="SIMO", wave="W1", launch="05-JAN-2019 14:30:00", note=""
    ):
        return (
            f"{response_id},1,{product},C1,1,{wave},{launch},SMS,Y,06-Jan-2019 00:00:00"
            + "," * 29
            + note
        )

    # Synthetic records; the last three are deliberately malformed.
    lines = [
        ",".join(schemas.RESPONSES.names),
        make_csv_record(1, note='" a ""b"",\nc\\"'),
        make_csv_record(2, wave='""', product="simo"),
        make_csv_record(3, product="SIMO "),
        make_csv_record(4, launch=""),
        make_csv_record(5, launch="01-JAN-2000 00:00:00"),
        make_csv_record(6, launch="31-FEB-2019 00:00:00"),
        make_csv_record(7) + ",surplus",
        "8,short",
    ]
    (tmp_path / "extract.csv").write_text("\n".join(lines))
    with recorded_writes() as writes:
        ingest.ingest_response_files(
            build_warehouse(), store, [str(tmp_path / "extract.csv")], RUN_TIME
        )
    assert sum("Scan csv" in plan for plan in writes.values()) == 1

    staged_df = store.read(ingest.STAGING_TABLE)
    assert staged_df.schema == schemas.RESPONSES
    assert to_tuples(staged_df.select("execution_launch_dt", "x_attr_25")) == [
        (datetime(2019, 1, 5, 14, 30), ' a "b",\nc\\')
    ]
    reasons = [
        "NO_KEY",
        "BAD_PRODUCT",
        "NO_LAUNCH",
        "OFF_CALENDAR",
        *["UNREADABLE"] * 3,
    ]
    quarantined_df = store.read(quarantine_table_name(ingest.STAGING_TABLE)).select(
        "response_id", "status"
    )
    assert to_multiset(quarantined_df) == dict.fromkeys(enumerate(reasons, 2), 1)
    assert column(read_audit(store), "message") == [
        "Staged 1 records and quarantined 7"
    ]
