"""Build small test warehouses from lists of rows. Omitted columns default to null."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from campaignmart.sources.schemas import DECLARED_SCHEMAS

CURSOR = date(2019, 2, 3)
RUN_TIME = datetime(2019, 2, 4, 6)

_FEATURES = [
    ("bb_product_status", pa.string()),
    ("bb_promotion_group_curr", pa.string()),
    ("mob_gsm_service_status", pa.string()),
    ("mob_promotion_key", pa.int64()),
    ("monthly_spend", pa.decimal128(10, 2)),
    ("data_usage_gb", pa.float64()),
    ("segment", pa.string()),
    ("region_name", pa.string()),
    ("tenure_months", pa.int32()),
    ("contract_months_left", pa.int32()),
    ("complaints_90d", pa.int32()),
    ("household_id", pa.int64()),
    ("st_score", pa.float64()),
    ("status_text", pa.string()),
    ("last_bill_paid", pa.string()),
]
SCHEMAS = {
    name: to_arrow_schema(schema) for name, schema in DECLARED_SCHEMAS.items()
} | {
    "account_features": pa.schema(
        [("bill_accnt_key", pa.int64()), *_FEATURES, ("app_logins_30d", pa.int32())]
    ),
    "feature_archive": pa.schema(
        [("bill_accnt_key", pa.int64()), ("snapshot_date", pa.date32()), *_FEATURES]
    ),
}

_DAYS = [date(2019, 1, 1) + timedelta(days=offset) for offset in range(90)]
_DEFAULT_TABLE_ROWS = {
    "calendar_days": [
        {
            "calendar_date": day,
            "week_start_date": day - timedelta(days=(day.weekday() + 2) % 7),
        }
        for day in _DAYS
    ],
    "run_cursor": [{"last_execution_date": CURSOR}],
    "snapshot_registry": [
        {
            "weekly_tab_name": f"ACCOUNT_FEATURES_SNAP_{day:02}0219",
            "created_dt": datetime(2019, 2, day + 1, 5),
        }
        for day in (3, 10)
    ],
}


def write_warehouse(
    warehouse_dir: Path, tables: dict[str, list[dict]], files: int = 1
) -> str:
    """Write all warehouse tables. Omitted tables are empty, except calendar, cursor and registry, which use defaults."""
    for table_name in SCHEMAS:
        rows = tables.get(table_name, _DEFAULT_TABLE_ROWS.get(table_name, []))
        for file_index in range(files):
            add_file(warehouse_dir, table_name, rows[file_index::files])
    return str(warehouse_dir)


def add_file(warehouse_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table."""
    table_dir = Path(warehouse_dir) / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]), table_dir / f".{file_name}"
    )
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def make_response(response_id: int, **values) -> dict:
    """Build a SIMO email response in the cursor week, using ``response_id`` as the account key and treatment ID."""
    return {
        "response_id": response_id,
        "billing_account_key": response_id,
        "product_name": "SIMO",
        "campaign_id": "C1",
        "treatment_id": response_id,
        "wave_id": "W1",
        "execution_launch_dt": datetime(2019, 1, 30, 12),
        "received_dt": datetime(2019, 1, 30, 15),
        "marketing_channel": "EMAIL",
        "conversion": "N",
    } | values


def rule(rule_key: int, rate: str | None, **conditions) -> dict:
    """Build a SIMO sampling rule."""
    return {
        "rule_key": rule_key,
        "product_name": "SIMO",
        "rate": rate and Decimal(rate),
    } | conditions


def call(call_id: int, **values) -> dict:
    """Build a call record with consent, a synthetic phone number and ``call_id`` as the contact and address keys."""
    return {
        "call_id": call_id,
        "contact_key": call_id,
        "address_key": call_id,
        "telephone_no": f"{call_id:011}",
        "call_consent_validate_flg": "Y",
        "call_consent_outcome_cd": "OC080",
        "call_dt": datetime(2019, 1, 30, 12),
    } | values


def make_history_row(load_date: date, **values) -> dict:
    """Build a feed history row for the given load date."""
    load_ts = datetime.combine(load_date, datetime.min.time())
    audit_columns = {
        "update_date": load_ts,
        "created_date": load_ts,
        "load_date": load_date,
    }
    return {"activity": "TM_REPERMISSION", "spare_2": "OC080"} | audit_columns | values
