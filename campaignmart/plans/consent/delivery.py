"""Build export paths, export the consent feed and read exported files back."""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.text import concat_fields
from campaignmart.sources.delimited import (
    RAW_RECORD,
    SOURCE_FILE,
    export_delimited,
    materialize_delimited,
)
from campaignmart.sources.files import FileSystemClient
from campaignmart.sources.schemas import FEED_FILE
from campaignmart.sources.sinks import quarantine_table_name
from campaignmart.sources.store import Store

EXPORT_REJECTS_TABLE = "feed_export_rejects"
RESTORED_FEED_TABLE = "restored_feed"

EXPORT_PREFIX = "CONSENT_FEED_"
_FILE_TIMESTAMP_PATTERN = r"([0-9]{4})([0-9]{2})([0-9]{2})_[0-9]{6}\.dat"

HEADER = ",".join(FEED_FILE.names).upper()


def build_export_path(
    folder: str, run_time: datetime, prefix: str = EXPORT_PREFIX
) -> str:
    """Return the export path for a run. The timestamp omits colons because Hadoop paths cannot contain them."""
    return f"{folder}/{prefix}{run_time:%Y%m%d_%H%M%S}.dat"


def parse_load_date(file_name: Column) -> Column:
    """Parse the date from a file name's ``_yyyyMMdd_HHmmss.dat`` suffix. Return null if it is missing or invalid."""
    return _parse_file_date(file_name, rf"_{_FILE_TIMESTAMP_PATTERN}\z")


def export_feed(
    feed_df: DataFrame,
    folder: str,
    run_time: datetime,
    single_file: bool = False,
    prefix: str = EXPORT_PREFIX,
) -> str:
    """Export the ``FEED_FILE`` columns, quoting values where needed, and return the export path."""
    path = build_export_path(folder, run_time, prefix)
    export_delimited(feed_df.select(*FEED_FILE.names), path, single_file=single_file)
    return path


def format_unquoted_line() -> Column:
    """Format a feed row as an unquoted export line."""
    return concat_fields(FEED_FILE.names)


def is_safe_unquoted() -> Column:
    """Return true if no field contains a comma or line break, which would shift columns or split the record."""
    return ~F.concat_ws("", *FEED_FILE.names).rlike("[,\r\n]")


def export_feed_unquoted(
    store: Store,
    feed_df: DataFrame,
    folder: str,
    run_time: datetime,
    single_file: bool = False,
    prefix: str = EXPORT_PREFIX,
) -> str:
    """Export the feed without quoting. Unsafe rows go to ``feed_export_rejects``, partitioned by load date."""
    rejected_df = feed_df.filter(~is_safe_unquoted()).withColumn(
        "load_date", F.lit(run_time.date())
    )
    with store.publish() as publication:
        publication.replace_partitions(
            EXPORT_REJECTS_TABLE, rejected_df, ["load_date"], [run_time.date()]
        )
    path = build_export_path(folder, run_time, prefix)
    valid_df = feed_df.filter(is_safe_unquoted()).select(*FEED_FILE.names)
    export_delimited(valid_df, path, quoted=False, single_file=single_file)
    return path


def restore_feed_files(
    store: Store, folder: str, prefix: str = EXPORT_PREFIX
) -> DataFrame:
    """Load a folder's quoted exports into ``restored_feed`` and return it. Load dates come from the file names.

    Records with the wrong number of fields or a non-integer key are quarantined. If a file's header does not
    match the schema, the load fails with an error naming the file, and nothing is published.
    """
    file_names = filter(
        re.compile(re.escape(prefix) + _FILE_TIMESTAMP_PATTERN).fullmatch,
        FileSystemClient(store.spark, folder).names(folder),
    )
    load_date = _parse_file_date(
        F.col(SOURCE_FILE), f".*{_FILE_TIMESTAMP_PATTERN}"
    ).alias("load_date")
    is_malformed = F.col(RAW_RECORD).isNotNull()
    with store.publish() as publication:
        records_df = materialize_delimited(
            publication, [f"{folder}/{name}" for name in file_names], FEED_FILE
        )
        publication.replace(
            quarantine_table_name(RESTORED_FEED_TABLE), records_df.filter(is_malformed)
        )
        publication.replace(
            RESTORED_FEED_TABLE,
            records_df.filter(~is_malformed).select(*FEED_FILE.names, load_date),
        )
    return store.read(RESTORED_FEED_TABLE)


def _parse_file_date(file_name: Column, pattern: str) -> Column:
    year, month, day = (
        F.regexp_extract(file_name, pattern, group) for group in (1, 2, 3)
    )
    return F.when(year > "0000", F.concat_ws("-", year, month, day).try_cast("date"))
