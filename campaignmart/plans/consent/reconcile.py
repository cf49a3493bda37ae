"""Reconcile the lines delivered to the partner against the feed history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.measures import holds, sums
from campaignmart.operators.layout import union_all
from campaignmart.plans.consent.delivery import (
    HEADER,
    is_safe_unquoted,
    parse_load_date,
    format_unquoted_line,
)
from campaignmart.sources.schemas import FEED_FILE
from campaignmart.sources.sinks import quarantine_table_name
from campaignmart.sources.store import Store

DIFFERENCES_TABLE = "delivery_differences"
MALFORMED_LINES_TABLE = quarantine_table_name("delivered_lines")


def reconcile_deliveries(
    store: Store, lines_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Match delivered records to history rows, counting duplicates, and return one summary row per load.

    Lines whose delivered and stored counts differ are written to ``delivery_differences``. Lines with the wrong number
    of fields are quarantined. Both sides are counted in one aggregation, so duplicate lines do not cause data skew.
    """
    delivered_df = _classify_lines(lines_df)
    stored_df = history_df.select(
        "load_date",
        format_unquoted_line().alias("line"),
        is_safe_unquoted().alias("is_fit"),
    )
    combined_df = union_all(
        [delivered_df.filter("is_record"), stored_df.filter("is_fit")]
    )
    line_counts_df = combined_df.groupBy("load_date", "line").agg(
        F.count("is_fit").alias("times_stored"),
        F.count("is_record").alias("times_delivered"),
    )
    with store.publish() as publication:
        publication.replace(
            DIFFERENCES_TABLE, line_counts_df.filter("times_stored != times_delivered")
        )
        publication.replace(
            MALFORMED_LINES_TABLE,
            delivered_df.filter("is_malformed").drop("is_record", "is_malformed"),
        )

    delivered_counts_df = delivered_df.groupBy("load_date", "file_name").agg(
        F.lit(1).alias("files"),
        F.count_if("is_record").alias("delivered_records"),
        F.count_if("is_malformed").alias("malformed_lines"),
    )
    stored_counts_df = stored_df.groupBy("load_date").agg(
        F.count("*").alias("history_rows"),
        F.count_if(~F.col("is_fit")).alias("unfit_rows"),
    )
    missing_counts_df = store.read(DIFFERENCES_TABLE).selectExpr(
        "load_date", "greatest(times_stored - times_delivered, 0) AS missing"
    )
    count_cols = [
        "files",
        "delivered_records",
        "malformed_lines",
        "history_rows",
        "unfit_rows",
    ]
    totals_df = (
        union_all([delivered_counts_df, stored_counts_df, missing_counts_df])
        .groupBy("load_date")
        .agg(*sums(*count_cols, "missing"))
        .fillna(0)
    )

    matched = F.col("history_rows") - F.col("unfit_rows") - F.col("missing")
    unexpected = F.col("delivered_records") - matched
    status = (
        F.when(F.col("files") == 0, "NOT_DELIVERED")
        .when(F.col("history_rows") == 0, "NOT_STORED")
        .when(F.col("missing") + unexpected + F.col("malformed_lines") == 0, "OK")
        .otherwise("DIFFERS")
    )
    result_cols = [
        matched.alias("matched"),
        "missing",
        unexpected.alias("unexpected"),
        status.alias("status"),
    ]
    return totals_df.select("load_date", *count_cols, *result_cols)


def _classify_lines(lines_df: DataFrame) -> DataFrame:
    """Strip a trailing CR and flag each line as a record or malformed. Null, empty and header lines are neither."""
    line = F.col("line")
    trimmed = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    has_content = holds(~line.isin("", HEADER))
    has_expected_field_count = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
        == len(FEED_FILE) - 1
    )
    return lines_df.withColumn("line", trimmed).select(
        parse_load_date(F.col("file_name")).alias("load_date"),
        "file_name",
        "line_no",
        "line",
        (has_content & has_expected_field_count).alias("is_record"),
        (has_content & ~has_expected_field_count).alias("is_malformed"),
    )
