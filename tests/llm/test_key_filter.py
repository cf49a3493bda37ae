"""Test that the key filter has no false negatives, even when saturated."""

import pytest
from pyspark.sql import functions as F

from campaignmart.llm import key_filter
from tests.support.results import column


@pytest.mark.parametrize(
    ("max_cells", "most_passing"),
    [(key_filter.MAX_CELLS, 1100), (50, 4500), (1, 10_000)],
)
def test_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_cells, most_passing
):
    monkeypatch.setattr(key_filter, "MAX_CELLS", max_cells)
    df = spark.range(-5000, 5000).select(F.nullif("id", F.lit(0)).alias("id"))
    keys_df = df.filter("id IS NULL OR id % 10 = 0")
    might_match = key_filter.might_be_in(F.col("id"), keys_df)
    candidate_ids = column(df.filter(might_match), "id")
    assert (
        set(column(keys_df, "id")) <= set(candidate_ids)
        and len(candidate_ids) <= most_passing
    )
    assert df.filter(~might_match).count() == 10_000 - len(candidate_ids)


def test_empty_key_set_matches_no_rows(spark):
    assert (
        spark.range(9)
        .filter(key_filter.might_be_in(F.col("id"), spark.range(0)))
        .isEmpty()
    )
