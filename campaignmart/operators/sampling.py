"""Exact-size stratified random sampling for strata of any size.

Each row gets a seeded random sort key (``ticket``), and the rows with the lowest keys form the stratum's sample.
No full sort is needed: the threshold key is close to quota / size with high probability, so only a narrow band
of keys around that value is sorted, and the rest are just counted (Meng, "Scalable Simple Random Sampling and
Stratified Sampling", ICML 2013). The band grows with the square root of the quota.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.measures import holds
from campaignmart.functions.randomness import uniform
from campaignmart.operators.joins import lookup
from campaignmart.sources.scratch import materialize

# Half-width of the band, in standard deviations. If a threshold falls outside it, the search retries with a wider band.
BAND_DEVIATIONS = 6.0


def ticket(seed: int, strata: Sequence[str], row_key: Sequence[str]) -> Column:
    """Build a seeded random sort key for ordering rows within a stratum, with ``row_key`` as the tie-breaker."""
    return F.struct(uniform(seed, *strata, *row_key).alias("_chance"), *row_key)


def flag_sampled_rows(
    df: DataFrame,
    quotas: DataFrame,
    strata: Sequence[str],
    row_key: Sequence[str],
    seed: int,
    eligible: Column | None = None,
) -> DataFrame:
    """Add a ``drawn`` flag that is true for exactly ``min(quota, eligible_rows)`` eligible rows per stratum.

    ``quotas`` has one row per stratum, with its ``quota`` and ``eligible_rows`` count. ``row_key`` must be
    unique within a stratum. Both inputs are read twice, so they should be materialized or cheap to compute.
    """
    eligible = F.lit(True) if eligible is None else eligible
    sort_key = ticket(seed, strata, row_key)
    candidates = df.filter(eligible).select(*strata, sort_key.alias("_ticket"))
    with_thresholds = lookup(
        df,
        _compute_sample_thresholds(candidates, quotas, strata),
        strata,
        null_safe=True,
    )
    return with_thresholds.withColumn(
        "drawn", holds(eligible & (sort_key <= F.col("_ticket")))
    ).drop("_ticket")


def quota_sample(
    df: DataFrame,
    quotas: DataFrame,
    strata: Sequence[str],
    row_key: Sequence[str],
    seed: int,
) -> DataFrame:
    """Return the rows selected by :func:`flag_sampled_rows`."""
    return (
        flag_sampled_rows(df, quotas, strata, row_key, seed)
        .filter("drawn")
        .drop("drawn")
    )


def _compute_sample_thresholds(
    candidates: DataFrame, quotas: DataFrame, strata: Sequence[str]
) -> DataFrame:
    """Return the highest sampled sort key for each stratum with a non-empty sample."""
    active_quotas = quotas.filter("quota > 0 AND eligible_rows > 0")
    targets = active_quotas.select(
        *strata, "eligible_rows", F.least("quota", "eligible_rows").alias("_wanted")
    )
    deviations = BAND_DEVIATIONS
    while True:
        thresholds = materialize(
            _find_threshold_in_band(candidates, targets, strata, deviations)
        )
        if thresholds.filter(F.col("_ticket").isNull()).isEmpty():
            return thresholds
        deviations *= 4


def _find_threshold_in_band(
    candidates: DataFrame, targets: DataFrame, strata: Sequence[str], deviations: float
) -> DataFrame:
    """Return each stratum's sort key at the target rank, or null if it falls outside the band."""
    margin = f"{deviations}D * (sqrt(_wanted) + {deviations}D)"
    bands = targets.withColumns(
        {
            "_low": F.expr(f"(_wanted - {margin}) / eligible_rows"),
            "_high": F.expr(f"(_wanted + {margin}) / eligible_rows"),
        }
    )
    random_value = F.col("_ticket._chance")
    # Union in the band rows so that a stratum stays in the result even if all its keys are above the band.
    band_stats = (
        lookup(
            candidates,
            bands,
            strata,
            "inner",
            where=random_value <= F.col("_high"),
            null_safe=True,
        )
        .unionByName(bands, allowMissingColumns=True)
        .groupBy(*strata, "_wanted")
        .agg(
            F.count_if(random_value < F.col("_low")).alias("_below"),
            F.sort_array(
                F.collect_list(F.when(random_value >= F.col("_low"), F.col("_ticket")))
            ).alias("_band"),
        )
    )
    return band_stats.select(
        *strata, F.get("_band", F.expr("int(_wanted - _below - 1)")).alias("_ticket")
    )
