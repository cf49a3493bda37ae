"""K-means account segmentation, used to find candidates for new sampling strata."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.domain import FEATURE_ACCOUNT
from campaignmart.models.inputs import finite_or_null

SEGMENT_FEATURES = ("monthly_spend", "data_usage_gb", "tenure_months", "complaints_90d")


def standardize(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to zero mean and unit variance, mean-imputing missing values. Constant columns become 0."""

    def compute_stats(name: str) -> Column:
        value = finite_or_null(name)
        # Mean-imputed values add to the row count but not to the sum of squared deviations.
        stddev = F.stddev_pop(value) * F.sqrt(F.count(value) / F.count("*"))
        return F.struct(F.avg(value), F.when(F.min(value) < F.max(value), stddev))

    scaled_cols = (
        ((finite_or_null(name) - mean) / stddev).alias(name)
        for name, (mean, stddev) in zip(
            columns, features.agg(*map(compute_stats, columns)).first(), strict=True
        )
    )
    return features.select(FEATURE_ACCOUNT, *scaled_cols).fillna(0.0)


def cluster_accounts(
    features: DataFrame,
    n_clusters: int,
    seed: int,
    columns: Sequence[str] = SEGMENT_FEATURES,
) -> DataFrame:
    """Return each account's 1-based k-means ``cluster_id`` and its ``distance`` from the cluster centroid."""
    points = standardize(features, columns).withColumn(
        "features", array_to_vector(F.array(*columns))
    )
    if points.filter(F.array_max(F.array(*columns)) > 0).isEmpty():
        # All accounts have identical features, and k-means needs at least two distinct points.
        assignments = points.withColumn("prediction", F.lit(0))
    else:
        assignments = KMeans(k=n_clusters, seed=seed).fit(points).transform(points)
    centroids = assignments.groupBy("prediction").agg(
        *(F.avg(name).alias(f"_mean_{name}") for name in columns)
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"_mean_{name}")) ** 2 for name in columns)
    )
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(F.broadcast(centroids), "prediction").select(
        FEATURE_ACCOUNT,
        (F.col("prediction") + 1).alias("cluster_id"),
        distance.alias("distance"),
    )
