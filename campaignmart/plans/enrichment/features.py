"""Select account feature columns and join them to responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, FEATURE_ACCOUNT
from campaignmart.operators.joins import lookup
from campaignmart.operators.layout import matches_like_pattern
from campaignmart.operators.temporal import asof_join

KEPT = "KEPT"
NOT_ARCHIVED = "NOT_ARCHIVED"

# LIKE patterns for back-office columns, keyed by the reported exclusion reason. The underscore is a wildcard.
EXCLUDED_COLUMN_PATTERNS = {"ID_SUFFIX": "%ID", "ST_PREFIX": "ST_%"}


def classify_feature_columns(
    features: DataFrame,
    archive: DataFrame | None = None,
    patterns: Mapping[str, str] = EXCLUDED_COLUMN_PATTERNS,
) -> dict[str, str]:
    """Map each feature column, in schema order, to ``KEPT`` or its first matching exclusion reason."""
    archived_columns = {
        name.lower() for name in (features if archive is None else archive).columns
    }

    def classify_column(name: str) -> str:
        if name.lower() not in archived_columns:
            return NOT_ARCHIVED
        return next(
            (
                reason
                for reason, pattern in patterns.items()
                if matches_like_pattern(name, pattern)
            ),
            KEPT,
        )

    return {name: classify_column(name) for name in features.columns}


def select_features(
    features: DataFrame,
    archive: DataFrame | None = None,
    patterns: Mapping[str, str] = EXCLUDED_COLUMN_PATTERNS,
) -> DataFrame:
    """Select the ``KEPT`` columns. Schemas are read at runtime, so a newly archived feature needs no release."""
    statuses = classify_feature_columns(features, archive, patterns)
    return features.drop(*(name for name, status in statuses.items() if status != KEPT))


def with_features(responses: DataFrame, features: DataFrame, **placement) -> DataFrame:
    """Left join account features. Unmatched rows get nulls in all feature columns, including ``bill_accnt_key``.

    ``placement`` forwards the skew-handling options ``hot`` or ``spread`` to :func:`lookup`.
    """
    return lookup(
        responses,
        features.withColumn(ACCOUNT, F.col(FEATURE_ACCOUNT)),
        [ACCOUNT],
        **placement
    )


def with_features_at_launch(responses: DataFrame, archive: DataFrame) -> DataFrame:
    """As-of join each account's latest features archived before the launch date, and add their ``age_days``."""
    launch_day = F.to_date("execution_launch_dt")
    snapshots = archive.withColumnRenamed(FEATURE_ACCOUNT, ACCOUNT)
    enriched = asof_join(
        responses, snapshots, ACCOUNT, launch_day, ["snapshot_date"], inclusive=False
    )
    return enriched.withColumn("age_days", F.datediff(launch_day, "snapshot_date"))
