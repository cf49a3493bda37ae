"""Impute the mobile tier from spend, usage and broadband features when it cannot be derived from a promotion."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.promotions import TIERS
from campaignmart.models.inputs import cross_categories, finite_or_null
from campaignmart.sources.scratch import materialize

# The sentinel is below all valid values, so the tree can split missing values into their own branch.
_MISSING_SENTINEL = -1e12
_NUMERIC_FEATURES = ("monthly_spend", "data_usage_gb")
_CATEGORICAL_FEATURES = ("bb_product_status", "bb_promotion_group_curr")
_CATEGORY_SLOTS = 64


def impute_tiers(train_df: DataFrame, scoring_df: DataFrame, seed: int) -> DataFrame:
    """Add ``predicted_tier`` to ``scoring_df`` using a decision tree fitted on the training rows with a valid tier.

    The prediction is null only if there are no such rows. Training rows are deduplicated on features and tier so that
    an account with many contacts does not dominate the tree's bins or class counts.
    """
    label = F.array_position(F.lit(list(TIERS)), F.col("x_attr_13")) - 1
    labelled = train_df.filter(F.col("x_attr_13").isin(*TIERS))
    dataset = materialize(
        labelled.select(
            *_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES, label.alias("label")
        ).distinct()
    )
    if dataset.isEmpty():
        return scoring_df.withColumn("predicted_tier", F.lit(None).cast("string"))

    numeric_cols = {
        f"_{name}": F.coalesce(finite_or_null(name), F.lit(_MISSING_SENTINEL))
        for name in _NUMERIC_FEATURES
    }
    categorical_cols = {
        f"_{name}": cross_categories(name) for name in _CATEGORICAL_FEATURES
    }
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(categorical_cols),
                outputCol="_categories",
                numFeatures=_CATEGORY_SLOTS,
            ),
            VectorAssembler(
                inputCols=[*numeric_cols, "_categories"], outputCol="features"
            ),
            DecisionTreeClassifier(
                maxDepth=8, maxBins=64, minWeightFractionPerNode=0.002, seed=seed
            ),
        ]
    )
    model = pipeline.fit(dataset.withColumns(numeric_cols | categorical_cols))
    tier = F.get(F.lit(list(TIERS)), F.col("prediction").cast("int"))
    return model.transform(
        scoring_df.withColumns(numeric_cols | categorical_cols)
    ).select(*scoring_df.columns, tier.alias("predicted_tier"))
