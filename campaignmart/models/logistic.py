"""Logistic regression with feature hashing, which needs no vocabulary and handles unseen categories."""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.errors import ConvergenceWarning
from campaignmart.sources.scratch import materialized

HASH_SLOTS = 1 << 14

# L2 regularization is equivalent to a Gaussian prior with this variance. It only matters for rare categories.
PRIOR_VARIANCE = 0.1


@dataclass(frozen=True)
class PropensityModel:
    """A fitted propensity model. Falls back to ``base_rate`` unless the training data contains both classes."""

    inputs: Mapping[str, Column]
    base_rate: float
    model: LogisticRegressionModel | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of the positive class. It is never null."""
        if self.model is None:
            return df.withColumn("score", F.lit(self.base_rate))
        predictions = self.model.transform(_with_feature_vector(df, self.inputs))
        return predictions.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias("score")
        )


def fit_propensity(
    train_df: DataFrame,
    inputs: Mapping[str, Column],
    label: Column,
    weight: Column | None = None,
    tolerance: float = 1e-4,
    max_iterations: int = 500,
) -> PropensityModel:
    """Fit a logistic regression for ``label``. String and boolean inputs are categorical; null inputs are ignored.

    Training stops when the loss or its gradient changes by less than ``tolerance`` relative to the loss. If
    ``max_iterations`` is reached first, a :class:`ConvergenceWarning` is issued.
    """
    target_cols = {
        "label": label.cast("double"),
        "weight": F.lit(1.0) if weight is None else weight,
    }
    with materialized(
        _with_feature_vector(train_df, inputs)
        .withColumns(target_cols)
        .select("features", *target_cols)
    ) as dataset:
        n_rows, n_positives = dataset.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        base_rate = (n_positives + 1) / (n_rows + 2)
        if n_positives in (0, n_rows):
            return PropensityModel(inputs, base_rate)
        model = LogisticRegression(
            weightCol="weight",
            regParam=1 / (PRIOR_VARIANCE * n_rows),
            standardization=False,
            tol=tolerance,
            maxIter=max_iterations,
        ).fit(dataset)
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"The model did not converge in {max_iterations} iterations",
            ConvergenceWarning,
            stacklevel=2,
        )
    return PropensityModel(inputs, base_rate, model)


def _with_feature_vector(df: DataFrame, inputs: Mapping[str, Column]) -> DataFrame:
    input_cols = {f"_input_{name}": column for name, column in inputs.items()}
    hasher = FeatureHasher(
        inputCols=list(input_cols), outputCol="features", numFeatures=HASH_SLOTS
    )
    return hasher.transform(df.withColumns(input_cols)).drop(*input_cols)
