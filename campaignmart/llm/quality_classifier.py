"""Document quality classifier using kernel ridge regression on text statistics, with probability calibration.

Random Fourier features approximate the Gaussian kernel with a fixed-width linear model (Rahimi and Recht, "Random
Features for Large-Scale Kernel Machines", NIPS 2007). The normal equations are additive, so they are aggregated per
partition and training uses all labelled rows. Isotonic regression then maps leave-one-out scores to the fraction of
high-quality documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.batches import (
    Columns,
    map_batches,
    to_utf8_bytes,
    with_computed_columns,
)
from campaignmart.llm.text_statistics import STATISTICS, text_statistics
from campaignmart.operators.joins import lookup
from campaignmart.sources.scratch import materialize, materialized

# Ridge scores are clipped to this range and binned at this width to bound the data collected for calibration.
SCORE_RANGE = (-0.5, 1.5)
SCORE_STEP = 0.001

# Clip z-scores to this magnitude so that outliers stay close to the training data.
MAX_DEVIATIONS = 5.0

# Maximum number of rows whose features are held in memory at once.
FEATURE_BATCH_ROWS = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map over text statistics whose dot products approximate a Gaussian kernel, plus an intercept term."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.means) / self.deviations, -MAX_DEVIATIONS, MAX_DEVIATIONS
        )
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(
            z_scores @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityModel:
    """A feature map, its ridge weights and a monotonic calibration curve from ridge score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_probabilities: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of high quality for each row of statistics."""
        return np.interp(
            self.features(statistics) @ self.weights,
            self.curve_scores,
            self.curve_probabilities,
        )


def score_quality(docs: DataFrame, labels: DataFrame, **fit_params) -> DataFrame:
    """Fit a model to ``labels`` (``doc_id``, ``quality``) and return ``doc_id`` and a ``score`` in [0, 1] per row.

    Each text is read once in full, and a document's score depends only on its text. Null text is scored as empty.
    Duplicate rows are each scored, and rows with a null id are scored but never labelled. Empty input produces empty
    output. See :func:`fit_quality_model` for ``fit_params`` and the handling of null, duplicate or missing labels.
    """
    statistics = materialize(document_statistics(docs))
    return apply_quality_model(
        statistics, fit_quality_model(statistics, labels, **fit_params)
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` array for each row."""
    stats_df = with_computed_columns(
        docs,
        lambda texts: [list(map(text_statistics, to_utf8_bytes(texts)))],
        "statistics array<float>",
    )
    return stats_df.select(F.col("doc_id").cast("long"), "statistics")


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 4.0,
    ridge: float = 0.05,
    seed: int = 42,
) -> QualityModel:
    """Fit a model on all labelled rows of :func:`document_statistics`.

    ``bandwidth`` is the kernel bandwidth in standard deviations. Null labels are ignored, and multiple labels for the
    same document are averaged. If there are no labels, the model always predicts 0.5.
    """
    mean_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    with materialized(
        lookup(statistics, mean_labels, ["doc_id"], "inner").select(
            "statistics", "label"
        )
    ) as train_df:
        features = _sample_fourier_features(train_df, n_features, bandwidth, seed)
        gram, moments = _normal_equations(train_df, features)
        inverse = np.linalg.inv(gram + ridge * np.eye(len(gram)))
        weights = inverse @ moments
        return QualityModel(
            features,
            weights,
            *fit_isotonic_curve(
                _pool_leave_one_out_scores(train_df, features, weights, inverse)
            )
        )


def apply_quality_model(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row of :func:`document_statistics`."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, values in _iter_statistics_matrices(batches):
            yield batch["doc_id"], model.probabilities(values)

    return map_batches(statistics, score_batches, "doc_id long, score double")


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ``bins``: (count, score sum, label sum) rows in ascending score order."""
    if not len(bins):
        return np.zeros(1), np.full(1, 0.5)
    merged = []
    for current in bins:
        while merged and merged[-1][2] / merged[-1][0] >= current[2] / current[0]:
            current = current + merged.pop()
        merged.append(current)
    counts, score_sums, label_sums = np.transpose(merged)
    return score_sums / counts, np.clip(label_sums / counts, 0, 1)


def _sample_fourier_features(
    train_df: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    stat_cols = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    means, stddevs = train_df.agg(
        F.array(*(F.coalesce(F.avg(col), F.lit(0.0)) for col in stat_cols)),
        F.array(*(F.greatest(F.stddev_pop(col), F.lit(0.01)) for col in stat_cols)),
    ).first()
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(scale=1 / bandwidth, size=(len(STATISTICS), n_features))
    return FourierFeatures(
        np.array(means),
        np.array(stddevs),
        frequencies,
        rng.uniform(0, 2 * np.pi, n_features),
    )


def _normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X.T @ X`` and ``X.T @ y``. Each task emits only the upper triangle of the augmented Gram matrix."""
    width = len(features.phases) + 2

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_gram = np.zeros((width, width))
        for batch, values in _iter_statistics_matrices(batches):
            augmented = np.column_stack([features(values), batch["label"].to_numpy()])
            partial_gram += augmented.T @ augmented
        indices = np.flatnonzero(np.triu(partial_gram))
        yield indices, partial_gram.flat[indices]

    partial_sums = map_batches(
        train_df, aggregate_partition, "cell long, product double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    upper = np.zeros((width, width))
    upper.flat[sums["cell"].to_numpy()] = sums["product"].to_numpy()
    gram = upper + np.triu(upper, 1).T
    return gram[:-1, :-1], gram[:-1, -1]


def _pool_leave_one_out_scores(
    train_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> np.ndarray:
    """Bin the training examples by leave-one-out score, computed in closed form from each example's leverage."""

    def score_leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, values in _iter_statistics_matrices(batches):
            design_matrix = features(values)
            labels = batch["label"].to_numpy()
            leverage = np.sum(design_matrix @ inverse * design_matrix, axis=1)
            yield np.clip(
                (design_matrix @ weights - leverage * labels) / (1 - leverage),
                *SCORE_RANGE
            ), labels

    scored = map_batches(train_df, score_leave_one_out, "score double, label double")
    bins = scored.groupBy(F.floor(F.col("score") / SCORE_STEP)).agg(
        F.count("*"), F.sum("score"), F.sum("label")
    )
    return np.array([row[1:] for row in sorted(bins.collect())], float)


def _iter_statistics_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), FEATURE_BATCH_ROWS):
            chunk = batch.slice(start, FEATURE_BATCH_ROWS)
            yield chunk, chunk["statistics"].flatten().to_numpy().reshape(
                len(chunk), -1
            )
