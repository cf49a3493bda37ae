"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Each language's vectors are
clustered with spherical k-means, so different scripts and registers get their own centroids. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if its distance exceeds the radius learned
from that language's training texts.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.errors import DataError
from campaignmart.functions.randomness import uniform
from campaignmart.llm.batches import (
    Columns,
    to_strings,
    map_batches,
    text_slices,
    with_computed_columns,
)

UNDETERMINED = "und"

LONGEST_NGRAM = 3
FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS

# Maximum number of centroids per model. Caps the broadcast size at 128 MiB.
MAX_CENTROIDS = 2048

# A language's radius is this quantile of its training distances, plus this fraction of the remaining distance to 1.
RADIUS_QUANTILE = 0.99
RADIUS_SLACK = 0.25

# Clustering has converged when an iteration improves the mean cosine similarity by less than this.
CLUSTER_TOLERANCE = 1e-5

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, a matrix with one column per centroid, and each centroid's language and radius."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Return the nearest centroid's language and cosine similarity, and whether the text is outside its radius."""
        features, counts = ngram_counts(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        similarities = _normalized_tfidf(
            features, counts, self.idf
        ) @ self.centroids.take(features, axis=0)
        nearest = similarities.argmax()
        similarity = min(float(similarities[nearest]), 1.0)
        return self.languages[nearest], similarity, 1 - similarity > self.radii[nearest]


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest_lang``, ``score`` (cosine similarity), ``rejected`` and ``language`` (``und`` if rejected).

    Classifies full texts without a shuffle. Null texts and texts without letters are rejected as ``und`` with score 0,
    as are all texts if the model has no languages. Ties go to the first language in code point order. Malformed bytes
    count as non-letters. Rows are classified independently, ignoring other columns, so duplicates are preserved and
    empty input gives empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    scored_df = with_computed_columns(
        docs,
        lambda texts: list(
            zip(*map(model_bc.value.classify, to_strings(texts)), strict=True)
        ),
        "nearest_lang string, score double, rejected boolean",
    )
    return scored_df.withColumn(
        "language",
        F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest_lang")),
    )


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    seed: int = 42,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies use all of those rows. Each language's centroids are fitted on a hash-based sample of at most
    ``sample_per_language`` distinct texts, so partitioning and duplicates do not affect the sample.
    """
    labelled_df = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    idf = _compute_idf(labelled_df)

    def fit_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for language, samples in zip(
                batch["lang"].to_pylist(), batch["texts"], strict=True
            ):
                centroids, radius = _fit_language(
                    samples.values, idf, centroids_per_language
                )
                yield [language] * len(centroids), range(len(centroids)), list(
                    centroids
                ), [radius] * len(centroids)

    samples_df = _sample_ngram_counts(labelled_df, sample_per_language, seed)
    fitted_df = map_batches(
        samples_df,
        fit_centroids,
        "lang string, number int, centroid array<float>, radius double",
    )
    table = (
        fitted_df.limit(MAX_CENTROIDS + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("number", "ascending")])
    )
    if len(table) > MAX_CENTROIDS:
        raise DataError(
            f"The languages need more than {MAX_CENTROIDS} centroids; give each fewer"
        )
    centroids = (
        table["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    )
    return LanguageModel(
        idf, centroids.T.copy(), table["lang"].to_pylist(), table["radius"].to_pylist()
    )


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram indices and counts, after lowercasing and collapsing runs of non-letters to one space."""
    code_points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), "<u4")
    is_letter = _build_letter_mask().take(code_points)
    if not is_letter.any():
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    characters = np.where(is_letter, code_points, _SPACE)[keep_mask]
    hashes = [characters * _GOLDEN_RATIO]
    for offset in range(1, LONGEST_NGRAM):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ characters[offset:])
            * _GOLDEN_RATIO
        )
    counts = np.bincount(np.concatenate(hashes) >> (32 - FEATURE_BITS))
    features = np.flatnonzero(counts > 0)
    return features.astype(np.int32), counts[features].astype(np.int32)


def spherical_kmeans(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Cluster unit vectors and return at most ``n_clusters`` unit centroids.

    The first vectors are the initial centroids, so the input must be in random order.
    """
    centroids, score = vectors[:n_clusters], -1.0
    while True:
        similarities = vectors @ centroids.T
        nearest = similarities.argmax(axis=1)
        sums = (np.unique(nearest)[:, None] == nearest).astype(vectors.dtype) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        score, previous_score = similarities.max(axis=1).mean(), score
        if score - previous_score < CLUSTER_TOLERANCE:
            return centroids


def _compute_idf(labelled_df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF. Each task emits one count per feature, plus its document count as an extra feature."""

    def count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        frequencies = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            frequencies[FEATURES] += len(batch)
            for row_slice in text_slices(batch["text"]):
                for text in to_strings(batch["text"][row_slice]):
                    frequencies[ngram_counts(text)[0]] += 1
        seen_features = np.flatnonzero(frequencies)
        yield seen_features, frequencies[seen_features]

    partial_counts_df = map_batches(
        labelled_df.select("text"), count_frequencies, "feature long, texts long"
    )
    counts_table = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    totals = np.zeros(FEATURES + 1)
    totals[counts_table["feature"].to_numpy()] = counts_table["texts"].to_numpy()
    return (1 + np.log((1 + totals[FEATURES]) / (1 + totals[:FEATURES]))).astype(
        np.float32
    )


def _sample_ngram_counts(labelled_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return n-gram counts for the ``size`` distinct texts per language with the lowest sampling hash (``ticket``).

    The hash threshold is derived from each language's approximate distinct count, so only about twice the sample size
    is shuffled, regardless of how many texts the language has.
    """
    hashed_df = labelled_df.withColumn("ticket", uniform(seed, "text"))
    lang_counts = (
        hashed_df.groupBy("lang")
        .agg(F.approx_count_distinct("ticket"))
        .limit(MAX_CENTROIDS + 1)
        .collect()
    )
    thresholds = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, 2 * (size + 10) / count)
        )
    )
    is_sampled = F.col("ticket") < thresholds.cast("map<string, double>")[F.col("lang")]
    sampled_df = hashed_df.filter(is_sampled).dropDuplicates(["lang", "ticket"])
    ngrams_df = with_computed_columns(
        sampled_df,
        lambda texts: list(zip(*map(ngram_counts, to_strings(texts)), strict=True)),
        "features array<int>, counts array<int>",
    )
    samples = F.slice(
        F.sort_array(F.collect_list(F.struct("ticket", "features", "counts"))), 1, size
    )
    return (
        ngrams_df.filter(F.size("features") > 0)
        .groupBy("lang")
        .agg(samples.alias("texts"))
    )


def _fit_language(
    samples: pa.StructArray, idf: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, float]:
    vectors = np.zeros((len(samples), FEATURES), np.float32)
    for vector, sample in zip(vectors, samples, strict=True):
        features = sample["features"].values.to_numpy()
        vector[features] = _normalized_tfidf(
            features, sample["counts"].values.to_numpy(), idf
        )
    centroids = spherical_kmeans(vectors, n_clusters)
    base_radius = float(
        np.quantile(1 - (vectors @ centroids.T).max(axis=1), RADIUS_QUANTILE)
    )
    return centroids, base_radius + RADIUS_SLACK * (1 - base_radius)


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return weights / np.linalg.norm(weights)


@cache
def _build_letter_mask() -> np.ndarray:
    """Build a boolean mask, indexed by code point, that is true for letters."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
