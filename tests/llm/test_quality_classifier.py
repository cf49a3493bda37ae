"""Test the quality classifier's components against reference formulas, and the full model on held-out documents."""

import numpy as np
import pytest

from campaignmart.llm import quality_classifier as classifier
from campaignmart.llm.queries import quality_scores
from campaignmart.llm.text_statistics import STATISTICS, text_statistics
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.warehouse import Warehouse
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.results import to_multiset, column, to_tuples

TEXTS = [
    random_text(n, 30 + n).replace(" ", " " if n % 3 else "### ") for n in range(90)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(60)]


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def test_statistics_are_finite_for_any_text():
    for text in [*filter(None, EDGE_CASE_TEXTS), "", "x" * 300_000]:
        values = text_statistics(text.encode())
        assert values.shape == (len(STATISTICS),) and np.isfinite(values).all()


def test_weights_match_ridge_regression_and_features_approximate_gaussian_kernel(spark):
    statistics_df = classifier.document_statistics(documents(spark, enumerate(TEXTS)))
    model = classifier.fit_quality_model(
        statistics_df, labels(spark, LABELS), bandwidth=4, ridge=0.1
    )
    values = np.array([text_statistics(text.encode()) for text in TEXTS[:60]])
    features = model.features(values)
    targets = np.array(LABELS)[:, 1]
    assert np.allclose(
        model.weights,
        np.linalg.solve(
            features.T @ features + 0.1 * np.eye(385), features.T @ targets
        ),
    )
    scaled_values = values / model.features.deviations
    kernel = np.exp(
        -((scaled_values[:, None] - scaled_values) ** 2).sum(axis=2) / (2 * 4**2)
    )
    assert np.abs(features[:, :-1] @ features[:, :-1].T - kernel).mean() < 0.06


def test_isotonic_regression_matches_max_min_formula():
    targets = np.random.default_rng(0).integers(0, 2, 40)
    _, levels = classifier.fit_isotonic_curve(
        np.column_stack([np.ones(40), np.arange(40), targets])
    )
    expected = [
        max(
            min(targets[start : end + 1].mean() for end in range(n, 40))
            for start in range(n + 1)
        )
        for n in range(40)
    ]
    assert levels.tolist() == pytest.approx(sorted(set(expected)))


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rows = [
        *enumerate([*TEXTS, *EDGE_CASE_TEXTS, random_text(1, 50_000)]),
        (61, TEXTS[61]),
        (None, TEXTS[61]),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "statistics", "score", "label", "quality"
    )
    scored_df = classifier.score_quality(
        docs, labels(spark, [*LABELS, (1, 1), (2, None), (None, 0), (999, 0)])
    )
    scores = dict(to_tuples(scored_df))
    assert to_multiset(scored_df.select("doc_id")) == to_multiset(docs.select("doc_id"))
    assert all(0 <= score <= 1 for score in scores.values())
    assert [scores[n] > 0.5 for n in range(60, 90)] == [
        n % 3 > 0 for n in range(60, 90)
    ]
    assert (scores[None], scores[90]) == pytest.approx((scores[61], scores[91]))


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(0, 1)], 1.0)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, known, score):
    assert (
        column(
            classifier.score_quality(
                documents(spark, enumerate(TEXTS[:3])), labels(spark, known)
            ),
            "score",
        )
        == [score] * 3
    )


def test_empty_input_returns_no_rows(spark):
    assert classifier.score_quality(
        documents(spark, []), labels(spark, LABELS)
    ).isEmpty()


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark, large_dir):
    labelled_df = quality_scores(spark, large_dir).join(
        Warehouse(spark, large_dir).table("labels"), "doc_id"
    )
    held_out_pdf = labelled_df.where("held_out").toArrow().to_pandas()
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.95
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.quality.mean(), abs=0.01
    )
