"""Test language identification on synthetic languages and held-out documents."""

import numpy as np
import pytest

from campaignmart.llm import language
from campaignmart.llm.queries import languages
from campaignmart.sources.warehouse import Warehouse
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.results import to_multiset, to_tuples

# Synthetic languages. The last one uses two scripts, so a single centroid cannot represent it.
ALPHABETS = [("aa", "aeiklmn"), ("bb", "aeirstu"), ("cc", "αβγδεζη"), ("cc", "абвгдеж")]
TRAINING_ROWS = [
    (n, random_text(n, 80, ALPHABETS[n % 4][1]), ALPHABETS[n % 4][0])
    for n in range(120)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "dd"),
        (1, "123", "dd"),
        (2, random_text(0, 80, "xyz"), None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*TRAINING_ROWS, *invalid_rows], "lang string"),
        "ticket",
        "features",
    )
    return language.fit_language_model(docs, sample_per_language=25)


def test_identifies_each_script_and_rejects_unknown_languages(spark, model):
    language_by_text = {
        random_text(500, 80, alphabet): lang for lang, alphabet in ALPHABETS
    } | {random_text(501, 80, "xyzvw"): "und"}
    language_by_text[random_text(502, 60_000, ALPHABETS[0][1])] = "aa"
    predictions_df = language.identify_language(
        documents(spark, enumerate(language_by_text)), model
    )
    assert (
        dict(to_tuples(predictions_df.select("text", "language"))) == language_by_text
    )
    assert predictions_df.where(
        "NOT rejected AND score < 0.75 OR nearest_lang = 'und'"
    ).isEmpty()
    assert set(model.languages) == {"aa", "bb", "cc"} and len(model.languages) > 6


def test_nearest_language_is_undetermined_only_for_text_without_letters(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "language",
    )
    predictions_df = language.identify_language(docs, model).selectExpr(
        "text", "nearest_lang = 'und'", "score BETWEEN 0 AND 1"
    )
    assert to_multiset(predictions_df) == {
        (text, not any(map(str.isalpha, text or "")), True): 2
        for text in EDGE_CASE_TEXTS
    }


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    docs = documents(spark, reversed(TRAINING_ROWS), "lang string").repartition(5)
    assert np.allclose(
        language.fit_language_model(docs, sample_per_language=25).centroids,
        model.centroids,
    )


def test_counts_padded_lowercase_ngrams():
    _, counts = language.ngram_counts("Ab, 12 ab!")
    assert sorted(counts) == sorted([3, 2, 2] + [2, 2, 2] + [2, 2, 1])


def test_untrained_model_predicts_undetermined(spark):
    empty_df = documents(spark, [], "lang string")
    untrained_model = language.fit_language_model(empty_df)
    assert language.identify_language(empty_df, untrained_model).isEmpty()
    assert untrained_model.classify("words") == ("und", 0.0, True)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions_df = languages(spark, sample_dir).join(
        Warehouse(spark, sample_dir).table("documents"), "doc_id"
    )
    held_out_pdf = predictions_df.where("held_out").toArrow().to_pandas()
    assert (held_out_pdf.lang == held_out_pdf.lang_pred).groupby(
        held_out_pdf.lang
    ).mean().min() > 0.95
    assert held_out_pdf.rejected.mean() < 0.03
