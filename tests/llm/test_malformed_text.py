"""Test handling of invalid UTF-8, as found in web crawls. Spark stores string bytes without validating them."""

import pytest
from pyspark.sql import functions as F

from campaignmart.llm.html_text import extract_text
from campaignmart.llm.language import fit_language_model, identify_language
from campaignmart.llm.substrings import remove_repeated_passages
from campaignmart.sources.literals import create_literal_df
from tests.llm.corpus import random_text
from tests.support.results import to_tuples

# Synthetic test data with deliberately invalid bytes.
PASSAGE = random_text(1, 60).encode()
DAMAGE = b"caf\xe9 \xff\xfe"
ROWS = [
    (1, PASSAGE, "aa"),
    (2, PASSAGE + b" " + DAMAGE, "aa"),
    (3, b"\xc3", "bb"),
    (4, b"zzy\xe9 yzz", "bb"),
]


@pytest.fixture
def docs(spark):
    binary_df = create_literal_df(spark, ROWS, "doc_id long, text binary, lang string")
    return binary_df.withColumn("text", F.col("text").cast("string"))


def test_malformed_bytes_are_not_treated_as_letters(docs):
    predictions_df = identify_language(docs, fit_language_model(docs))
    assert dict(to_tuples(predictions_df.select("doc_id", "nearest_lang"))) == {
        1: "aa",
        2: "aa",
        3: "und",
        4: "bb",
    }


def test_passage_deduplication_preserves_malformed_bytes(docs):
    deduplicated_df = remove_repeated_passages(docs).select(
        "doc_id", F.col("kept_text").cast("binary")
    )
    assert dict(to_tuples(deduplicated_df)) == {
        doc_id: text for doc_id, text, _ in ROWS
    } | {2: DAMAGE}


def test_malformed_bytes_are_rendered_as_replacement_characters(docs):
    pages = docs.filter("doc_id = 4").withColumnRenamed("text", "html")
    assert extract_text(pages).first().text == "zzy\N{REPLACEMENT CHARACTER} yzz"
