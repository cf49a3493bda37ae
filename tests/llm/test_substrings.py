"""Tests for factorization and repeated passage removal against a brute-force index of all word windows."""

import random
from collections import Counter

import pytest

from campaignmart.llm.substrings import (
    Factor,
    Reference,
    factorize,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split_words,
    with_conflicting_columns,
)


def remove_duplicate_spans(rows, window_size):
    def get_windows(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_window |= dict.fromkeys(get_windows(split_words(text)), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, window in enumerate(get_windows(words))
            if doc_id is not None and min_id_by_window[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def assert_duplicate_spans_removed(spark, rows, window_size, **options):
    docs_df = with_conflicting_columns(
        documents(spark, rows), "block", "blocks", "words", "n_words"
    )
    result_rows = remove_repeated_passages(docs_df, window_size, **options).collect()
    assert Counter(row[:4] for row in result_rows) == Counter(
        remove_duplicate_spans(rows, window_size)
    )
    return result_rows


def test_factorize_finds_overlapping_matches():
    references = [Reference(1, 10, list("abcd")), Reference(2, 0, list("cdef"))]
    assert factorize(list("xabcdefy"), references, 3) == [
        Factor(1, 4, 1, 10),
        Factor(3, 4, 2, 0),
    ]


def test_passage_removal_matches_brute_force(spark, either_size):
    shared_text = random_text(0, 60)
    long_text = random_text(1, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text[200_000:]} {long_text[:999]}",
        *(" ".join(shared_text.split()[:size]) for size in (12, 13, 13, 14)),
        *(
            f"{random_text(n, n)}\n{shared_text}\t{random_text(-n, 5)} {shared_text}"
            for n in range(2, 60)
        ),
        shared_text.upper(),
        *("echo " * size for size in (300, 13, 500)),
    ]
    rows = [
        *enumerate(texts, -3),
        (2**63 - 1, shared_text),
        (-(2**63), random_text(7, 20)),
        (None, shared_text),
    ]
    assert_duplicate_spans_removed(
        spark,
        [
            *rows,
            *[(500, random_text(99, 30))] * 2,
            (500, shared_text),
            (501, random_text(99, 30)),
        ],
        13,
    )


@pytest.mark.parametrize("size", [1, 7])
def test_results_and_factor_sources_are_correct_with_small_blocks_and_many_shuffles(
    spark, size
):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(80)]
    result_rows = assert_duplicate_spans_removed(
        spark,
        list(enumerate(texts)),
        size,
        block_windows=5,
        bucket_entries=20,
        bits_per_shuffle=2,
    )
    for row in result_rows:
        for start, length, source_id, offset in row.factors:
            assert source_id < row.doc_id and length >= size
            assert (
                texts[row.doc_id].split()[start:][:length]
                == texts[source_id].split()[offset:][:length]
            )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_corpus_without_full_windows_is_unchanged(spark, rows):
    assert_duplicate_spans_removed(spark, rows, 13)
