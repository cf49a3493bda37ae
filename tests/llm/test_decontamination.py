"""Test the suffix automaton and decontamination operators against a brute-force window search."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from campaignmart.llm import window_filter
from campaignmart.llm.decontamination import decontaminate, find_contamination
from campaignmart.llm.suffix_automaton import SuffixAutomaton
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.warehouse import Warehouse
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.results import assert_results_equal, to_multiset, column
from tests.support.settings import recorded_writes

# Synthetic benchmark items.
QUESTION = random_text(1, 30).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[10:])),
    (2, "Two, words"),
    (3, "?!"),
    (4, None),
    (None, "É"),
]


def normalise_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_occurrences(words, items, window):
    occurrences = set()
    for item_index, item in enumerate(items):
        size = min(window, len(item))
        item_ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        occurrences |= {
            (pos, pos + size, item_index)
            for pos in range(len(words))
            if tuple(words[pos : pos + size]) in item_ngrams
        }
    return occurrences


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_literal_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("window", [1, 2, 5])
def test_automaton_finds_all_matching_windows(window):
    rng = random.Random(window)
    for _ in range(300):
        items = [
            rng.choices("abc", [5, 3, 1], k=rng.randrange(12))
            for _ in range(rng.randrange(6))
        ]
        words, automaton = rng.choices("abcd", [10, 6, 2, 1], k=60), SuffixAutomaton(
            items, window
        )
        matches = {
            (start, end, item)
            for start, end, window_id in automaton.matches(words)
            for item in automaton.items_of_window[window_id]
        }
        assert matches == find_occurrences(words, items, window)


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 100])
def test_contamination_matches_brute_force_for_any_automaton_count(
    spark, either_size, automaton_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(QUESTION[start:end])
            for start, end in [(0, 12), (0, 13), (5, 25), (15, 30)]
        ),
        "_".join(QUESTION).upper() + " two-WORDS é É",
        *(
            f"{random_text(2, num_filler_words)} two words"
            for num_filler_words in (38, 39)
        ),
        f"{random_text(3, 80_000)} {' '.join(QUESTION)}",
    ]
    rows = [*enumerate(texts), (None, "two words"), (None, "two words")]

    def compute_expected(text):
        words = normalise_words(text)
        occurrences = find_occurrences(
            words, [normalise_words(item) for _, item in BENCHMARK_ITEMS], 13
        )
        hit_positions = {
            pos for start, end, _ in occurrences for pos in range(start, end)
        }
        item_ids = sorted(
            {
                str(BENCHMARK_ITEMS[item_index][0] or "")
                for *_, item_index in occurrences
            }
        )
        return (
            len(words),
            len(hit_positions),
            tuple(item_ids),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )

    docs = with_conflicting_columns(
        documents(spark, rows), "row", "spans", "n_hit", "ids"
    )
    result_rows = find_contamination(
        docs,
        benchmark(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1]),
        automaton_bytes=automaton_bytes,
    ).collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in result_rows
    ) == Counter((doc_id, *compute_expected(text)) for doc_id, text in rows)
    assert all(
        prev_span.end < next_span.start
        for row in result_rows
        for prev_span, next_span in pairwise(row.spans)
    )


@pytest.mark.parametrize(("max_cells", "suspects"), [(1 << 22, 3), (1, 203)])
def test_window_filter_flags_all_hits_with_false_positives_only_when_saturated(
    spark, monkeypatch, max_cells, suspects
):
    monkeypatch.setattr(window_filter, "MAX_CELLS", max_cells)
    matching_texts = [
        f"{random_text(2, 50)} {' '.join(QUESTION[17:])}",
        "TWO words",
        "só É",
    ]
    texts = [
        *matching_texts,
        *(random_text(seed, 100) for seed in range(100, 300)),
        None,
        "",
    ]
    benchmark_df = benchmark(spark, [*BENCHMARK_ITEMS, (5, random_text(5, 400))])
    flagged_df = window_filter.flag_candidates(
        documents(spark, enumerate(texts)), benchmark_df, 13
    )
    assert column(flagged_df.filter("suspect"), "doc_id") == list(range(suspects))


def test_multiple_automata_add_only_one_corpus_scan(spark, sample_dir):
    docs, benchmark_df = Warehouse(spark, sample_dir).tables("documents", "benchmark")
    bytes_per_automaton = benchmark_df.selectExpr(
        "sum(octet_length(text)) DIV 5"
    ).first()[0]
    with recorded_writes() as plans:
        result_df = find_contamination(
            docs, benchmark_df, automaton_bytes=bytes_per_automaton
        )
    assert sum("documents.parquet" in plan for plan in plans.values()) == 1
    assert_results_equal(result_df, find_contamination(docs, benchmark_df))


def test_drops_contaminated_documents_and_removes_long_spans_from_others(spark):
    passage = " ".join(QUESTION[:14])
    prefix = f"({random_text(2, 400)}, "
    suffix = f"{random_text(3, 400)}!"
    rows = [
        (1, f"{prefix}{passage}. {suffix} {passage}"),
        (2, f"{passage} {suffix}"),
        (3, f"{prefix} two words"),
        (4, None),
        (5, f"short {passage}"),
    ]
    cleaned_df = decontaminate(
        with_conflicting_columns(documents(spark, rows), "original", "contaminated"),
        benchmark(spark),
    )
    expected = [(1, f"{prefix}\n{suffix} \n"), (2, f"\n{suffix}"), *rows[2:4]]
    assert to_multiset(cleaned_df) == {
        (*row, "clash", "clash", "clash"): 1 for row in expected
    }


def test_empty_tables(spark):
    assert decontaminate(documents(spark, []), benchmark(spark)).isEmpty()
    assert column(
        find_contamination(documents(spark, [(1, "two words")]), benchmark(spark, [])),
        "n_hit",
    ) == [0]
