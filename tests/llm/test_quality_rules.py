"""Test quality rule evaluation against a pure Python reference, along with filtering policies and rule ablations."""

import random
import re
from collections import Counter
from unicodedata import category

from campaignmart.llm import quality_rules as rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split_words,
    with_conflicting_columns,
)
from tests.support.results import (
    assert_results_equal,
    to_multiset,
    physical_plan,
    to_tuples,
)

CLEAN_TEXT = random_text(0, 60)
FAILING_TEXTS = {
    "too_few_words": random_text(1, 19),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": CLEAN_TEXT.replace(" ", " | "),
    "repeated_lines": CLEAN_TEXT + "\nread more" * 4,
    "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "long_words": " ".join(word * 9 for word in CLEAN_TEXT.split()),
    "few_letters": random_text(2, 60, "0123456789"),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
}


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\n \n"], [9, 3, 2, 1], k=size))
        for size in range(80)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                "x " * 8,
                "x " * 9,
                random_text(3, 60_000) * 2,
            ]
        ),
        (None, CLEAN_TEXT),
        (0, None),
    ]
    evaluated_df = rules.evaluate_rules(
        with_conflicting_columns(
            documents(spark, rows), "n_words", "words", "failed_rules"
        )
    )
    metrics_df = evaluated_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert to_multiset(metrics_df) == Counter(
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in rows
    )


def test_window_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(rules.F, "xxhash64", lambda *cols: rules.F.lit(0))
    texts = [CLEAN_TEXT, f"{CLEAN_TEXT} {random_text(1, 5)} {random_text(0, 10)}"]
    evaluated_df = rules.evaluate_rules(documents(spark, enumerate(texts)))
    assert dict(to_tuples(evaluated_df.select("doc_id", "n_repeat_words"))) == {
        0: 0,
        1: 20,
    }


def test_letters_and_capitals_are_counted_in_every_script(spark):
    def count_letters_and_capitals(text):
        categories = [category(character) for character in text or ""]
        return sum(code[0] in "LM" for code in categories), categories.count("Lu")

    texts = [*EDGE_CASE_TEXTS, "Привет, мир! हिन्दी"]
    evaluated_df = rules.evaluate_rules(documents(spark, enumerate(texts)))
    assert to_multiset(
        evaluated_df.select("text", "n_letters", "n_capitals")
    ) == Counter((text, *count_letters_and_capitals(text)) for text in texts)


def test_each_rule_sets_its_own_bit(spark):
    expected = {text: rules.rule_bit(name) for name, text in FAILING_TEXTS.items()} | {
        CLEAN_TEXT: 0,
        None: 1,
        "": 1,
    }
    assert list(FAILING_TEXTS) == list(rules.RULES)
    evaluated_df = rules.evaluate_rules(documents(spark, enumerate(expected)))
    assert dict(to_tuples(evaluated_df.select("text", "failed_rules"))) == expected


def test_policies_and_ablations_require_only_failed_rules_bitmask(spark):
    texts = [
        CLEAN_TEXT,
        CLEAN_TEXT,
        *FAILING_TEXTS.values(),
        FAILING_TEXTS["too_few_words"].upper(),
    ]
    bitmask_df = rules.evaluate_rules(documents(spark, enumerate(texts))).select(
        "failed_rules"
    )
    assert to_multiset(
        rules.apply_policy(bitmask_df, rules.BASE_POLICY).drop("failed_rules")
    ) == {(True, 1): 9, (False, 1): 3}
    ablations = {
        row[:2]: row[2:] for row in to_tuples(rules.rule_ablations(bitmask_df))
    }
    assert len(ablations) == 2 * len(rules.RULES)
    assert ablations[1, "mostly_capitals"] == (False, 2, 9, 8, 9)
    assert ablations[2, "mostly_capitals"] == (True, 2, 2, 2, 3)


def test_filter_preserves_columns_and_computes_metrics_once_without_udfs_or_shuffles(
    spark, tmp_path
):
    rows = [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (2, None), (None, CLEAN_TEXT)]
    with_conflicting_columns(
        documents(spark, rows), "row", "n_words", "kept"
    ).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    filtered_df = rules.drop_rejected(docs)
    plan = physical_plan(filtered_df)
    assert (
        plan.count("array_remove(")
        == physical_plan(rules.evaluate_rules(docs)).count("array_remove(")
        > 0
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert_results_equal(filtered_df, docs.filter("text IS NOT NULL"))


def test_empty_input_returns_no_rows(spark):
    evaluated_df = rules.evaluate_rules(documents(spark, []))
    assert evaluated_df.isEmpty() and rules.rule_ablations(evaluated_df).isEmpty()
