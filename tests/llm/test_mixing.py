"""Test apportionment against reference implementations, and per-source sampling in a data mix."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from campaignmart.llm import mixing
from campaignmart.llm.apportionment import capped_shares, sainte_lague
from campaignmart.llm.queries import MIX, source_mix
from campaignmart.sources.scratch import materialize
from campaignmart.sources.warehouse import Warehouse
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    count_shuffled_rows,
    split_words,
    with_conflicting_columns,
)
from tests.support.results import assert_results_equal, physical_plan
from tests.support.settings import spark_settings

SOURCES = ["a"] * 6 + ["b", "Z", "é", None, ""]
ROWS = [
    (n, random_text(n, n % 90).replace("a ", "a\n"), SOURCES[n % 11])
    for n in range(600)
]
ROWS += [
    (600, random_text(1, 40_000), "a"),
    (601, "three small words", "tiny"),
    (602, None, "void"),
]
ROWS += [(n, text, "b") for n, text in enumerate(EDGE_CASE_TEXTS, 700)]


def allocate_capped_shares(total, weights, caps):
    capped_sources = set()
    while True:
        remaining = Fraction(total - sum(caps[source] for source in capped_sources))
        remaining_weight = sum(
            weight
            for source, weight in enumerate(weights)
            if source not in capped_sources
        )
        shares = [
            (
                caps[n]
                if n in capped_sources
                else remaining * weight / (remaining_weight or 1)
            )
            for n, weight in enumerate(weights)
        ]
        if not (
            over_cap := {
                source for source, share in enumerate(shares) if share > caps[source]
            }
        ):
            return shares
        capped_sources |= over_cap


@pytest.mark.parametrize("seed", range(10))
def test_apportionment_matches_reference_implementations(seed):
    rng = random.Random(seed)
    weights = rng.choices([0, 1, 2, 3, 5, 15], k=7)
    caps = rng.choices([0, 2, 9, 100], k=7)
    seats = [0] * 7
    for total_seats in range(120):
        assert sainte_lague(total_seats, weights, caps) == seats
        assert capped_shares(total_seats, weights, caps) == allocate_capped_shares(
            total_seats, weights, caps
        )
        if eligible_sources := [
            n for n in range(7) if weights[n] and seats[n] < caps[n]
        ]:
            seats[
                max(
                    eligible_sources,
                    key=lambda n: Fraction(weights[n], 2 * seats[n] + 1),
                )
            ] += 1


def test_sainte_lague_scales_to_large_totals():
    assert sainte_lague(8 * 10**12, [5, 2, 1], [10**13] * 3) == [
        5 * 10**12,
        2 * 10**12,
        10**12,
    ]


def test_selection_meets_source_targets_and_shard_quotas(spark, either_size):
    rows = [*ROWS, ROWS[5], (None, "no id", "b")]
    docs = with_conflicting_columns(
        documents(spark, rows, "source string"), "size", "target", "row", "range"
    )
    selected_rows = mixing.select_blocks(docs, MIX).collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    shard_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    for row in selected_rows:
        position_counts = Counter(
            (p.epoch, pos)
            for p in row.pieces
            for pos in range(p.first_word, p.first_word + p.n_words)
        )
        assert all(
            count == 1 and epoch < 3 and 0 <= pos < row.size
            for (epoch, pos), count in position_counts.items()
        )
        sampled_sizes[row.source] += len(position_counts)
        for piece in row.pieces:
            shard_sizes[row.source, piece.shard] += piece.n_words

    source_order = ["", "Z", "a", "b", "tiny", "void", "é", None]
    shares = allocate_capped_shares(
        source_sizes.total(),
        [5, 2, 1, 5, 2, 1, 5, 2],
        [3 * source_sizes[source] for source in source_order],
    )
    targets = dict(zip(source_order, map(float, shares), strict=True))
    assert Counter(row[:5] for row in selected_rows) == Counter(
        (doc_id, source, len(split_words(text)), source_sizes[source], targets[source])
        for doc_id, text, source in rows
    )
    assert (
        sampled_sizes == pytest.approx(targets, rel=0.005)
        and sampled_sizes["tiny"] == 9
    )
    for plan in mixing.plan_mix(source_sizes, MIX):
        quotas = [
            end - start
            for start, end in zip([0, *plan.shard_ends], plan.shard_ends, strict=False)
        ]
        assert [
            -(-shard_sizes[plan.source, shard] // plan.block_words)
            for shard in range(8)
        ] == quotas
        assert max(quotas) - min(quotas) <= 2


def test_selection_depends_on_seed_but_not_row_order_or_partitioning(spark):
    docs = documents(spark, ROWS, "source string")
    baseline = mixing.select_blocks(docs, MIX).toArrow()
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_results_equal(
            mixing.select_blocks(
                documents(spark, reversed(ROWS), "source string"), MIX
            ),
            baseline,
        )
    assert mixing.select_blocks(docs, replace(MIX, seed=1)).toArrow().sort_by(
        "doc_id"
    ) != baseline.sort_by("doc_id")


@pytest.mark.parametrize("recipe", [MIX, replace(MIX, total_words=9000, seed=3)])
def test_mix_contains_exactly_the_selected_words(spark, recipe):
    docs = with_conflicting_columns(
        documents(spark, ROWS, "source string"), "pieces", "words"
    )
    text_by_id = {doc_id: text for doc_id, text, _ in ROWS}
    selected_words = defaultdict(list)
    for row in mixing.select_blocks(docs, recipe).collect():
        words = split_words(text_by_id[row.doc_id])
        for piece in row.pieces:
            selected_words[row.doc_id, piece.epoch] += words[
                piece.first_word : piece.first_word + piece.n_words
            ]
    mixed_df = mixing.mix_documents(docs, recipe)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns
    assert sorted((row.doc_id, split_words(row.text)) for row in rows) == sorted(
        (doc_id, w) for (doc_id, _), w in selected_words.items()
    )
    assert all(
        r.text == text_by_id[r.doc_id]
        for r in rows
        if split_words(r.text) == split_words(text_by_id[r.doc_id])
    )
    assert (
        max(
            Counter(
                row.source for row in rows if row.text != text_by_id[row.doc_id]
            ).values()
        )
        <= 3
    )


def test_texts_are_shuffled_once(spark, sample_dir, as_if_large):
    plan = physical_plan(
        mixing.mix_documents(Warehouse(spark, sample_dir).table("documents"), MIX)
    )
    assert len(re.findall(r"\) Exchange\nInput [^\n]*(?:row|text)#", plan)) == 1


def test_shuffles_only_documents_near_selected_block_boundaries(spark):
    docs = materialize(
        documents(
            spark,
            [(n, random_text(n, 7), "ab"[n % 2]) for n in range(4000)],
            "source string",
        )
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert 0 < count_shuffled_rows(mixing.mix_documents(docs, MIX)) < 500


def test_column_can_be_replaced_after_mixing_stored_corpus(spark, sample_dir):
    docs = Warehouse(spark, sample_dir).table("documents")
    mixed_df = materialize(
        mixing.mix_documents(docs, MIX).withColumn(
            "n_chars", F.length("text").cast("long")
        )
    )
    word_counts = Counter(
        row.doc_id for row in mixed_df.collect() for _ in split_words(row.text)
    )
    assert word_counts == dict(
        source_mix(spark, sample_dir)
        .where("taken > 0")
        .select("doc_id", "taken")
        .collect()
    )


def test_recipe_supports_explicit_source_weights_and_total_words(spark):
    mixed_df = mixing.mix_documents(
        documents(spark, ROWS, "source string"), mixing.Recipe({"a": 3, None: 1}, 400)
    )
    assert Counter(
        row.source for row in mixed_df.collect() for _ in split_words(row.text)
    ) == {"a": 300, None: 100}


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows, "source string")
    assert mixing.select_blocks(docs, MIX).where(
        "target = 0 AND size(pieces) = 0"
    ).count() == len(rows)
    assert mixing.mix_documents(docs, MIX).isEmpty()


def test_sample_corpus_mix_meets_source_targets(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir).join(
        Warehouse(spark, sample_dir).table("documents"), "doc_id"
    )
    by_source = mix_df.toArrow().to_pandas().groupby("source")
    assert by_source.taken.sum().tolist() == pytest.approx(
        by_source.target.first().tolist(), rel=0.005
    )
