"""Tests for SimHash fingerprints, bit-sliced search and near-duplicate grouping against brute-force references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from campaignmart.llm import bit_planes, key_filter, simhash
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.scratch import ScratchSpace, materialize
from campaignmart.sources.warehouse import Warehouse
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    count_shuffled_rows,
    split_words,
    with_conflicting_columns,
)
from tests.support.results import to_multiset, physical_plan, to_tuples

ALL_BITS = 2**64 - 1


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & ALL_BITS).bit_count() <= radius
    ]


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def generate_similar_fingerprints(seed, count):
    """Generate distinct signed 64-bit fingerprints by flipping a few bits of previously generated ones."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < count:
        candidate = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
        )
        fingerprints += [] if candidate in fingerprints else [candidate]
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_spanning_edges_match_brute_force_components(radius, monkeypatch):
    monkeypatch.setattr(bit_planes, "COMPARISONS_AT_ONCE", 100)
    sizes = np.array([1, 63, 64, 2, 200, 65, 1])
    fingerprints = generate_similar_fingerprints(radius, sizes.sum())
    pairs = [
        pair
        for bucket in np.split(fingerprints, np.cumsum(sizes))
        for pair in find_close_pairs(bucket.tolist(), radius)
    ]
    src, dst = bit_planes.find_spanning_edges(fingerprints, sizes, radius)
    assert connected_components(
        fingerprints.tolist(), zip(src.tolist(), dst.tolist(), strict=True)
    ) == connected_components(fingerprints.tolist(), pairs)
    assert len(src) < len(fingerprints)


def test_oversized_buckets_are_split_without_losing_close_pairs(spark):
    fingerprints = generate_similar_fingerprints(7, 500).tolist()
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    with ScratchSpace(spark) as scratch:
        entries = to_tuples(simhash._bounded_buckets(fingerprints_df, 3, 12, scratch))
    assert (
        len(entries) > 4 * len(fingerprints)
        and max(Counter(bucket for bucket, _ in entries).values()) <= 12
    )
    buckets = {
        value: {bucket for bucket, member in entries if member == value}
        for value in fingerprints
    }
    assert all(buckets[a] & buckets[b] for a, b in find_close_pairs(fingerprints, 3))


def test_near_duplicate_groups_match_brute_force(spark, either_size):
    words = random_text(1, 700).split()
    overlapping_texts = [
        " ".join(words[start : start + 500]) for start in range(0, 120, 2)
    ]
    texts = [
        *overlapping_texts,
        *EDGE_CASE_TEXTS,
        random_text(2, 70_000),
        random_text(3, 40).upper(),
        *[random_text(3, 40)] * 40,
    ]
    rows = [
        *enumerate(reversed(texts), -5),
        (3, texts[0]),
        (3, texts[0]),
        (None, texts[1]),
        (None, "alone"),
    ]
    fingerprints = {text: fingerprint(text) for text in {text for _, text in rows}}
    components = connected_components(
        fingerprints.values(), find_close_pairs(fingerprints.values(), 3)
    )

    def get_min_id_in_group(text):
        return min(
            (
                doc_id
                for doc_id, other in rows
                if doc_id is not None
                and fingerprints[other] in components[fingerprints[text]]
            ),
            default=None,
        )

    docs_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "root"
    )
    actual = Counter(
        (doc_id, value & ALL_BITS, group_id)
        for doc_id, value, group_id in to_tuples(simhash.near_duplicate_groups(docs_df))
    )
    assert actual == Counter(
        (doc_id, fingerprints[text], get_min_id_in_group(text)) for doc_id, text in rows
    )
    assert max(map(len, components.values())) > 5


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    text = random_text(1, 50)
    rows = [
        (5, text),
        (2, text.upper()),
        (2, text.upper()),
        (7, None),
        (8, ""),
        (9, "other"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "row", "rank")
    )
    assert to_multiset(deduplicated_df) == {
        (*row, "clash", "clash", "clash"): 1 for row in (rows[1], rows[3], rows[5])
    }


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(
    spark, either_size
):
    a, b, c = (random_text(seed, 50) for seed in range(3))
    rows = [
        (1, a),
        (1, a.upper()),
        (2, a),
        *[(2, b)] * 30,
        (None, b),
        (None, c),
        (None, c),
        (None, c.title()),
    ]

    def min_by_digest(*texts):
        return min(texts, key=lambda text: hashlib.md5(text.encode()).digest())

    expected = [
        (1, min_by_digest(a, a.upper())),
        (2, b),
        (None, min_by_digest(c, c.title())),
        (None, None),
    ]
    assert to_multiset(
        simhash.drop_near_duplicates(
            documents(spark, [*rows, (None, ""), (None, None)])
        )
    ) == Counter(expected)


def test_texts_are_not_shuffled_when_dropped_rows_can_be_broadcast(spark, sample_dir):
    deduplicated_df = simhash.drop_near_duplicates(
        Warehouse(spark, sample_dir).table("documents")
    )
    assert ") Exchange" not in physical_plan(deduplicated_df)


@pytest.mark.parametrize(
    ("max_cells", "shuffled"), [(key_filter.MAX_CELLS, range(100, 130)), (1, [1100])]
)
def test_only_candidate_rows_are_shuffled_unless_filter_is_saturated(
    spark, as_if_large, monkeypatch, max_cells, shuffled
):
    monkeypatch.setattr(key_filter, "MAX_CELLS", max_cells)
    rows = [(n, random_text(n % 1000, 30)) for n in range(1050)]
    deduplicated_df = simhash.drop_near_duplicates(materialize(documents(spark, rows)))
    assert count_shuffled_rows(deduplicated_df) in shuffled
    assert to_multiset(deduplicated_df) == Counter(rows[:1000])


def test_empty_input_returns_empty_result(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
