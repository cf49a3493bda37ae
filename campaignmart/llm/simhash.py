"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007).

Fingerprints are deduplicated before the search. When the bits are partitioned into ``radius + 1`` bands, any two
fingerprints within the Hamming radius match on at least one band and therefore share a bucket. Oversized buckets are
split recursively in the same way, on the bits that vary within them. No match is missed, and bucket sizes are bounded.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from campaignmart.llm.batches import (
    Columns,
    bounded_slices,
    map_batches,
    to_utf8_bytes,
    with_computed_columns,
)
from campaignmart.llm.bit_planes import unpack_bits, find_spanning_edges
from campaignmart.llm.key_filter import might_be_in
from campaignmart.llm.words import sliding_windows
from campaignmart.operators.components import find_component_roots
from campaignmart.operators.joins import lookup
from campaignmart.operators.skew import hot_keys
from campaignmart.sources.scratch import ScratchSpace, materialize

HASH_SEED = 42

# Batch size for unpacking bits, in shingles of one text or fingerprints of several buckets.
HASH_BATCH_SIZE = 1 << 16

# Buckets with more fingerprints than this are split further.
MAX_BUCKET_SIZE = 8192


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit fingerprint whose bits are set in over half the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words`` is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    length = min(shingle_words, len(words))
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, sliding_windows(words, length)),
        repeat(HASH_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, HASH_BATCH_SIZE), np.uint64)):
        bit_counts += unpack_bits(batch).sum(axis=0, dtype=np.int32)
    return int(
        np.packbits(2 * bit_counts > len(words) - length + 1, bitorder="little").view(
            "<i8"
        )[0]
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest id in the
    connected component. ``max_bucket_size`` controls how the search is partitioned and never affects the result.

    Null and empty texts have fingerprint 0 and are linked as usual. Duplicate rows are preserved. Null-id rows are
    linked too, and ``component_id`` is null only if every id in the component is null. Empty input gives empty output.
    """
    groups = _with_component_leaders(
        _compute_fingerprints(docs, "doc_id", shingle_words),
        "doc_id",
        radius,
        max_bucket_size,
    )
    return groups.withColumnRenamed("leader", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last and ties broken by text digest. Rows with the same
    id and text are deduplicated, and only those rows go through an aggregation that includes their text.

    A membership filter on the ids with rows to drop lets nearly all other documents bypass the shuffle.
    """
    null_id_flag = F.when(F.col("doc_id").isNull(), True).alias("idless")
    rank = F.struct(
        null_id_flag, "doc_id", F.unhex(F.md5("text")).alias("digest")
    ).alias("rank")
    fingerprints = _compute_fingerprints(
        docs.select(rank, "text"), "rank", shingle_words
    )
    is_leader = (F.col("rank") == F.col("leader")).alias("leads")
    counts = (
        _with_component_leaders(fingerprints, "rank", radius, MAX_BUCKET_SIZE)
        .groupBy("rank", is_leader)
        .count()
    )
    duplicates = materialize(counts.filter("NOT leads OR count > 1").drop("count"))

    is_candidate = might_be_in(F.col("doc_id"), duplicates.select("rank.doc_id"))
    candidates = docs.filter(is_candidate).select(rank, F.struct("*").alias("row"))
    join_candidates = partial(
        lookup, candidates, on=["rank"], hot=hot_keys(fingerprints, ["rank"])
    )
    deduped = join_candidates(duplicates, how="left_anti")
    if not (tied_leaders := duplicates.filter("leads")).isEmpty():
        deduped = deduped.union(
            join_candidates(materialize(tied_leaders), how="left_semi").dropDuplicates(
                ["rank"]
            )
        )
    return docs.filter(~is_candidate).union(deduped.select("row.*"))


def _compute_fingerprints(docs: DataFrame, key: str, shingle_words: int) -> DataFrame:
    """Return ``key`` and ``fingerprint`` for every row, materialized so that each text is hashed only once."""
    if shingle_words < 1:
        raise ValueError("A shingle needs a word")
    hashed = with_computed_columns(
        docs,
        lambda texts: [[simhash(t, shingle_words) for t in to_utf8_bytes(texts)]],
        "fingerprint long",
    )
    return materialize(hashed.select(key, "fingerprint"))


def _with_component_leaders(
    fingerprints: DataFrame, key: str, radius: int, max_bucket_size: int
) -> DataFrame:
    """Add ``leader``, the smallest ``key`` in the connected component of each row's fingerprint."""
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63")
    with ScratchSpace(fingerprints.sparkSession) as scratch:
        nodes = scratch.materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(key).alias("first"))
        )
        buckets = _bounded_buckets(
            nodes.select("fingerprint"), radius, max_bucket_size, scratch
        )
        roots = find_component_roots(_links(buckets, radius)).withColumnRenamed(
            "node", "fingerprint"
        )
        leaders = (
            roots.join(nodes, "fingerprint")
            .groupBy("root")
            .agg(F.min("first").alias("leader"))
        )
        labelled = nodes.join(
            lookup(roots, scratch.materialize(leaders), ["root"]), "fingerprint", "left"
        )
        components = materialize(
            labelled.select(
                "fingerprint", F.coalesce("leader", "first").alias("leader")
            )
        )
    return lookup(fingerprints, components, ["fingerprint"])


def _bounded_buckets(
    fingerprints: DataFrame, radius: int, max_bucket_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``bucket`` and ``fingerprint`` rows such that any two fingerprints within the radius share a bucket."""
    bands = [
        sum(1 << bit for bit in range(band, 64, radius + 1))
        for band in range(radius + 1)
    ]
    masks = F.lit(np.array(bands, np.uint64).view(np.int64))
    pending = fingerprints.withColumns({"bucket": F.lit(0), "masks": masks})
    completed = []
    while True:
        entries = pending.select("*", F.explode("masks").alias("mask")).select(
            F.xxhash64(
                "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
            ).alias("bucket"),
            "fingerprint",
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = bucket_stats.filter(
            (F.col("size") > max_bucket_size) & (F.bit_count("varying") > radius)
        )
        next_masks = _split_mask(F.col("varying"), radius + 1).alias("masks")
        buckets_to_split = scratch.materialize(oversized.select("bucket", next_masks))
        if buckets_to_split.isEmpty():
            return reduce(DataFrame.unionByName, completed, entries)
        completed.append(lookup(entries, buckets_to_split, ["bucket"], "left_anti"))
        pending = scratch.materialize(
            lookup(entries, buckets_to_split, ["bucket"], "inner")
        )


def _split_mask(mask: Column, n_bands: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across an array of ``n_bands`` masks."""
    single_bits = F.lit(np.left_shift(1, np.arange(64)))
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(mask) != 0)

    def build_band_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % n_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), build_band_mask)


def _links(entries: DataFrame, radius: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sizes = batch["prints"].value_lengths().to_numpy()
            for row_slice in bounded_slices(sizes, HASH_BATCH_SIZE):
                yield find_spanning_edges(
                    batch["prints"][row_slice].flatten().to_numpy(),
                    sizes[row_slice],
                    radius,
                )

    buckets = entries.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("prints")
    )
    return map_batches(
        buckets.select("prints").filter(F.size("prints") > 1),
        find_edges,
        "a long, b long",
    )
