"""A distributed index of word windows (n-grams) that finds the reference blocks each document duplicates.

A reference block is a span of an earlier document. An index entry holds a window's 64-bit hash, document ID and block.
There is nearly one entry per word, so entries are shuffled in compressed packets, at about 8 bytes per entry, instead
of as rows. They are radix-partitioned by hash prefix (the ``route``), a few bits per shuffle, until equal hashes are
co-located in a bucket of bounded size. Entries are deduplicated before every shuffle, keeping the earliest per hash,
so even a passage shared by a third of all documents causes no skew.

Every task sorts its input first, so a retried task produces the same packets as the original attempt.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from campaignmart.llm.batches import (
    Columns,
    bounded_slices,
    expand_counts,
    map_batches,
    text_slices,
    to_utf8_bytes,
)

# Number of entries a task processes per batch, and the upper bound on the average size of a final bucket.
BUCKET_ENTRIES = 1 << 20

# Hash bits to partition by in each shuffle. More would make the packets too small to compress.
BITS_PER_SHUFFLE = 10

# Conservative estimate: a word and its trailing space take at least two bytes, and about six in prose.
BYTES_PER_WORD = 4

LINKS_PER_PACKET = 1024

# A negative route marks a packet of resolved links, which passes through unchanged to the final stage.
_PACKETS = "route long, packet binary"

# A 3-row matrix with one entry (hash, doc_id, block) or link (doc_id, reference_id, block) per column.
Triples = np.ndarray


def find_repeated_blocks(
    docs: DataFrame,
    window_size: int,
    block_windows: int,
    bucket_entries: int = BUCKET_ENTRIES,
    bits_per_shuffle: int = BITS_PER_SHUFFLE,
) -> DataFrame:
    """Return distinct (``doc_id``, ``reference_id``, ``block``) links, where ``reference_id < doc_id``.

    Every window that also occurs in an earlier document is covered by one of the returned blocks. Block ``b`` contains
    ``block_windows`` windows, starting at index ``b * block_windows``. Every input row must have a ``doc_id``.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    total_bits = max(
        (text_bytes // BYTES_PER_WORD // bucket_entries).bit_length(), bits_per_shuffle
    )
    n_shuffles = math.ceil(total_bits / bits_per_shuffle)
    prefix_bits = [
        total_bits * (shuffle + 1) // n_shuffles for shuffle in range(n_shuffles)
    ]

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        )
        for entries in _batch_triples(
            (_entries(chunk, window_size, block_windows) for chunk in chunks),
            bucket_entries,
        ):
            yield from _deduplicate_and_route(entries, prefix_bits[0])

    packets = map_batches(
        docs.sortWithinPartitions("doc_id", "text"), index_partition, _PACKETS
    )
    for routed_bits, bits in pairwise(prefix_bits):
        # Routes in the early shuffles are far too large for one task, so salt them across several partitions.
        salt = F.pmod(F.xxhash64("packet"), F.lit(1 << total_bits - routed_bits))
        shuffled = packets.repartition("route", salt).sortWithinPartitions(
            "route", "packet"
        )
        packets = map_batches(
            shuffled,
            partial(_reroute_packets, bits=bits, limit=bucket_entries),
            _PACKETS,
        )
    shuffled = packets.repartition("route").sortWithinPartitions("route")
    return map_batches(
        shuffled, _resolve_final_links, "doc_id long, reference_id long, block long"
    ).distinct()


def window_hashes(words: Iterable[bytes], window_size: int) -> np.ndarray:
    """Return a signed 64-bit hash for each sliding window of ``window_size`` words."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
    hashes = np.zeros(max(len(word_hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes ^= hashes >> np.uint64(29)
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes.view(np.int64)


def _entries(docs: pa.RecordBatch, window_size: int, block_windows: int) -> Triples:
    tokenized = [text.split() for text in to_utf8_bytes(docs["text"])]
    lengths = np.array([len(words) for words in tokenized])
    row_indices, offsets = expand_counts(np.maximum(lengths - window_size + 1, 0))
    hashes = window_hashes(chain.from_iterable(tokenized), window_size)[
        (np.cumsum(lengths) - lengths)[row_indices] + offsets
    ]
    return np.stack(
        [hashes, docs["doc_id"].to_numpy()[row_indices], offsets // block_windows]
    )


def _deduplicate_entries(entries: Triples) -> tuple[np.ndarray, Triples]:
    """Deduplicate entries by hash, keeping one from the earliest document.

    Return the indices of the retained entries and the distinct links to them from later documents.
    """
    order = np.argsort(entries[0])
    hashes = entries[0][order]
    doc_ids = entries[1][order]
    is_group_start = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    group_ids = np.cumsum(is_group_start) - 1
    group_starts = np.flatnonzero(is_group_start)
    is_earliest = doc_ids == np.minimum.reduceat(doc_ids, group_starts)[group_ids]
    keep_indices = np.minimum.reduceat(
        np.where(is_earliest, order, len(order)), group_starts
    )
    links = np.vstack(
        [
            doc_ids[~is_earliest],
            entries[1:].take(keep_indices[group_ids[~is_earliest]], axis=1),
        ]
    )
    links = links.take(np.lexsort(links[::-1]), axis=1)
    is_first_occurrence = np.ones(links.shape[1], bool)
    is_first_occurrence[1:] = (links[:, 1:] != links[:, :-1]).any(axis=0)
    return keep_indices, links[:, is_first_occurrence]


def _deduplicate_and_route(entries: Triples, bits: int) -> Iterator[Columns]:
    """Yield packets of resolved links, then packets of deduplicated entries keyed by their leading ``bits`` hash bits."""
    keep_indices, links = _deduplicate_entries(entries)
    packets = _pack(
        links, bounded_slices(np.ones(links.shape[1], int), LINKS_PER_PACKET)
    )
    yield [~(xxh3_64_intdigest(packet) >> 1) for packet in packets], packets

    # Preserve the input order within each packet so that document IDs and blocks compress well.
    index_bits = entries.shape[1].bit_length()
    sort_keys = np.sort(
        (entries[0][keep_indices] >> 64 - bits & (1 << bits) - 1) << index_bits
        | keep_indices
    )
    routes = sort_keys >> index_bits
    sorted_entries = entries.take(sort_keys & (1 << index_bits) - 1, axis=1)
    boundaries = np.flatnonzero(np.diff(routes, prepend=-1, append=-1))
    yield routes[boundaries[:-1]], _pack(
        sorted_entries, [slice(*bounds) for bounds in pairwise(boundaries)]
    )


def _reroute_packets(
    batches: Iterator[pa.RecordBatch], bits: int, limit: int
) -> Iterator[Columns]:
    for route, packets in _group_by_route(batches):
        if route < 0:
            yield from (([route], [packet]) for packet in packets)
        else:
            for entries in _batch_triples(_unpack(packets), limit):
                yield from _deduplicate_and_route(entries, bits)


def _resolve_final_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_links() -> Iterator[Triples]:
        for route, packets in _group_by_route(batches):
            if route < 0:
                yield from _unpack(packets)
                continue
            entries = np.zeros((3, 0), np.int64)
            for new_entries in _batch_triples(_unpack(packets), BUCKET_ENTRIES):
                entries = np.hstack([entries, new_entries])
                keep_indices, links = _deduplicate_entries(entries)
                entries = entries.take(keep_indices, axis=1)
                yield links

    return map(
        np.ascontiguousarray, _batch_triples(iter_links(), 64 * LINKS_PER_PACKET)
    )


def _group_by_route(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes]]]:
    rows = chain.from_iterable(
        zip(batch["route"].to_pylist(), batch["packet"], strict=True)
        for batch in batches
    )
    return (
        (route, (packet.as_py() for _, packet in group))
        for route, group in groupby(rows, itemgetter(0))
    )


def _batch_triples(chunks: Iterable[Triples], limit: int) -> Iterator[Triples]:
    """Concatenate chunks into non-empty batches, flushing once a batch has at least ``limit`` columns."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += chunk.shape[1]
        if count >= limit:
            batch, buffer, count = np.hstack(buffer), [], 0
            yield batch
    if count:
        yield np.hstack(buffer)


def _pack(triples: Triples, slices: Iterable[slice]) -> list[bytes]:
    """Compress each slice into a packet, after delta-encoding the second row and byte-shuffling the values."""
    compressor, packets = ZstdCompressor(level=1), []
    for column_slice in slices:
        values = np.array(triples[:, column_slice], "<i8", order="C")
        values[1, 1:] = np.diff(values[1])
        packets.append(
            compressor.compress(
                values.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1).tobytes()
            )
        )
    return packets


def _unpack(packets: Iterable[bytes]) -> Iterator[Triples]:
    decompressor = ZstdDecompressor()
    for packet in packets:
        byte_planes = np.frombuffer(decompressor.decompress(packet), np.uint8).reshape(
            3, 8, -1
        )
        values = byte_planes.transpose(0, 2, 1).copy().view("<i8").reshape(3, -1)
        np.cumsum(values[1], out=values[1])
        yield values
