"""A Bloom filter (Bloom, 1970) over the word n-grams of test items, used to skip texts with no matching n-gram.

There are no false negatives. The filter size is capped, and saturation only increases the false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.batches import (
    Columns,
    expand_counts,
    map_batches,
    text_slices,
    to_utf8_bytes,
    with_computed_columns,
)
from campaignmart.llm.window_index import window_hashes
from campaignmart.llm.words import SEPARATORS, normalised_words

# With one 64-bit cell per word in the test items, this gives a false positive rate of 1 in 25 million n-grams.
PROBES = 8

# Maximum number of cells in a filter. Caps the broadcast at 32 MiB.
MAX_CELLS = 1 << 22

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _BloomFilter:
    """The filter's bit array and the n-gram lengths it covers."""

    cells: np.ndarray
    lengths: Sequence[int]

    def may_hold_window(self, texts: pa.Array) -> np.ndarray:
        tokenized = list(map(normalised_words, to_utf8_bytes(texts)))
        is_candidate = np.zeros(len(tokenized), bool)
        for length in self.lengths:
            row_indices, hashes = _hash_windows(tokenized, length)
            for _ in range(PROBES):
                hashes, cell_indices, masks = _probe(hashes, len(self.cells))
                is_set = self.cells[cell_indices] & masks != 0
                row_indices = row_indices[is_set]
                hashes = hashes[is_set]
            is_candidate[row_indices] = True
        return is_candidate


def flag_candidates(
    docs: DataFrame, test_items: DataFrame, window_size: int
) -> DataFrame:
    """Add ``suspect``, which is true if the text shares ``window_size`` consecutive words with a test item.

    Shorter items must match in full. False positives are possible but rare.
    """
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _build_filter(test_items.select("text"), window_size)
    )
    return with_computed_columns(
        docs,
        lambda texts: [broadcast_filter.value.may_hold_window(texts)],
        "suspect boolean",
    )


def _build_filter(test_items: DataFrame, window_size: int) -> _BloomFilter:
    """Build the Bloom filter on the executors, collecting at most one row per cell to the driver."""
    n_words = F.regexp_count("text", F.lit(f"[^{SEPARATORS}]+"))
    ngram_length = F.least(n_words, F.lit(window_size))
    total_words, lengths = (
        test_items.filter(n_words > 0)
        .agg(F.sum(n_words), F.collect_set(ngram_length))
        .first()
    )
    n_cells = min(total_words or 1, MAX_CELLS)

    def emit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in text_slices(batch["text"])
        ):
            tokenized = list(map(normalised_words, to_utf8_bytes(texts)))
            for length in lengths:
                _, hashes = _hash_windows(
                    [
                        words
                        for words in tokenized
                        if min(len(words), window_size) == length
                    ],
                    length,
                )
                for _ in range(PROBES):
                    hashes, cell_indices, masks = _probe(hashes, n_cells)
                    yield cell_indices, masks

    cell_masks = (
        map_batches(test_items, emit_masks, "cell long, bit long")
        .groupBy("cell")
        .agg(F.bit_or("bit"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return _BloomFilter(cells, lengths)


def _hash_windows(
    tokenized: Sequence[Sequence[bytes]], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every n-gram of ``length`` words."""
    word_counts = np.fromiter(map(len, tokenized), np.int64)
    row_indices, offsets = expand_counts(np.maximum(word_counts - length + 1, 0))
    hashes = window_hashes(chain.from_iterable(tokenized), length).view(np.uint64)
    return (
        row_indices,
        hashes[(np.cumsum(word_counts) - word_counts)[row_indices] + offsets],
    )


def _probe(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rehash for the next probe and return the new hashes, their cell indices and their bit masks."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * _GOLDEN_RATIO
    bit_positions = (hashes >> np.uint64(16)).view(np.int64)
    return hashes, (bit_positions >> 6) % n_cells, 1 << (bit_positions & 63)
