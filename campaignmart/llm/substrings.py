"""Cross-document passage deduplication using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel,
SPIRE 2010).

A document's reference set is every block of every document with a smaller id. The window index prunes this to blocks
that cover all of its repeated windows, and only those are joined to it. The document is then greedily factorized
against the actual words of those blocks, so a hash collision can never cause a false removal.
"""

from collections.abc import Iterator, Sequence
from itertools import compress, count, repeat
from operator import ne
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.batches import Columns, map_batches, text_slices, to_utf8_bytes
from campaignmart.llm.window_index import find_repeated_blocks
from campaignmart.llm.words import sliding_windows
from campaignmart.operators.joins import lookup
from campaignmart.sources.scratch import materialize, materialized, short_lived_shuffles

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, kept_text binary, "
    "factors array<struct<start: long, length: long, reference_id: long, reference_start: long>>"
)


class Reference(NamedTuple):
    """A contiguous span of a document's words, beginning at word offset ``start``."""

    doc_id: int
    start: int
    words: list[bytes]


class Factor(NamedTuple):
    """A span of a document's words that matches a span in a reference."""

    start: int
    length: int
    reference_id: int
    reference_start: int


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, block_windows: int = 128, **index_options
) -> DataFrame:
    """Remove from each full text every span of ``min_words`` words that also occurs in a document with a smaller id.

    Returns, for every row, ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by spaces as
    ``kept_text``, and the removed ``factors``, each with one earlier occurrence. Matching uses the original input.
    ``block_windows`` and the ``index_options`` passed to :func:`find_repeated_blocks` never affect what is removed.

    Null and empty texts have no words. Repeats within a document, or between rows with the same id, are kept. Rows
    with a null id lose no words and are never used as references. Words are compared and preserved byte for byte,
    even if malformed. Extra columns are ignored, and empty input gives empty output.
    """
    if min(min_words, block_windows) < 1:
        raise ValueError("A passage needs a word, and a block needs a window")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs_with_id = rows.filter(F.col("doc_id").isNotNull())
    repeated_blocks = find_repeated_blocks(
        docs_with_id, min_words, block_windows, **index_options
    )
    with short_lived_shuffles(docs.sparkSession), materialized(
        repeated_blocks
    ) as block_keys:
        blocks = _reference_blocks(docs_with_id, min_words, block_windows)
        matched = materialize(
            lookup(
                block_keys,
                blocks,
                ["reference_id", "block"],
                "inner",
                never_broadcast=True,
            )
        )
    # Each document collects at most one reference block per window it contains.
    block = F.struct(
        "reference_id", (F.col("block") * block_windows).alias("start"), "words"
    )
    references = matched.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(block)).alias("blocks")
    )

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in map(batch.__getitem__, text_slices(batch["text"])):
                results = map(
                    _deduplicate_text,
                    to_utf8_bytes(chunk["text"]),
                    (doc_blocks.as_py() for doc_blocks in chunk["blocks"]),
                    repeat(min_words),
                )
                yield chunk["doc_id"], *zip(*results, strict=True)

    deduped = map_batches(
        lookup(rows, references, ["doc_id"], never_broadcast=True),
        deduplicate,
        _RESULT_SCHEMA,
    )
    return deduped.withColumn("kept_text", F.col("kept_text").cast("string"))


def factorize(
    words: list[bytes], references: Sequence[Reference], min_words: int
) -> list[Factor]:
    """Return factors of at least ``min_words`` words that together cover every window found in a reference.

    Each factor starts at the first uncovered matching window and extends as far as its reference matches. Standard
    greedy parsing would resume after the factor and miss matches that start inside it, so windows that cross the
    factor's boundary are looked up too.
    """
    index = {}
    for reference in reversed(references):
        index.update(
            zip(
                sliding_windows(reference.words, min_words),
                zip(repeat(reference), count()),
                strict=False,
            )
        )
    factors, start = [], 0
    while start + min_words <= len(words):
        match = index.get(tuple(words[start : start + min_words]))
        if match is None:
            start += 1
            continue
        reference, offset = match
        length = _common_prefix_length(words, start, reference.words, offset)
        factors.append(
            Factor(start, length, reference.doc_id, reference.start + offset)
        )
        start += length - min_words + 1
    return factors


def _common_prefix_length(
    words: list[bytes], start: int, ref_words: list[bytes], offset: int
) -> int:
    max_len = min(len(words) - start, len(ref_words) - offset)
    left = map(words.__getitem__, range(start, start + max_len))
    right = map(ref_words.__getitem__, count(offset))
    return next(compress(count(), map(ne, left, right)), max_len)


def _deduplicate_text(
    text: bytes, blocks: list[dict] | None, min_words: int
) -> tuple[int, int, bytes, list[Factor]]:
    words = text.split()
    factors = (
        factorize(words, _merge_adjacent_blocks(blocks, min_words), min_words)
        if blocks
        else []
    )
    kept_words, position = [], 0
    for factor in factors:
        kept_words += words[position : factor.start]
        position = factor.start + factor.length
    kept_words += words[position:]
    return len(words), len(words) - len(kept_words), b" ".join(kept_words), factors


def _merge_adjacent_blocks(blocks: list[dict], min_words: int) -> list[Reference]:
    """Merge contiguous blocks in a sorted list so that a factor can span block boundaries."""
    references, overlap = [], min_words - 1
    for block in blocks:
        current = Reference(
            block["reference_id"], block["start"], block["words"].split()
        )
        prev = references[-1] if references else None
        is_adjacent = prev and (prev.doc_id, prev.start + len(prev.words)) == (
            current.doc_id,
            current.start + overlap,
        )
        if (
            is_adjacent
            and prev.words[current.start - prev.start :] == current.words[:overlap]
        ):
            prev.words.extend(current.words[overlap:])
        else:
            references.append(current)
    return references


def _reference_blocks(
    docs: DataFrame, window_size: int, block_windows: int
) -> DataFrame:
    """Split each document into blocks that overlap by ``window_size - 1`` words."""

    def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in map(batch.__getitem__, text_slices(batch["text"])):
                blocks = [
                    (
                        doc_id,
                        block,
                        b" ".join(
                            words[start : start + block_windows + window_size - 1]
                        ),
                    )
                    for doc_id, words in zip(
                        chunk["doc_id"].to_pylist(),
                        map(bytes.split, to_utf8_bytes(chunk["text"])),
                    )
                    for block, start in enumerate(
                        range(0, len(words) - window_size + 1, block_windows)
                    )
                ]
                if blocks:
                    yield list(zip(*blocks, strict=True))

    return map_batches(
        docs, split_into_blocks, "reference_id long, block long, words binary"
    )
