"""Write a corpus as compressed token ids and read it back.

A token directory has one file per ``doc_id`` range. Each file is uncompressed Parquet with one row per block of whole
documents, holding the bytes encoded by :mod:`campaignmart.llm.range_coder` and a document index. Using Parquet as the
container lets Spark's commit protocol make the write safe against executor loss on any file system.
"""

from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.llm.batches import Columns, map_batches, text_slices
from campaignmart.llm.range_coder import decode_block, encode_block
from campaignmart.llm.tokenizing import TextEncoder, text_encoder
from campaignmart.operators.skew import shuffle_partitions

BLOCK_SCHEMA = "part int, start_in_part long, n_ids long, doc_ids array<long>, doc_lengths array<long>, block binary"

# Bytes of text tokenized per call. Larger slices benefit more from deduplicating words.
TOKENIZE_BYTES = 4 << 20

# Blocks are already compressed and each is large, so the writer must check its buffer size after every row.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 1 << 21,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    A block is flushed after the document that brings it to at least ``block_ids`` ids, so long texts are never split.
    A null or empty text produces only the end id. Every row is written, including duplicates. Null ids sort first,
    and ties are broken by text hash. Empty input produces a directory with no blocks.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        start = 0
        for block in _group_into_blocks(
            _tokenize_batches(batches, text_encoder(definition.value), end_id),
            block_ids,
        ):
            id_lists = block["ids"].combine_chunks()
            ids = id_lists.flatten().to_numpy()
            lengths = id_lists.value_lengths().to_numpy()
            partition_id = block["part"][0].as_py()
            doc_ids = block["doc_id"].to_pylist()
            yield [partition_id], [start], [len(ids)], [doc_ids], [lengths], [
                encode_block(ids)
            ]
            start += len(ids)

    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.xxhash64("text").alias("tie"),
    )
    ordered = rows.repartitionByRange(
        shuffle_partitions(docs), "doc_id", "tie"
    ).sortWithinPartitions("doc_id", "tie")
    partitioned = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    map_batches(partitioned, compress, BLOCK_SCHEMA).write.options(
        **_FILE_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for every document at ``path``.

    ``ids`` are little-endian unsigned 32-bit integers and include the end id. Blocks are decoded in parallel, and a
    checksum mismatch fails the read. Only one token count per file is collected to the driver.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    token_counts = dict(sorted(blocks.groupBy("part").agg(F.sum("n_ids")).collect()))
    partition_offsets = dict(
        zip(token_counts, accumulate(token_counts.values(), initial=0), strict=False)
    )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for index in range(len(batch)):
                (row,) = batch.slice(index, 1).to_pylist()
                offsets = np.cumsum([0, *row["doc_lengths"]])
                buffers = [
                    None,
                    pa.py_buffer(4 * offsets),
                    pa.py_buffer(decode_block(row["block"])),
                ]
                ids = pa.Array.from_buffers(
                    pa.large_binary(), len(offsets) - 1, buffers
                ).cast(pa.binary())
                starts = (
                    partition_offsets[row["part"]] + row["start_in_part"] + offsets[:-1]
                )
                yield row["doc_ids"], starts, row["doc_lengths"], ids

    return map_batches(
        blocks, decompress, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], TOKENIZE_BYTES):
            ids, counts = encoder.encode(batch["text"][row_slice])
            offsets = np.concatenate([[0], np.cumsum(counts + 1)])
            terminated_ids = pa.LargeListArray.from_arrays(
                offsets, np.insert(ids, np.cumsum(counts), end_id)
            )
            yield batch[row_slice].drop_columns("text").append_column(
                "ids", terminated_ids
            )


def _group_into_blocks(
    tokenized: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.Table]:
    buffered, remaining_capacity = [], block_ids
    for docs in tokenized:
        while len(docs):
            end_offsets = np.cumsum(docs["ids"].value_lengths().to_numpy())
            n_docs = min(
                np.searchsorted(end_offsets, remaining_capacity) + 1, len(docs)
            )
            buffered.append(docs[:n_docs])
            docs = docs[n_docs:]
            remaining_capacity = remaining_capacity - end_offsets[n_docs - 1]
            if remaining_capacity <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_capacity = [], block_ids
    if buffered:
        yield pa.Table.from_batches(buffered)
