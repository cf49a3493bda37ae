"""Tests that token IDs match the reference tokenizer and round-trip losslessly through blocks and files."""

import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from campaignmart.errors import DataError
from campaignmart.llm import tokenizing
from campaignmart.llm.range_coder import decode_block, encode_block
from campaignmart.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

RNG = np.random.default_rng(0)


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bits_per_id(token_ids):
    block = encode_block(token_ids)
    assert np.array_equal(decode_block(block), token_ids)
    return 8 * len(block) / len(token_ids)


@pytest.mark.parametrize("size", [1, 2, 511, 512, 513, 70_001])
@pytest.mark.parametrize("vocabulary", [1, 2, 300, 250_000])
def test_block_encoding_round_trips_token_ids(size, vocabulary):
    assert bits_per_id(RNG.integers(0, vocabulary, size))
    assert bits_per_id(np.minimum(RNG.zipf(1.3, size), vocabulary))


def test_each_context_order_improves_compression():
    size = 200_000
    skewed_ids = RNG.choice(4, size, p=[0.5, 0.25, 0.125, 0.125])
    cyclic_ids = np.resize(RNG.permutation(1000), size)
    # Requires an order-2 context: each symbol has many successors, but each pair has only one.
    paired_ids = np.resize(
        [symbol for a in range(40) for b in range(a + 1, 40) for symbol in (a, b)], size
    )
    assert 1.75 < bits_per_id(skewed_ids) < 2
    assert bits_per_id(cyclic_ids) < 0.6 and bits_per_id(paired_ids) < 0.6


def test_decode_block_detects_corruption_at_any_offset():
    block = encode_block(RNG.integers(0, 50, 200))
    # The blocks below are corrupted on purpose.
    bit_flipped_blocks = (
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupted_block in [*bit_flipped_blocks, block[:-1], b""]:
        with pytest.raises(DataError):
            decode_block(corrupted_block)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 50)
    rng = random.Random(0)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace,
        *" " * 20,
        *"\n" * 9,
        *"aaZ1.,.,'séà…᠎\0日\U0001f4de",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = tokenizing.TextEncoder(Path(tokenizer_file(name)).read_text())
    for batch in (texts, texts[:2], texts[::-1]):
        token_ids, token_counts = encoder.encode(pa.array(["skipped", *batch])[1:])
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [
            doc_tokens.tolist()
            for doc_tokens in np.split(token_ids, np.cumsum(token_counts)[:-1])
        ] == expected


def test_token_files_round_trip_all_documents_in_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 30_000),
        *(random_text(n, n) for n in range(100)),
    ]
    rows = [
        (None, "no id"),
        *((7 * n - 20, text) for n, text in enumerate(texts)),
        *[(2**62, "twice")] * 2,
    ]
    output_dir = str(tmp_path / "tokens")
    docs_df = with_conflicting_columns(
        documents(spark, reversed(rows)), "part", "tie", "ids"
    )
    write_token_files(docs_df, output_dir, tokenizer_file(), end_id=2, block_ids=500)

    tokenizer = Tokenizer.from_file(tokenizer_file())
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == [
        (doc_id, offset, len(doc_tokens), doc_tokens)
        for (doc_id, _), doc_tokens, offset in zip(
            rows, token_ids, offsets, strict=False
        )
    ]
    assert (
        spark.read.parquet(output_dir).count()
        > len(spark.read.parquet(output_dir).inputFiles())
        > 1
    )


def test_empty_input_writes_readable_empty_dataset(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), tokenizer_file(), end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
