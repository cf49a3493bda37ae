"""Test queries against their SQL equivalents, and the pipeline from documents to token files."""

import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from campaignmart.errors import DataError
from campaignmart.llm import queries, sql
from campaignmart.llm.token_files import read_token_files
from campaignmart.sources.scratch import materialize
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split_words,
    with_conflicting_columns,
)
from tests.support.results import assert_results_equal, to_multiset, column
from tests.support.settings import Stopped, recorded_writes, stop_before_publishing

# Synthetic benchmark item.
QUESTION = random_text(1000, 40)


def write_corpus(corpus_dir, rows):
    column_names = ("doc_id", "text", "lang", "source", "n_chars")
    schema = pa.schema(
        zip(column_names, [pa.int64(), *[pa.string()] * 3, pa.int64()], strict=True)
    )
    records = [
        {"doc_id": doc_id, "text": text, "source": source, "n_chars": len(text or "")}
        for doc_id, text, source in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1, 2], "text": [QUESTION, "one two"]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write 30 clean documents plus a duplicate, a near-duplicate, a benchmark leak, spam and edge-case texts."""
    clean_rows = [(n, random_text(n, 300), ["a", "b", None][n % 3]) for n in range(30)]
    injected_texts = [
        clean_rows[0][1],
        clean_rows[1][1].title(),
        f"{random_text(50, 100)} {QUESTION}",
        "buy now " * 50,
        *EDGE_CASE_TEXTS,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        clean_rows + [(n, text, "a") for n, text in enumerate(injected_texts, 30)],
    )


@pytest.mark.parametrize("corpus", ["sample_dir", "planted_dir"])
@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.repeated_passages, queries.rule_verdicts],
)
def test_query_matches_reference_sql(spark, request, query, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        assert_results_equal(
            query(spark, corpus_dir),
            connection.sql(getattr(sql, query.__name__.upper())).to_arrow_table(),
        )


def test_each_stage_processes_previous_stage_output(spark, planted_dir):
    outputs = [Warehouse(spark, planted_dir).table("documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], planted_dir)))
    docs, filtered_df, deduplicated_df, decontaminated_df, mixed_df, index_df = outputs
    assert all(df.dtypes == docs.dtypes for df in outputs[:-1])
    assert column(filtered_df, "doc_id") == list(range(33))
    assert column(deduplicated_df, "doc_id") == [*range(30), 32]
    assert_results_equal(decontaminated_df, docs.filter("doc_id < 30"))

    rows = mixed_df.collect()
    word_counts = Counter(row.source for row in rows for _ in split_words(row.text))
    assert word_counts == pytest.approx(
        {"a": 9000 * 5 / 8, "b": 9000 * 2 / 8, None: 9000 / 8}, rel=0.005
    )
    assert all(row.n_chars == len(row.text) for row in rows)

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    encoded_docs = [
        (row.doc_id, np.array([*tokenizer.encode(row.text).ids, 2], "<u4"))
        for row in rows
    ]
    assert to_multiset(index_df.drop("start")) == Counter(
        (doc_id, len(token_ids), zlib.crc32(token_ids))
        for doc_id, token_ids in encoded_docs
    )
    assert_results_equal(corpus_pipeline.run(spark, planted_dir), index_df)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("near_duplicates", [None, 1, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("source_mix", [None, 3, 3, 4]),
        ("token_files", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, planted_dir, name, kept
):
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(3, 100)),
        (3, random_text(3, 100)),
        (4, random_text(4, 59_700)),
        (None, random_text(5, 100)),
    ]
    docs = documents(
        spark,
        [(*row, None, None, None) for row in rows],
        "lang string, source string, n_chars long",
    )
    docs = with_conflicting_columns(
        docs, "ROW", "size", "fingerprint", "n_words", "spans", "start", "kept"
    )
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs, planted_dir)
    )
    assert column(result_df, "doc_id") == kept
    assert name == "token_files" or result_df.dtypes == docs.dtypes


def test_pipeline_resumes_from_interrupted_stage(spark, planted_dir, sample_dir, store):
    with stop_before_publishing("token_files"), pytest.raises(Stopped):
        corpus_pipeline.run_or_resume(store, planted_dir)
    with recorded_writes() as writes:
        index_df = corpus_pipeline.run_or_resume(Store(spark, store.root), planted_dir)
    token_dir = store.mark(corpus_pipeline.TOKEN_FOLDER)
    assert len(writes) == 2 and token_dir in writes
    assert_results_equal(index_df, corpus_pipeline.run(spark, planted_dir))
    assert_results_equal(
        read_token_files(spark, token_dir).drop("ids"), index_df.drop("ids_crc32")
    )
    with pytest.raises(DataError, match="holds the stages of"):
        corpus_pipeline.run_or_resume(store, sample_dir)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
