"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a Spark session, the previous stage's output documents, and the input table directory.
All stages process full texts of any length and return empty output for empty input. All but the last pass extra
columns through unchanged, regardless of their names.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.errors import DataError
from campaignmart.llm.decontamination import decontaminate
from campaignmart.llm.mixing import mix_documents
from campaignmart.llm.quality_rules import drop_rejected
from campaignmart.llm.queries import MIX, export_tokens
from campaignmart.llm.simhash import drop_near_duplicates
from campaignmart.session import build_session
from campaignmart.sources.scratch import ScratchSpace
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

# Store marker keys for the corpus input directory and the token output directory.
INPUT_FOLDER = "corpus/input_folder"
TOKEN_FOLDER = "corpus/token_folder"


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty documents and those failing the standard quality policy. Duplicates get the same result."""
    return drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop benchmark-contaminated documents and remove benchmark passages from the rest.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return _refresh_char_counts(
        decontaminate(docs, Warehouse(spark, sf_dir).table("benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Documents keep their IDs across epochs.

    Null is treated as a separate source, texts with no words are dropped, and duplicate rows count individually.
    """
    return _refresh_char_counts(mix_documents(docs, MIX))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write token files, by default to a new subdirectory of the session's shared directory, and return their index.

    Every row is written, including duplicates. A null or empty text is encoded as just the end-of-text token ID.
    """
    return export_tokens(docs, token_folder)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_test_items),
    ("source_mix", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = Warehouse(spark, sf_dir).table("documents")
    *preprocessing_stages, (_, export) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.advance(docs, stage(spark, docs, sf_dir))
        return export(spark, docs, sf_dir, token_folder)


def run_or_resume(store: Store, sf_dir: str) -> DataFrame:
    """Like :func:`run`, but commit each stage's output to a table named after it, and skip completed stages.

    If the application fails, only the in-progress stage is lost. Each store is tied to one input directory.
    """
    if store.mark(INPUT_FOLDER) not in (None, sf_dir):
        raise DataError(
            f"{store.root} holds the stages of {store.mark(INPUT_FOLDER)}, not of {sf_dir}"
        )
    docs = Warehouse(store.spark, sf_dir).table("documents")
    for name, stage in STAGES:
        if not store.has(name):
            with store.publish() as txn:
                if stage is encode_tokens:
                    folder = store.files.new_folder(store.root, "tokens-")
                    stage = partial(stage, token_folder=folder)
                    txn.mark(TOKEN_FOLDER, folder)
                txn.replace(name, stage(store.spark, docs, sf_dir))
                txn.mark(INPUT_FOLDER, sf_dir)
        docs = store.read(name)
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after text has been removed."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn a corpus into compressed token files.")
    parser.add_argument(
        "tables", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for the stages' results and the token files; a repeated run resumes",
    )
    options = parser.parse_args()
    output = Store(build_session("corpus pipeline"), options.output)
    run_or_resume(output, options.tables)
    print(output.mark(TOKEN_FOLDER))
