"""Queries that run each corpus operator with its production settings on the full tables in a warehouse folder."""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.llm import quality_rules
from campaignmart.llm.decontamination import find_contamination
from campaignmart.llm.html_text import extract_text
from campaignmart.llm.language import fit_language_model, identify_language
from campaignmart.llm.mixing import Recipe, Source, select_blocks, count_selected_words
from campaignmart.llm.quality_classifier import score_quality
from campaignmart.llm.sharding import assign_shards
from campaignmart.llm.simhash import near_duplicate_groups
from campaignmart.llm.substrings import remove_repeated_passages
from campaignmart.llm.token_files import read_token_files, write_token_files
from campaignmart.sources.scratch import new_output_folder
from campaignmart.sources.warehouse import Warehouse

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 8


def repeating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign :data:`SOURCE_WEIGHTS` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


MIX = Recipe(repeating_weights, max_epochs=3)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a fifth of the labels for evaluation."""
    docs, labels = Warehouse(spark, folder).tables("documents", "labels")
    held_out = _fold_id(5) == 0
    return score_quality(docs, labels.filter(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    groups = near_duplicate_groups(
        Warehouse(spark, folder).table("documents"), shingle_words=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag low-confidence results, holding out a third from training."""
    docs = Warehouse(spark, folder).table("documents")
    held_out = _fold_id(3) == 1
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document, including repeats, for a mix the same size as the corpus."""
    selected = select_blocks(Warehouse(spark, folder).table("documents"), MIX)
    return selected.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        count_selected_words(F.col("pieces")).alias("taken"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items, and a hash of the matching item ids."""
    contamination = find_contamination(
        *Warehouse(spark, folder).tables("documents", "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Export the documents table to token files and read back each document's offset, length and checksum."""
    return export_tokens(Warehouse(spark, folder).table("documents"))


def export_tokens(
    docs: DataFrame,
    output_folder: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum.

    ``output_folder`` defaults to a new folder under the session's shared folder. ``tokenizer_folder`` defaults to the
    ``TOKENIZER_DIR`` environment variable.
    """
    output_folder = output_folder or new_output_folder(docs.sparkSession)
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_folder, tokenizer_file, END_ID)
    tokens_df = read_token_files(docs.sparkSession, output_folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, partitioning by length, language and source into byte-balanced shards."""
    dimensions = [F.log1p(F.octet_length("text")), "lang", "source"]
    assignments = assign_shards(
        Warehouse(spark, folder).table("documents"), dimensions, shards=SHARDS
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of each web page, preserving block, list and table layout."""
    return extract_text(Warehouse(spark, folder).table("pages")).select(
        "page_id", "url", "text"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents and return the removed word count and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        Warehouse(spark, folder).table("documents"), min_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, failed rules and results under the base and standard policies."""
    rule_results = quality_rules.evaluate_rules(
        Warehouse(spark, folder).table("documents")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = quality_rules.BASE_POLICY.rejects().alias("base_failed")
    return quality_rules.apply_policy(rule_results).select(
        "doc_id", *metric_cols, base_failed, "kept", "failed_rules"
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
