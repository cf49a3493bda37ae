"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.sources.literals import create_literal_df

# Texts with no words, and texts with characters that could be mistaken for whitespace or separators.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\t\r\x0b\x0c",
        "one",
        "One  two",
        "12 345 !?",
        "nul\x00byte\x1cand\x85more",
    ),
    *("É É İ ß ǅ", "é \U0001f4de 日本語 テキスト end", " lead\r\n\r\n trail \n"),
]


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate seeded random words. Long word sequences are very unlikely to repeat by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, extra_schema: str = "") -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and the columns in ``extra_schema``."""
    return create_literal_df(
        spark,
        list(rows),
        f"doc_id long, text string{extra_schema and ', '}{extra_schema}",
    ).repartition(3)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written by its plan."""

    def count_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        children = (
            node.children().apply(index) for index in range(node.children().size())
        )
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(count_records_written, children)
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan().executedPlan())


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return docs.withColumns(dict.fromkeys([*names, "odd.name"], F.lit("clash")))
