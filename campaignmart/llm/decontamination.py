"""Detect and remove benchmark contamination in training documents.

Benchmark items and documents share the same normalisation: A to Z are lowercased, and every non-alphanumeric ASCII
character is a word separator. Documents are matched against a broadcast suffix automaton of the items.

If the items do not fit in one automaton, the shortest go into the first and the rest into additional automata. These
scan only the texts that pass a window prefilter, so the corpus is read twice regardless of the benchmark size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.measures import holds
from campaignmart.llm.batches import to_utf8_bytes, with_computed_columns
from campaignmart.llm.expressions import let, with_struct_fields
from campaignmart.llm.suffix_automaton import SuffixAutomaton
from campaignmart.llm.window_filter import flag_candidates
from campaignmart.llm.words import SEPARATORS, normalised_words
from campaignmart.operators.joins import lookup
from campaignmart.operators.ordering import running_sum
from campaignmart.operators.skew import hot_keys
from campaignmart.sources.scratch import ScratchSpace, materialize

# Bytes of item text per automaton. A task needs about 100 times as much memory; larger benchmarks use more automata.
AUTOMATON_BYTES = 2 << 20

_SPANS = "array<struct<start: int, end: int>>"
_RESULT_COLUMNS = ("n_words", "spans", "n_hit", "item_ids", "contaminated")


@dataclass
class _BenchmarkItems:
    """Broadcast payload for a group of benchmark items. Each worker builds the automaton once."""

    ids: Sequence[str]
    texts: Sequence[bytes]
    window: int

    @cached_property
    def automaton(self) -> SuffixAutomaton:
        return SuffixAutomaton(
            [normalised_words(text) for text in self.texts], self.window
        )

    def search(self, text: bytes) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Return the word count, the disjoint spans of matched words, and the ids of the matching items."""
        words = normalised_words(text)
        spans = []
        matched_windows = set()
        for start, end, window in self.automaton.matches(words):
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
            matched_windows.add(window)
        item_ids = {
            self.ids[item]
            for window in matched_windows
            for item in self.automaton.items_of_window[window]
        }
        return len(words), spans, list(item_ids)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    coverage_percent: int = 5,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add columns describing each full text's overlap with the benchmark items (``item_id``, ``text``).

    A word matches if it is part of a ``window``-word n-gram from an item, or of a complete shorter item. Adds
    ``n_words``, the ``spans`` of matched words (0-based ``start``, exclusive ``end``), ``n_hit``, ``item_ids`` as
    sorted strings, and ``contaminated``: true if at least one word and at least ``coverage_percent`` of words match.

    Null and empty texts have no words and never match. Items with the same id count as one, and a null id becomes an
    empty string. Rows are evaluated independently, so duplicates are preserved and empty input gives empty output.
    """
    first_group, *other_groups = _split_benchmark(benchmark, automaton_bytes)
    matches_df = _with_matches(
        docs.select(F.struct("*").alias("row")), first_group, window, "row.text"
    )
    if other_groups:
        hashed_df = matches_df.withColumn("digest", F.sha2("row.text", 256))
        other_matches_df, hot_digests = _collect_group_matches(
            docs, other_groups, window
        )
        matches_df = lookup(
            hashed_df, other_matches_df, ["digest"], hot=hot_digests
        ).withColumns(
            {
                "spans": F.coalesce(_merged(F.concat("spans", "other_spans")), "spans"),
                "ids": F.coalesce(F.array_union("ids", "other_ids"), "ids"),
            }
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    contaminated = (n_hit > 0) & (100 * n_hit >= coverage_percent * F.col("n_words"))
    results = [
        F.col("n_words"),
        F.col("spans"),
        n_hit,
        F.sort_array("ids"),
        contaminated,
    ]
    return matches_df.select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.drop(*_RESULT_COLUMNS).columns
        ),
        *(
            result.alias(name)
            for result, name in zip(results, _RESULT_COLUMNS, strict=True)
        ),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, **kwargs
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, and remove long matched spans from the rest.

    Each span of at least ``window`` words, including its trailing separators, is replaced with a newline.
    Everything else is unchanged.
    """
    packed_df = docs.select(F.struct("*").alias("original"), "text")
    retained_df = find_contamination(packed_df, benchmark, window, **kwargs).filter(
        ~F.col("contaminated")
    )
    cuts = F.filter("spans", lambda span: span["end"] - span["start"] >= window)
    # Element 0 is whatever precedes the first word, and element n is word n with its trailing separators.
    pattern = f"\\A[{SEPARATORS}]+|[^{SEPARATORS}]+[{SEPARATORS}]*"
    words = F.when(
        F.size(cuts) > 0,
        F.regexp_extract_all(F.concat(F.lit(" "), "text"), F.lit(pattern), 0),
    )
    words_df = with_struct_fields(
        retained_df,
        F.struct(cuts.alias("cuts"), words.alias("words")),
        ["cuts", "words"],
    )
    text = F.when(F.col("words").isNull(), F.col("text")).otherwise(
        _remove_spans(F.col("words"), F.col("cuts"))
    )
    return words_df.select(
        F.col("original").withField("text", text).alias("row")
    ).select("row.*")


def _remove_spans(words: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(-1)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.size(words) - 1))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.concat_ws("", F.slice(words, start + 2, end - start)),
    )
    return F.substr(F.concat_ws("\n", segments), F.lit(2))


def _split_benchmark(benchmark: DataFrame, limit: int) -> Iterator[DataFrame]:
    """Yield groups of items, shortest items first. No group exceeds ``limit`` bytes by more than one item."""
    items = benchmark.filter(F.col("text").isNotNull()).select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.col("text").cast("string"),
    )
    sized_df = items.withColumn(
        "size", F.octet_length("item_id") + F.octet_length("text") + 1
    )
    total_bytes = sized_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= limit:
        yield items
        return
    cumulative_df = materialize(
        running_sum(sized_df, [], ["size", "item_id", "text"], "size", "end")
    )
    for start in range(0, total_bytes, limit):
        yield cumulative_df.filter(
            (F.col("end") - F.col("size")).between(start, start + limit - 1)
        )


def _with_matches(
    df: DataFrame, items: DataFrame, window: int, text_col: str
) -> DataFrame:
    """Add ``n_words`` and the matched ``spans`` and ``ids`` for one group of items."""
    table = items.select("item_id", "text").toArrow()
    items_bc = df.sparkSession.sparkContext.broadcast(
        _BenchmarkItems(
            table["item_id"].to_pylist(), to_utf8_bytes(table["text"]), window
        )
    )
    return with_computed_columns(
        df,
        lambda texts: list(
            zip(*map(items_bc.value.search, to_utf8_bytes(texts)), strict=True)
        ),
        f"n_words long, spans {_SPANS}, ids array<string>",
        text_col,
    )


def _collect_group_matches(
    docs: DataFrame, groups: Sequence[DataFrame], window: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return the matched spans and ids from all groups, aggregated by text ``digest``, and the hot digest keys."""
    flagged_df = flag_candidates(
        docs.select("text"), reduce(DataFrame.union, groups), window
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        digest = F.sha2("text", 256).alias("digest")
        text = F.when(F.col("suspect"), F.col("text")).alias("text")
        hashed_df = scratch.materialize(flagged_df.select(digest, text))
        candidates_df = scratch.materialize(
            hashed_df.dropna().dropDuplicates(["digest"])
        )
        match_dfs = (
            _with_matches(candidates_df, items, window, "text").filter(
                F.size("spans") > 0
            )
            for items in groups
        )
        union_df = reduce(
            DataFrame.union,
            (
                scratch.materialize(df.select("digest", "spans", "ids"))
                for df in match_dfs
            ),
        )
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(f"other_{name}")
            for name in ("spans", "ids")
        )
        return materialize(union_df.groupBy("digest").agg(*agg_exprs)), hot_keys(
            hashed_df, ["digest"]
        )


def _merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans.

    Starts and ends are sorted independently, so there is a gap wherever an end is less than the next start.
    """

    def merge_sorted(bounds: Column) -> Column:
        first_spans = F.filter(
            bounds, lambda span, i: ~holds(F.get(bounds, i - 1)["end"] >= span["start"])
        )
        last_spans = F.filter(
            bounds, lambda span, i: ~holds(F.get(bounds, i + 1)["start"] <= span["end"])
        )
        return F.arrays_zip(first_spans["start"], last_spans["end"]).cast(_SPANS)

    return let(
        F.arrays_zip(F.sort_array(spans["start"]), F.sort_array(spans["end"])).cast(
            _SPANS
        ),
        merge_sorted,
    )
