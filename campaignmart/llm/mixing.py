"""Mix sources to target weights by sampling blocks with a fixed word count.

Each source's documents are concatenated in a seeded random order, once per epoch, and the stream is split into blocks.
Sainte-Laguë apportionment allocates an integer number of blocks to each source, both overall and per shard. Full epochs
are selected first. The final, partial epoch contributes a contiguous run of blocks at a seeded offset. Because the
document order is random, this is a uniform sample, and it truncates at most three documents per source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from campaignmart.errors import DataError
from campaignmart.llm.apportionment import capped_shares, sainte_lague
from campaignmart.llm.expressions import let
from campaignmart.llm.words import WORD, word_count
from campaignmart.operators.joins import lookup
from campaignmart.operators.skew import shuffle_partitions
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.scratch import materialize

Source = str | None

# Per-source weights, or a function that computes them from the sources (sorted by code point, nulls last).
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# The plan is built in memory with one row per source. A column with higher cardinality is not a valid source column.
MAX_SOURCES = 1_000_000

# Reduce the block size if the lowest-weight source would get fewer blocks, keeping its rounding error within ~0.5%.
MIN_BLOCKS_PER_SOURCE = 200

# Sentinel epoch count for a shuffle key range that is only partially selected in some epoch.
_PARTIAL_RANGE = -1


@dataclass(frozen=True)
class Recipe:
    """Mix configuration. ``total_words`` defaults to the corpus size, and sources without a weight are excluded."""

    weights: Weights
    total_words: int | None = None
    max_epochs: int = 3
    block_words: int = 8192
    shards: int = 8
    seed: int = 42


@dataclass(frozen=True)
class SourcePlan:
    """Block allocation for a single source.

    The source contributes ``quota`` blocks: the first ``certain`` blocks of its stream, then the remainder after a gap
    of ``skipped`` blocks. ``shard_ends[k]`` is the cumulative block count for shards 0 through ``k``.
    """

    source: Source
    source_size: int
    target: float
    block_words: int
    epochs: int
    quota: int
    certain: int
    skipped: int
    shard_ends: list[int]


_PLAN_SCHEMA = (
    "source string, source_size long, target double, block_words long, epochs int, quota long, certain long, "
    "skipped long, shard_ends array<long>"
)


def plan_mix(sizes: Mapping[Source, int], recipe: Recipe) -> list[SourcePlan]:
    """Allocate blocks to sources and shards, given the word count of each source."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights_by_source = (
        recipe.weights(sources) if callable(recipe.weights) else recipe.weights
    )
    weights = [weights_by_source.get(source, 0) for source in sources]
    if (
        min(weights, default=0) < 0
        or min(recipe.max_epochs, recipe.block_words, recipe.shards) < 1
    ):
        raise ValueError(
            "Weights cannot be negative, and epochs, block size and shards must be positive"
        )
    total_words = (
        sum(sizes.values()) if recipe.total_words is None else recipe.total_words
    )
    word_limits = [recipe.max_epochs * sizes[source] for source in sources]
    targets = capped_shares(total_words, weights, word_limits)

    uncapped_targets = [
        target
        for target, limit in zip(targets, word_limits, strict=True)
        if 0 < target < limit
    ]
    block_words = max(
        1,
        min(
            [
                recipe.block_words,
                *(target // MIN_BLOCKS_PER_SOURCE for target in uncapped_targets),
            ]
        ),
    )
    caps = [-(-limit // block_words) for limit in word_limits]
    capped_blocks = sum(
        cap
        for cap, target, limit in zip(caps, targets, word_limits, strict=True)
        if target == limit
    )
    quotas = sainte_lague(
        capped_blocks + round(sum(uncapped_targets) / block_words), weights, caps
    )
    cumulative_blocks = [
        sum(quotas) * (shard + 1) // recipe.shards for shard in range(recipe.shards)
    ]
    shard_ends = zip(
        *(sainte_lague(n_blocks, quotas, quotas) for n_blocks in cumulative_blocks),
        strict=True,
    )

    plans = []
    for source, target, quota, ends in zip(
        sources, targets, quotas, shard_ends, strict=True
    ):
        size = sizes[source]
        full_epochs = quota * block_words // max(size, 1)
        n_prefix = (
            quota
            if full_epochs >= recipe.max_epochs
            else full_epochs * size // block_words
        )
        max_gap = max((full_epochs + 1) * size // block_words - quota, 0)
        gap = xxh64_intdigest(repr((recipe.seed, source)).encode()) % (max_gap + 1)
        epochs = min(full_epochs + 1, recipe.max_epochs)
        plans.append(
            SourcePlan(
                source,
                size,
                float(target),
                block_words,
                epochs,
                quota,
                n_prefix,
                gap,
                list(ends),
            )
        )
    return plans


def select_blocks(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and the selected ``pieces`` for each row.

    Each piece is a word span with ``epoch``, ``shard``, ``first_word`` (zero-based) and ``n_words``. Text is never
    shuffled, and the result is deterministic for a given seed regardless of partitioning.

    Null is treated as a separate source. Null or empty text has size 0 and no pieces, while very long text spans many
    blocks. Duplicate rows and rows with a null id each count as a document. Empty input produces empty output.
    """
    word_counts = materialize(
        _with_word_count(_with_shuffle_key(docs, recipe.seed)).drop("row")
    )
    return _with_pieces(word_counts, _plan_ranges(word_counts, recipe), recipe.shards)


def mix_documents(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the mixed corpus with all input columns, emitting a document once per epoch that selects from it.

    Fully selected documents keep their text unchanged. Partially selected documents keep only the words chosen by
    :func:`select_blocks`, each with its trailing whitespace.

    Nearly every shuffle key range is either fully selected or skipped in an epoch, so its documents can be replicated
    or dropped without a shuffle. Text is shuffled only for ranges in which a run of blocks starts or ends, which is at
    most three per source.
    """
    keyed = _with_shuffle_key(docs, recipe.seed)
    ranges = _plan_ranges(_with_word_count(keyed), recipe)
    annotated = _with_epoch_count(keyed, ranges).filter(F.col("row.text").rlike(WORD))
    full_df = (
        annotated.filter(F.col("uses") > 0)
        .select("row", F.explode(F.sequence(F.lit(1), "uses")))
        .select("row.*")
    )
    boundary_df = _with_word_count(annotated.filter(F.col("uses") == _PARTIAL_RANGE))
    return full_df.union(
        _extract_pieces(
            _with_pieces(
                boundary_df,
                ranges.filter(_range_epoch_count() == _PARTIAL_RANGE),
                recipe.shards,
            )
        )
    )


def count_selected_words(pieces: Column) -> Column:
    """Return the total word count of an array of pieces."""
    return F.aggregate(
        pieces, F.lit(0).cast("long"), lambda acc, piece: acc + piece["n_words"]
    )


def _extract_pieces(selected: DataFrame) -> DataFrame:
    """Unpack each ``row`` struct once per selected epoch, keeping only the words in that epoch's pieces."""
    pieces = F.col("pieces")
    pieces_by_epoch = F.transform(
        F.array_distinct(pieces["epoch"]),
        lambda epoch: F.filter(pieces, lambda piece: piece["epoch"] == epoch),
    )
    exploded = selected.select(
        "row", "size", F.explode(pieces_by_epoch).alias("pieces")
    )

    def concat_pieces(words: Column) -> Column:
        slices = F.transform(
            pieces,
            lambda piece: F.slice(words, piece["first_word"] + 1, piece["n_words"]),
        )
        return F.concat_ws("", F.flatten(slices))

    tokens = F.regexp_extract_all("row.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), 0)
    text = F.when(
        count_selected_words(pieces) < F.col("size"), let(tokens, concat_pieces)
    ).otherwise(F.col("row.text"))
    return exploded.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_shuffle_key(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        "doc_id",
        F.col("source").cast("string"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("ticket"),
        F.struct("*").alias("row"),
    )


def _with_word_count(df: DataFrame) -> DataFrame:
    return df.withColumn("size", word_count(F.col("row.text")))


def _with_key_range(df: DataFrame) -> DataFrame:
    """Bucket rows by shuffle key (``ticket``), adding the range ``number`` and a per-source ``range`` join key."""
    range_number = F.shiftright("ticket", 64 - shuffle_partitions(df).bit_length())
    return df.withColumns(
        {"number": range_number, "range": F.concat_ws("/", range_number, "source")}
    )


def _plan_ranges(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each key range with its word count (``words``), stream offset (``range_start``) and source plan.

    Each source is split into key ranges based on the shuffle partition count. Ranges are aggregated independently and
    offset by the preceding ranges, so no single task processes an entire source.
    """
    totals = materialize(
        _with_key_range(df)
        .groupBy("range", "source", "number")
        .agg(F.sum("size").alias("words"))
    )
    sizes = dict(
        totals.groupBy("source").agg(F.sum("words")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise DataError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    plan = create_literal_df(
        df.sparkSession,
        [astuple(source) for source in plan_mix(sizes, recipe)],
        _PLAN_SCHEMA,
    )
    offsets = totals.withColumn(
        "range_start", _exclusive_prefix_sum("words", "source", "number")
    )
    return lookup(offsets, plan, ["source"], null_safe=True, hot={})


def _with_epoch_count(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``uses``, the :func:`_range_epoch_count` of each document's range. Sources with no words are dropped.

    Within a source, the epoch count changes only at the three boundaries of its selected blocks. This bounds the
    broadcast to seven change points per source, for at most :data:`MAX_SOURCES` sources.
    """
    epoch_counts = ranges.filter(F.col("words") > 0).select(
        F.col("source").alias("of"), "number", _range_epoch_count().alias("uses")
    )
    previous = F.lag("uses").over(Window.partitionBy("of").orderBy("number"))
    changes = epoch_counts.withColumn("previous", previous).filter(
        ~F.col("uses").eqNullSafe(F.col("previous"))
    )
    steps = changes.groupBy("of").agg(
        F.sort_array(F.collect_list(F.struct("number", "uses")), False).alias("steps")
    )
    active_step = F.get(
        F.filter("steps", lambda step: step["number"] <= F.col("number")), 0
    )
    joined = _with_key_range(df).join(
        F.broadcast(materialize(steps)), F.col("source").eqNullSafe(F.col("of"))
    )
    return joined.select(*df.columns, active_step["uses"].alias("uses"))


def _range_epoch_count() -> Column:
    """Count the epochs that fully select a range, or return ``_PARTIAL_RANGE`` if any selects only part of it."""
    range_words = F.col("words")
    block_words = F.col("block_words")

    def count_in_epoch(epoch: Column) -> Column:
        start = epoch * F.col("source_size") + F.col("range_start")
        return _count_selected_before(
            start + range_words, block_words
        ) - _count_selected_before(start, block_words)

    counts = F.array_remove(
        F.transform(F.sequence(F.lit(0), F.col("epochs") - 1), count_in_epoch), 0
    )
    return F.when(
        F.forall(counts, lambda count: count == range_words), F.size(counts)
    ).otherwise(_PARTIAL_RANGE)


def _with_pieces(df: DataFrame, ranges: DataFrame, n_shards: int) -> DataFrame:
    """Intersect each document's span in its source stream with the selected blocks. Requires complete key ranges."""
    offsets = (
        _with_key_range(df)
        .withColumn("start", _exclusive_prefix_sum("size", "range", "ticket", "doc_id"))
        .join(ranges.drop("source", "number", "words"), "range")
        .withColumn("start", F.col("range_start") + F.col("start"))
    )
    return offsets.select(
        *df.drop("ticket").columns,
        "source_size",
        "target",
        _build_pieces(n_shards).alias("pieces"),
    )


def _exclusive_prefix_sum(value_col: str, key_col: str, *order_cols: str) -> Column:
    window = (
        Window.partitionBy(key_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _build_pieces(n_shards: int) -> Column:
    size = F.col("size")
    block_words = F.col("block_words")

    def build_epoch_pieces(epoch: Column) -> Column:
        start = epoch * F.col("source_size") + F.col("start")

        def build_piece(block: Column) -> Column:
            piece_start = F.greatest(block * block_words - start, F.lit(0))
            piece_end = F.least((block + 1) * block_words - start, size)
            return F.struct(
                epoch.alias("epoch"),
                _find_shard(_count_selected_before(block), n_shards).alias("shard"),
                piece_start.cast("int").alias("first_word"),
                (piece_end - piece_start).cast("int").alias("n_words"),
            )

        blocks = F.sequence(
            _integer_divide(start, block_words),
            _integer_divide(start + size - 1, block_words),
        )
        selected = F.filter(
            blocks,
            lambda block: (size > 0)
            & (_count_selected_before(block + 1) > _count_selected_before(block)),
        )
        return F.transform(selected, build_piece)

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.col("epochs") - 1), build_epoch_pieces)
    )


def _count_selected_before(offset: Column, units_per_block: Column | int = 1) -> Column:
    """Count the selected units before ``offset`` in the source stream, with ``units_per_block`` units in a block."""
    prefix_size, gap, quota = (
        F.col(name) * units_per_block for name in ("certain", "skipped", "quota")
    )
    return F.least(offset, F.greatest(offset - gap, prefix_size), quota)


def _find_shard(rank: Column, n_shards: int) -> Column:
    """Find a block's shard by binary search, given its rank among the source's selected blocks."""

    def advance(shard: Column, step: Column) -> Column:
        return F.when(
            F.get("shard_ends", shard + step - 1) <= rank, shard + step
        ).otherwise(shard)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(n_shards.bit_length()))]),
        F.lit(0),
        advance,
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
