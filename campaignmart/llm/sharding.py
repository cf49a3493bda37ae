"""Size-balanced sharding that co-locates similar metadata, using the leaves of a k-d tree (Bentley, 1975).

All nodes of a level are split at once, each along its widest dimension at the byte-weighted median. Medians are found
by iteratively refining histograms with map-side aggregation, so no pass sorts or shuffles the documents, and only one
row per node is collected.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from campaignmart.llm.expressions import with_struct_fields
from campaignmart.operators.joins import lookup
from campaignmart.operators.ordering import add_row_number
from campaignmart.sources.scratch import ScratchSpace, materialize

# A document's sort key in each dimension packs its coordinate, text hash and id hash, in that order. This allows a
# split between documents with identical metadata and, if necessary, between duplicate texts.
COORDINATE_BITS, TEXT_BITS, ID_BITS = 15, 28, 20

HISTOGRAM_BITS = 10

# Allowed distance of a split from the median, as a fraction of shard size: by default, and to keep duplicates together.
MEDIAN_TOLERANCE = 0.002
DUPLICATES_TOLERANCE = 0.05


@dataclass
class _SplitSearch:
    """Search state for one node's split point, which lies ``wanted`` bytes into the key range ``low`` to ``high``."""

    dimension: int
    low: int
    high: int
    wanted: int
    cut: int | None = None

    @property
    def shift(self) -> int:
        """Number of low key bits the next histogram ignores. Duplicates share a bin until only id bits differ."""
        unresolved_bits = (self.low ^ self.high).bit_length()
        return max(
            unresolved_bits - HISTOGRAM_BITS,
            ID_BITS if unresolved_bits > ID_BITS else 0,
        )

    def narrow(self, median_bin: Row, shard_bytes: float) -> None:
        """Narrow the range to the median bin, and split at its nearest boundary if that is within tolerance."""
        self.low, self.high, self.wanted = (
            median_bin.low,
            median_bin.high,
            self.wanted - median_bin.before,
        )
        error_bytes, boundary = min(
            (self.wanted, self.low - 1), (median_bin.bytes - self.wanted, self.high)
        )
        tolerance = (
            DUPLICATES_TOLERANCE
            if self.low >> ID_BITS == self.high >> ID_BITS
            else MEDIAN_TOLERANCE
        )
        if self.low == self.high or error_bytes <= tolerance * shard_bytes:
            self.cut = boundary


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (zero-based, ordered by id) for every row.

    A row's size is its text's UTF-8 byte length plus 1. Nodes are split until each leaf holds about ``target_bytes``,
    or into exactly ``shards`` leaves. Each dimension is normalized to its range in the whole table, and non-numeric
    dimensions are hashed. Duplicate texts use the metadata of their first occurrence and share a shard, unless that
    would move a split by more than 5% of the shard size.

    A null text has size 1 and the checksum of an empty string. Null and non-finite numbers sort first. Duplicate rows
    each get a slot. Texts are never split, so very long texts or too few rows can leave shards skewed or empty.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Sharding needs a dimension, and a positive size or number of shards"
        )
    points, total_bytes = _build_points(docs, dimensions)
    shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
    leaf_counts, levels = {0: shards}, []
    while nodes_to_split := {
        node: count for node, count in leaf_counts.items() if count > 1
    }:
        searches = _find_splits(
            _assign_nodes(points, levels),
            nodes_to_split,
            len(dimensions),
            total_bytes / shards,
        )
        levels.append(
            {
                node: [search.dimension, search.cut, leaf_counts[node] // 2]
                for node, search in searches.items()
            }
        )
        for node, count in nodes_to_split.items():
            leaf_counts |= {node: count // 2, node + count // 2: count - count // 2}
    return _with_slots(_assign_nodes(points, levels).drop("keys"))


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write documents to a new directory using the :func:`assign_shards` result: one file per shard, in slot order.

    If several rows have the same id and text, one of them is written to all of their slots.
    """
    keyed_docs = docs.select(
        F.struct("doc_id", *_size_and_checksum_columns()).alias("identity"),
        F.struct("*").alias("row"),
    )
    slots = assignment.select(
        F.struct("doc_id", "size", "text_crc32").alias("identity"), "shard", "slot"
    )
    doc_cols = [
        F.col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    sharded = lookup(
        slots, keyed_docs.dropDuplicates(["identity"]), ["identity"]
    ).select(*doc_cols, "shard", "slot")
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _size_and_checksum_columns() -> list[Column]:
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return [
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    ]


def _build_points(
    docs: DataFrame, dimensions: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return every row with its per-dimension sort ``keys``, and the total size. Texts are scanned only once."""
    position = F.array(*(_coordinate(docs, dimension) for dimension in dimensions))
    metadata = docs.select(
        "doc_id",
        *_size_and_checksum_columns(),
        F.xxhash64("text").alias("text_hash"),
        position.alias("position"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        rows = scratch.materialize(metadata)
        first_position = F.min(F.struct("doc_id", "position"))["position"]
        groups = rows.groupBy("text_hash").agg(
            first_position.alias("shared"), F.count("*").alias("copies")
        )
        duplicates = scratch.materialize(
            groups.filter(F.col("copies") > 1).drop("copies")
        )
        joined = lookup(rows, duplicates, ["text_hash"])
        points = materialize(
            joined.withColumn("position", F.coalesce("shared", "position")).drop(
                "shared"
            )
        )

    coords = [F.col("position")[index] for index in range(len(dimensions))]
    total, lows, highs = points.agg(
        F.sum("size"), F.array(*map(F.min, coords)), F.array(*map(F.max, coords))
    ).first()
    text_bits = F.shiftleft(F.shiftrightunsigned("text_hash", 64 - TEXT_BITS), ID_BITS)
    tiebreaker = text_bits + F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS)
    keys = []
    for coord, low, high in zip(coords, lows, highs, strict=True):
        normalized = F.coalesce(
            F.try_divide(coord - F.lit(low), F.lit(high) - F.lit(low)), F.lit(0.0)
        )
        keys.append(
            F.shiftleft(
                F.floor(normalized * (2**COORDINATE_BITS - 1)), TEXT_BITS + ID_BITS
            )
            + tiebreaker
        )
    return (
        points.select("doc_id", "size", "text_crc32", F.array(*keys).alias("keys")),
        total or 0,
    )


def _coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    value = F.col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(docs.select(value).schema[0].dataType, NumericType):
        return F.xxhash64(value).cast("double")
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _assign_nodes(
    points: DataFrame, levels: Sequence[Mapping[int, Sequence[int]]]
) -> DataFrame:
    """Add each row's tree node as ``shard``. A level maps each node to its dimension, split key and left leaf count.

    A single fold traverses all levels. With one projection per level, predicate pushdown would blow up the plan size.
    """

    def descend(node: Column, level: Column) -> Column:
        split = F.get(level, node)
        return node + F.when(
            F.col("keys")[split[0].cast("int")] > split[1], split[2].cast("int")
        ).otherwise(0)

    leaf = (
        F.aggregate(F.array(*map(_node_array_literal, levels)), F.lit(0), descend)
        if levels
        else F.lit(0)
    )
    return with_struct_fields(points, F.struct(leaf.alias("shard")), ["shard"])


def _find_splits(
    points: DataFrame, leaf_counts: Mapping[int, int], n_dims: int, shard_bytes: float
) -> dict[int, _SplitSearch]:
    """Find each non-empty node's split, dividing bytes in proportion to leaf count. A node's id is its first shard."""
    keys = [F.col("keys")[index] for index in range(n_dims)]
    node_bounds = points.groupBy("shard").agg(
        F.sum("size"), F.array(*map(F.min, keys)), F.array(*map(F.max, keys))
    )
    searches = {}
    for node, size, lows, highs in node_bounds.collect():
        if node in leaf_counts:
            tie_bits = TEXT_BITS + ID_BITS
            widest = max(
                range(n_dims),
                key=lambda index: (highs[index] >> tie_bits)
                - (lows[index] >> tie_bits),
            )
            searches[node] = _SplitSearch(
                widest,
                lows[widest],
                highs[widest],
                size * (leaf_counts[node] // 2) // leaf_counts[node],
            )
    while pending := {
        node: search for node, search in searches.items() if search.cut is None
    }:
        for median_bin in _find_median_bins(points, pending):
            searches[median_bin.shard].narrow(median_bin, shard_bytes)
    return searches


def _find_median_bins(
    points: DataFrame, searches: Mapping[int, _SplitSearch]
) -> list[Row]:
    """Build the next histogram for each search and return the bin that contains its split point."""
    params = _lookup_node_array(
        {
            node: [s.dimension, s.low, s.high, s.shift, s.wanted]
            for node, s in searches.items()
        }
    )
    keyed = points.select(
        "shard", "size", F.col("keys")[params[0].cast("int")].alias("key")
    )
    bins = (
        keyed.filter(F.col("key").between(params[1], params[2]))
        .groupBy(
            "shard", F.call_function("shiftright", F.col("key"), params[3].cast("int"))
        )
        .agg(
            F.sum("size").alias("bytes"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
    )
    cumulative = bins.withColumn(
        "before",
        F.sum("bytes").over(Window.partitionBy("shard").orderBy("low"))
        - F.col("bytes"),
    )
    return cumulative.filter(
        (params[4] - F.col("before")).between(0, F.col("bytes") - 1)
    ).collect()


def _with_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``, the row number within each shard. A global range sort keeps parallelism high with few shards."""
    numbered = add_row_number(
        sharded, [], ["shard", "doc_id", "text_crc32", "size"], "slot"
    )
    shard_offsets = {
        shard: [offset]
        for shard, offset in numbered.groupBy("shard").agg(F.min("slot")).collect()
    }
    return numbered.withColumn(
        "slot", F.col("slot") - _lookup_node_array(shard_offsets)[0]
    )


def _lookup_node_array(values: Mapping[int, Sequence[int]]) -> Column:
    """Look up the array for each row's node in ``values``, or null if the node is missing."""
    return F.get(_node_array_literal(values), F.col("shard"))


def _node_array_literal(values: Mapping[int, Sequence[int]]) -> Column:
    """Build an array literal of ``values`` indexed by node, with at most one entry per shard."""
    arrays = {
        node: f"array({', '.join(map(str, node_values))})"
        for node, node_values in values.items()
    }
    elements_sql = ", ".join(
        arrays.get(node, "NULL") for node in range(max(values, default=0) + 1)
    )
    return F.expr(f"array({elements_sql})").cast("array<array<long>>")
