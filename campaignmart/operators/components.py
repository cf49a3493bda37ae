"""Connected components of nodes that are linked, directly or transitively, by shared values.

The graph is contracted until no edges remain: each node merges into its lowest-ranked neighbour, and a completed
component needs no further work. A fixed ordering collapses a high-degree hub at once but converges slowly on chains,
so the ordering is re-randomized whenever an iteration fails to halve the edge count. This takes a logarithmic number
of iterations for any graph (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.operators.joins import lookup
from campaignmart.sources.scratch import ScratchSpace, materialize


def find_connected_components(
    memberships: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Return one row per node, with its component's smallest node as ``group_key`` and size as ``group_size``.

    Nodes that share a non-null ``link_col`` value are connected. Each gets an edge only to the smallest node with
    that value, so the edge count is linear rather than quadratic in the number of nodes sharing it.
    """
    members = memberships.select(
        F.col(node_col).alias("a"), F.col(link_col).alias("link")
    )
    linked = members.filter(F.col("link").isNotNull())
    link_bounds = linked.groupBy("link").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    shared_links = link_bounds.filter(F.col("b") != F.col("last")).drop("last")
    roots = find_component_roots(lookup(linked, shared_links, ["link"], "inner"))

    components = roots.groupBy("root").agg(
        F.min("node").alias("group_key"), F.count("*").alias("group_size")
    )
    nodes = members.select(F.col("a").alias("node")).distinct()
    return nodes.join(lookup(roots, components, ["root"]), "node", "left").select(
        F.col("node").alias(node_col),
        F.coalesce("group_key", "node").alias("group_key"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its component's ``root``, ignoring self-loops."""
    with ScratchSpace(edges.sparkSession) as scratch:
        edges, edge_count = _simplify_edges(edges, scratch)
        parent_maps, seed = [], None
        while edge_count or not parent_maps:
            parent_maps.append(scratch.materialize(_choose_parents(edges, seed)))
            prev_edges, prev_edge_count = edges, edge_count
            edges, edge_count = _simplify_edges(
                _relabel(_relabel(edges, "a", parent_maps[-1]), "b", parent_maps[-1]),
                scratch,
            )
            scratch.release(prev_edges)
            if 2 * edge_count > prev_edge_count:
                seed = len(parent_maps)
        roots = parent_maps.pop()
        while len(parent_maps) > 1:
            roots = scratch.advance(roots, _relabel(parent_maps.pop(), "root", roots))
        return materialize(
            _relabel(parent_maps[0], "root", roots) if parent_maps else roots
        )


def _choose_parents(edges: DataFrame, seed: int | None) -> DataFrame:
    """Choose each node's ``root`` for one iteration: the lowest-ranked of the node and its neighbours.

    Nodes are ranked by a seeded hash, or by their own value if ``seed`` is None.
    """

    def sort_key(name: str) -> Column:
        return F.col(name) if seed is None else F.xxhash64(F.lit(seed), name)

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = adjacency.groupBy("node").agg(
        F.min_by("neighbour", sort_key("neighbour")).alias("neighbour")
    )
    parent = (
        F.when(sort_key("node") < sort_key("neighbour"), F.col("node"))
        .when(sort_key("node") > sort_key("neighbour"), F.col("neighbour"))
        .otherwise(F.least("node", "neighbour"))
    )
    return min_neighbours.select("node", parent.alias("root"))


def _relabel(df: DataFrame, column: str, parent_map: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent from ``parent_map``, if it has one."""
    joined = lookup(df, parent_map.toDF(column, "_merged"), [column])
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def _simplify_edges(edges: DataFrame, scratch: ScratchSpace) -> tuple[DataFrame, int]:
    """Remove self-loops and duplicate edges, and return the materialized edges (``a``, ``b``) and their count."""
    non_loops = edges.filter(F.col("a") != F.col("b"))
    deduplicated = non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    materialized = scratch.materialize(deduplicated)
    return materialized, materialized.count()
