"""Graph algorithms as iterative joins. No step collects all neighbours of a node in one task.

Each pass is materialized to shared storage, which truncates lineage and limits the cost of a lost
executor to the current pass. A pass's output is deleted once no later pass depends on it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, expr, lit, struct

from nightledger.operators.joins import lookup_join, union_all
from nightledger.session import run_concurrently, materialize, delete_materialized

# Compact the labels into one table after this many passes to keep query plans small.
_UNMERGED_PASSES = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``high``, ``low``), where high > low, with its
    ``component``: the smallest node that it is connected to.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which contract a chain
    of n nodes to a star in about log n passes without adding edges.
    """
    stars = materialize(_small_star(_large_star(edges)))
    while not stars.filter("moved").isEmpty():
        previous_stars = stars
        stars = materialize(_small_star(_large_star(stars)))
        delete_materialized(previous_stars)
    nodes = explode(array("high", "low")).alias("node")
    return stars.select(nodes, col("low").alias("component")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return lookup_join(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        lookup_join(edges, min_neighbours, "high", "inner")
        .selectExpr(
            "if(low = least, high, low) AS high",
            "least",
            "moved OR low > least AS moved",
        )
        .groupBy("high", col("least").alias("low"))
        .agg(bool_or("moved").alias("moved"))
    )


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Label each reachable ``node`` with its nearest ``source`` (smallest on ties) and ``distance``.

    ``edges`` (``a``, ``b``) are undirected and distinct; ``sources`` has ``node`` and ``source``.
    Each pass writes and propagates only the improved labels (the frontier). Spark knows its size,
    so a small frontier does not shuffle the edges. Each pass also adds shortcut edges across
    degree-2 nodes (path doubling), so a chain of n nodes takes about log n passes.
    """
    edge_sets = [_symmetrize_edges(edges.withColumn("length", lit(1)))]
    frontier = materialize(sources.selectExpr("node", "0L AS distance", "source"))
    labels, longest_edges = [frontier], edge_sets[0]
    while not frontier.isEmpty():
        relax = partial(
            materialize, _relax_edges(frontier, union_all(labels), union_all(edge_sets))
        )
        if longest_edges is None:
            frontier = relax()
        else:
            build_shortcuts = partial(materialize, _build_shortcut_edges(longest_edges))
            frontier, longest_edges = run_concurrently(
                edges.sparkSession, relax, build_shortcuts
            )
            edge_sets.append(longest_edges)
            # Shortcuts can double forever on a cycle; no path needs one longer than 2**30.
            if len(edge_sets) > 30 or longest_edges.isEmpty():
                longest_edges = None
        if len(labels) == _UNMERGED_PASSES:
            labels = [_merge_passes(labels)]
        labels.append(frontier)
    return _select_nearest_labels(union_all(labels))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", "length")


def _build_shortcut_edges(strides: DataFrame) -> DataFrame:
    endpoints = strides.groupBy("node").agg(
        F.min("neighbour").alias("a"),
        F.max("neighbour").alias("b"),
        F.sum("length").alias("length"),
        count("*").alias("degree"),
    )
    return _symmetrize_edges(
        endpoints.filter("degree = 2").select("a", "b", "length").distinct()
    )


def _relax_edges(
    frontier: DataFrame, labels: DataFrame, strides: DataFrame
) -> DataFrame:
    """Propagate ``frontier`` labels to neighbours, keeping those that improve on ``labels``."""
    candidates = lookup_join(strides, frontier, "node", "inner").selectExpr(
        "neighbour AS node", "distance + length AS distance", "source"
    )
    existing = labels.selectExpr("node", "struct(distance, source) AS held")
    not_improved = expr("held <= struct(distance, source)")
    return lookup_join(
        _select_nearest_labels(candidates), existing, "node", "left_anti", not_improved
    )


def _select_nearest_labels(labels: DataFrame) -> DataFrame:
    best = F.min(struct("distance", "source")).alias("best")
    return labels.groupBy("node").agg(best).select("node", "best.*")


def _merge_passes(passes: list[DataFrame]) -> DataFrame:
    merged = materialize(_select_nearest_labels(union_all(passes)))
    for pass_labels in passes:
        delete_materialized(pass_labels)
    return merged
