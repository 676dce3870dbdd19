"""Iterative score propagation over a bipartite graph.

Nodes get numeric IDs, and edges are partitioned and cached once per direction, so each iteration
shuffles only scores. Every iteration is materialized to shared storage, and cached edges lost
with an executor are recomputed from their materialized copy.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, count, monotonically_increasing_id, pmod

from nightledger.operators.joins import lookup_join
from nightledger.session import run_concurrently, materialize, delete_materialized

_SIDES = ("left", "right")
_EDGES_PER_PART = 100_000
_MIN_EDGES_PER_TASK = 25_000
_MAX_EDGES_PER_TASK = 4_000_000


def propagate_scores(edges: DataFrame, passes: int, restart: float) -> list[DataFrame]:
    """Return the left and right nodes, each with its propagated ``score``.

    ``edges`` are distinct pairs of ``left`` and ``right``, with the left node's ``prior``. Each
    iteration sets a right node's score to the mean of its neighbours, then a left node's score to
    ``restart`` times its prior plus ``1 - restart`` times the mean of its neighbours.
    """
    spark, edges = edges.sparkSession, materialize(edges)
    num_edges, *nodes = run_concurrently(
        spark, edges.count, *(partial(_index_nodes, edges, s) for s in _SIDES)
    )
    for side, indexed_nodes in zip(_SIDES, nodes):
        edges = lookup_join(edges, indexed_nodes, side, "inner").drop(side)
    edges = materialize(edges)

    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        num_edges // _MAX_EDGES_PER_TASK,
        min(num_edges // _MIN_EDGES_PER_TASK, parallelism),
        1,
    )
    by_left = _partition_edges(edges, *_SIDES, num_partitions)
    by_right = _partition_edges(edges, *_SIDES[::-1], num_partitions)
    score_with_restart = restart * F.max("prior") + (1 - restart) * avg("score")
    propagate_left = partial(
        _propagate_step, by_right, "right", "left", score_with_restart
    )
    propagate_right = partial(_propagate_step, by_left, "left", "right", avg("score"))
    try:
        right_scores = materialize(_aggregate_scores(edges, "right", avg("prior")))
        for _ in range(passes - 1):
            prev_scores, right_scores = right_scores, materialize(
                propagate_right(propagate_left(right_scores))
            )
            delete_materialized(prev_scores)
        left_scores = materialize(propagate_left(right_scores))
    finally:
        by_left.unpersist()
        by_right.unpersist()
    return [
        indexed_nodes.join(scores, f"{side}_no").select(side, "score")
        for side, indexed_nodes, scores in zip(
            _SIDES, nodes, (left_scores, right_scores)
        )
    ]


def _parts() -> Column:
    """Return a node's salt bucket count, so no task gets all the edges of a high-degree node."""
    return ceil(count("*") / _EDGES_PER_PART)


def _index_nodes(edges: DataFrame, side: str) -> DataFrame:
    nodes = edges.groupBy(side).agg(_parts().alias(f"{side}_parts"))
    # IDs only need to be unique. They are nondeterministic, so materialize them before use.
    return materialize(nodes.withColumn(f"{side}_no", monotonically_increasing_id()))


def _partition_edges(
    edges: DataFrame, side: str, other: str, num_partitions: int
) -> DataFrame:
    salt = pmod(F.hash(f"{other}_no"), f"{side}_parts").alias("part")
    partition_cols = (f"{side}_no", "part")
    salted = edges.select("left_no", "right_no", "prior", salt)
    return (
        salted.repartition(num_partitions, *partition_cols)
        .sortWithinPartitions(*partition_cols)
        .persist()
    )


def _propagate_step(
    edges: DataFrame, side: str, other: str, score: Column, scores: DataFrame
) -> DataFrame:
    salted_scores = scores.selectExpr(
        f"{side}_no", "score", "explode(sequence(0, parts - 1)) AS part"
    )
    return _aggregate_scores(
        edges.join(salted_scores.hint("merge"), [f"{side}_no", "part"]), other, score
    )


def _aggregate_scores(edges: DataFrame, side: str, score: Column) -> DataFrame:
    return edges.groupBy(f"{side}_no").agg(
        score.alias("score"), _parts().alias("parts")
    )
