"""Iterative graph algorithms over edge tables.

Each iteration is a join of the current node values with the edge table
and a grouped aggregate, all lazy.  Lineage is cut with a reliable
``checkpoint()`` (written under ``spark.checkpoint.dir``) every few
iterations, so a lost executor recomputes at most a few steps and the plan
never grows without bound.  Convergence checks are single aggregated
numbers.
"""

from __future__ import annotations

import math
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.session import checkpointed


@contextmanager
def fixed_plans(spark: SparkSession):
    """Run iteration steps without adaptive re-planning, restoring the setting after.

    The iterated tables are bounded by the node count and already
    partitioned by hand, so adaptive execution has nothing to gain, while
    planning every tiny stage separately dominates the time per iteration.
    The setting is session-wide: other jobs running concurrently on the
    same session also plan without adaptive execution until it is restored.
    """
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _guard(step: int, max_steps: int | None) -> None:
    """Stop an iteration that was expected to be over, rather than return an unfinished result."""
    if max_steps is not None and step > max_steps:
        raise RuntimeError(f"not finished after {max_steps} steps")


def _partitions(spark: SparkSession, rows: int) -> int:
    """Partitions for a table of ``rows`` node values: about 10,000 rows each, at least 2."""
    limit = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2, min(limit, math.ceil(rows / 10_000)))


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_steps: int | None = None,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of ``nodes`` (column ``node``) over weighted ``edges`` (src, dst, weight).

    Dangling nodes (no out-edges) spread their rank uniformly.  Because
    that spread equals the uniform teleport vector, the ranks are
    proportional to the solution ``y = (1-d)/N + d * P^T y`` of the same
    iteration without the dangling term, so each step is one join and one
    aggregate with no global sum; the result is normalised to sum to 1 at
    the end.  Iteration stops when the L1 change over ``check_every`` steps
    drops below ``tol``, and raises if that takes more than ``max_steps``.

    Transition rows and ranks are hash-partitioned alike on the node, so
    the join needs no shuffle and each step costs one small shuffle.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    parts = _partitions(spark, n)
    base = (1.0 - damping) / n
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transition = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
        .repartition(parts, "src")
        .transform(checkpointed)
    )
    zero = nodes.select("node", F.lit(0.0).alias("c")).transform(checkpointed)
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).repartition(parts, "node").transform(checkpointed)
    with fixed_plans(spark):
        previous = ranks
        for i in count(1):
            _guard(i, max_steps)
            contrib = transition.join(ranks.withColumnRenamed("node", "src"), "src").select(
                F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("c")
            )
            ranks = (
                contrib.unionByName(zero)
                .repartition(parts, "node")
                .groupBy("node")
                .agg((F.lit(base) + F.lit(damping) * F.sum("c")).alias("rank"))
            )
            if i % check_every == 0:
                ranks = ranks.transform(checkpointed)
                change = (
                    ranks.join(previous.withColumnRenamed("rank", "_prev"), "node")
                    .agg(F.sum(F.abs(F.col("rank") - F.col("_prev"))))
                    .first()[0]
                )
                previous = ranks
                if change is not None and change < tol:
                    break
        total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """(node, component) where component is the smallest node of its undirected component.

    Min-label propagation: every node takes the smallest label among itself
    and its neighbours until no label changes.  The number of steps is the
    largest component diameter; more than ``max_steps`` raise.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().transform(checkpointed)
    labels = nodes.select("node", F.col("node").alias("label")).transform(checkpointed)
    for i in count(1):
        _guard(i, max_steps)
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        nxt = offered.unionByName(labels).groupBy("node").agg(F.min("label").alias("label")).transform(checkpointed)
        changed = (
            nxt.join(labels.withColumnRenamed("label", "_prev"), "node")
            .where(F.col("label") != F.col("_prev"))
            .limit(1)
            .count()
        )
        labels = nxt
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def bfs_hops(edges: DataFrame, start: str, max_steps: int | None = None) -> DataFrame:
    """(node, hops): fewest directed edges from ``start`` to every reachable node.

    Raises when some node takes more than ``max_steps`` edges.
    """
    adjacency = edges.select("src", "dst").distinct().transform(checkpointed)
    spark = edges.sparkSession
    visited = spark.createDataFrame([(start, 0)], "node string, hops int").transform(checkpointed)
    frontier = visited
    for depth in count(1):
        reached = (
            frontier.select(F.col("node").alias("src"))
            .join(adjacency, "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited, "node", "left_anti")
            .select("node", F.lit(depth).alias("hops"))
            .transform(checkpointed)
        )
        if reached.isEmpty():
            break
        _guard(depth, max_steps)
        visited = visited.unionByName(reached).transform(checkpointed)
        frontier = reached
    return visited
