"""Exact search for the vectors with the greatest inner products, by distance to pivots.

Among vectors lengthened by one component so that all are equally long, the
nearest ones are those with the greatest inner products.  Every vector is
stored by its nearest pivot and its distance to it, in rings.  By the
triangle inequality, the distances of a query and of a ring to the same pivot
bound every score in the ring.  A query opens its best rings first, then ever
more of them, until no ring can hold a score as high as the last one it keeps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.vectors import dealt, matrix, measured, to_all
from flightdeck.operators.ranking import top_k_per_group
from flightdeck.session import checkpointed

# Pivots and the borders of rings come from this many rows; every row is stored and searched.
SAMPLE_ROWS = 4096
MOST_PIVOTS, MOST_RINGS = 256, 64
# Each round opens this many times the rings of all rounds before it.
WIDENING = 8


def _lengthened(x: np.ndarray, length: float) -> np.ndarray:
    """``x`` with a last component that makes every row ``length`` long."""
    rest = np.sqrt(np.maximum(length**2 - (x * x).sum(1), 0))
    return np.column_stack([x, rest])


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


def _spread_out(sample: np.ndarray, count: int) -> np.ndarray:
    """Rows of ``sample``, each the furthest from those before it."""
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def _in_rings(batches: Iterator[pa.RecordBatch], length: float, pivots: np.ndarray, borders: np.ndarray):
    """Adds the nearest pivot, the distance to it and the ring around it."""
    for batch in batches:
        distances = _distances(_lengthened(matrix(batch.column("x")), length), pivots)
        pivot = distances.argmin(1)
        distance = distances[np.arange(len(pivot)), pivot]
        ring = (borders[pivot] < distance[:, None]).sum(1)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(pivot, pa.int32()), pa.array(ring, pa.int32()), pa.array(distance)],
            [*batch.schema.names, "pivot", "ring", "distance"],
        )


def _next_rings(
    batches: Iterator[pa.RecordBatch], length: float, pivots: np.ndarray, rings: pd.DataFrame, start: int, stop: int
):
    """For every query the rings ``start`` to ``stop``, best first, that may hold a score it would keep."""
    for batch in batches:
        x = matrix(batch.column("x"))
        own = _distances(np.column_stack([x, np.zeros(len(x))]), pivots)[:, rings["pivot"]]
        gap = np.maximum(np.maximum(own - rings["high"].to_numpy(), rings["low"].to_numpy() - own), 0)
        highest = ((x * x).sum(1)[:, None] + length**2 - gap**2) / 2
        # Distances are rounded, by far less than this.
        highest += 1e-6 * (length**2 + 1)
        order = np.argsort(-highest, axis=1, kind="stable")[:, start:stop]
        least = batch.column("least").to_numpy(zero_copy_only=False)[:, None]
        query, position = np.nonzero(np.take_along_axis(highest, order, 1) >= least)
        opened = order[query, position]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("query_id").take(pa.array(query)),
                batch.column("x").take(pa.array(query)),
                batch.column("least").take(pa.array(query)),
                pa.array(rings["pivot"].to_numpy()[opened], pa.int32()),
                pa.array(rings["ring"].to_numpy()[opened], pa.int32()),
            ],
            ["query_id", "x", "least", "pivot", "ring"],
        )


def _best(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """The ``k`` best scores of each query (``left``) in one block of vectors (``right``)."""
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(left) and len(right):
        ids = right["vec_id"].to_numpy()
        order = np.argsort(ids)
        scores = matrix(left["x"]) @ matrix(right["x"])[order].T
        queries, least = left["query_id"].to_numpy(), left["least"].to_numpy()
        scores[queries[:, None] == ids[order]] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        values = np.take_along_axis(scores, best, 1)
        query, position = np.nonzero((values >= least[:, None]) & np.isfinite(values))
        found = {
            "query_id": queries[query],
            "vec_id": ids[order][best[query, position]],
            "score": values[query, position].astype("i8"),
        }
    return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})


def greatest_products(points: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 4096) -> DataFrame:
    """The ``k`` points with the greatest inner product with each query, itself left out.

    ``points`` has ``vec_id`` and ``x``, whole numbers; ``queries`` holds those
    of them to search for.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores go by the smaller ``vec_id``.  A query has fewer rows
    if there are fewer other points.  Ids must be unique.  Shorter vectors count
    as ending in zeros; vectors of any length, zeros and equal ones are found
    alike.

    Vectors and queries meet in blocks of about ``block_rows`` of each, so equal
    vectors don't gather in one task.
    """
    spark = points.sparkSession
    points, n, squared = measured(points.select("vec_id", "x"))
    asked = points.join(queries.select("vec_id"), "vec_id", "left_semi").withColumnRenamed("vec_id", "query_id")
    columns = "query_id long, vec_id long, score long"
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    length = math.sqrt(squared)
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("x").toArrow()
    sample = _lengthened(matrix(sample["x"]), length)
    count = min(MOST_PIVOTS, math.ceil(math.sqrt(n / block_rows)))
    pivots = _spread_out(sample, count)
    ring_count = min(MOST_RINGS, math.ceil(n / (block_rows * len(pivots))))
    distances = _distances(sample, pivots)
    nearest = distances.argmin(1)
    cuts = np.arange(1, ring_count) / ring_count
    own = [distances[nearest == p, p] for p in range(len(pivots))]
    borders = np.array([np.quantile(near, cuts) if len(near) else cuts for near in own])

    schema = "vec_id long, x array<int>, pivot int, ring int, distance double"
    placed = points.mapInArrow(partial(_in_rings, length=length, pivots=pivots, borders=borders), schema)
    rings = placed.groupBy("pivot", "ring").agg(F.min("distance").alias("low"), F.max("distance").alias("high"), F.count("x").alias("rows"))
    rings = rings.orderBy("pivot", "ring").toPandas()
    # A ring of very many vectors, such as equal ones, is dealt over several blocks.
    parts = {(p, r): math.ceil(rows / block_rows) for p, r, rows in zip(rings["pivot"], rings["ring"], rings["rows"])}
    shares = spark.createDataFrame([(int(p), int(r), int(m)) for (p, r), m in parts.items()], "pivot int, ring int, parts int")
    group, groups = dealt("query_id", asked.count(), block_rows)
    block = ["pivot", "ring", "part", "group"]
    part = F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part")
    index = placed.join(F.broadcast(shares), ["pivot", "ring"]).select("pivot", "ring", part, to_all(groups).alias("group"), "vec_id", "x")
    # Dealt once, so that the rounds below move queries only.
    index = index.repartition(*block).transform(checkpointed)

    kept, start, stop = spark.createDataFrame([], columns), 0, 1
    while start < len(rings):
        last = kept.groupBy("query_id").agg(F.when(F.count("score") == k, F.min("score")).alias("least"))
        state = asked.join(last, "query_id", "left").select(
            "query_id", "x", F.coalesce(F.col("least").cast("double"), F.lit(-math.inf)).alias("least")
        )
        opened = state.mapInArrow(
            partial(_next_rings, length=length, pivots=pivots, rings=rings, start=start, stop=stop),
            "query_id long, x array<int>, least double, pivot int, ring int",
        )
        opened = opened.join(F.broadcast(shares), ["pivot", "ring"]).select(
            "query_id", "x", "least", "pivot", "ring", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), group.alias("group")
        )
        found = opened.groupBy(*block).cogroup(index.groupBy(*block)).applyInArrow(partial(_best, k=k), columns)
        best = top_k_per_group(kept.unionByName(found), ["query_id"], k, F.desc("score"), F.asc("vec_id"))
        kept = best.drop("rank").transform(checkpointed)
        start, stop = stop, stop * WIDENING
    return top_k_per_group(kept, ["query_id"], k, F.desc("score"), F.asc("vec_id")).select("query_id", "rank", "vec_id", "score")
