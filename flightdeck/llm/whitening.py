"""Whitening: turn vectors so that their components are uncorrelated and of equal variance.

The covariance is added up by Spark, one matrix per task.  Its eigenvectors
start in single precision; each step of Ogita and Aishima's refinement then
corrects them with a few matrix products in extended precision, doubling the
number of right digits.  A step divides by differences of eigenvalues, so
eigenvectors whose eigenvalues are too close are first turned among
themselves by a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.llm.vectors import matrix, measured

# Components whose share of the variance is below this are constant but for rounding.
NO_VARIANCE = 1e-13


def _subspaces(values: np.ndarray, near: float) -> list[np.ndarray]:
    """Positions of ascending ``values``, cut wherever neighbours differ by more than ``near``."""
    return np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > near) + 1)


def refined_eigenvectors(a: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the symmetric matrix ``a``, falling, and its eigenvectors as columns."""
    size = max(float(np.abs(a).max(initial=0.0)), np.finfo(float).tiny)
    a = np.asarray(a / size, np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    for _ in range(steps):
        r, s = one - x.T @ x, x.T @ a @ x
        # Rounding must not make them lopsided: it is divided by small differences below.
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(values, kind="stable")
        x, values, r, s = x[:, order], values[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        off = s - np.diag(values)
        near = float(2 * (np.linalg.norm(off.astype(float)) + np.linalg.norm(r.astype(float)) * abs(values).max()))
        groups = _subspaces(values, near)
        gap = values[None, :] - values[:, None]
        group = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
        together = group[:, None] == group[None, :]
        change = np.where(together, r / 2, (s + values[None, :] * r) / np.where(together, 1, gap))
        x = x + x @ change
        for g in groups:
            if len(g) > 1:
                # Without their common part, close eigenvalues differ by as much as they are large.
                inner = x[:, g].T @ (a @ x[:, g] - values[g].mean() * x[:, g])
                scale = max(float(np.abs(inner).max()), np.finfo(float).tiny)
                x[:, g] = x[:, g] @ np.linalg.eigh((inner / scale).astype(float))[1].astype(np.longdouble)
        if np.abs(change).max() < 1e-15:
            break
    values = np.diag(x.T @ a @ x) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt(np.diag(x.T @ x))[order]
    return (values[order] * size).astype(float), x.astype(float)


def _products(batches: Iterator[pa.RecordBatch], near: np.ndarray, rest: np.ndarray, turn: np.ndarray):
    """The sum of products of every two components over one task, after centring and ``turn``."""
    total = np.zeros((turn.shape[1],) * 2)
    for batch in batches:
        centred = (matrix(batch.column("x")) - near - rest) @ turn
        total += centred.T @ centred
    i, j = np.indices(total.shape)
    yield pa.RecordBatch.from_pydict({"i": i.ravel().astype("i4"), "j": j.ravel().astype("i4"), "value": total.ravel()})


def _covariance(points: DataFrame, n: int, near: np.ndarray, rest: np.ndarray, turn: np.ndarray) -> np.ndarray:
    sums = points.select("x").mapInArrow(
        partial(_products, near=near, rest=rest, turn=turn), "i int, j int, value double"
    )
    found = np.zeros((turn.shape[1],) * 2)
    for i, j, value in sums.groupBy("i", "j").agg(F.sum("value")).collect():
        found[i, j] = value / n
    return (found + found.T) / 2


def _whitened(batches: Iterator[pa.RecordBatch], near: np.ndarray, rest: np.ndarray, turn: np.ndarray):
    for batch in batches:
        rows = (matrix(batch.column("x")) - near - rest) @ turn
        lists = pa.ListArray.from_arrays(turn.shape[1] * np.arange(len(rows) + 1, dtype="i4"), rows.ravel())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*batch.schema.names[:-1], "whitened"])


def whitened_vectors(points: DataFrame, components: int = 32) -> DataFrame:
    """``points`` (``vec_id`` and ``x``, whole numbers) along their ``components`` directions of most variance.

    Returns ``vec_id`` and ``whitened``, one value a component;
    ``explained``, each component's share of the whole variance; ``n``, the
    number of points; ``deviation``, the exact sum over all dimensions of
    (n * x - their sum)^2; and ``identity_error``, the furthest that any entry
    of the covariance of ``whitened`` is from the identity matrix.

    Shorter vectors count as ending in zeros.  Directions without variance are
    left out, so equal points, or a single one, get empty lists.  Repeated rows
    count as often as they occur.
    """
    points, n, _ = measured(points.select("vec_id", "x"))
    found = points.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum("c")).collect()
    sums = [total for _, total in sorted(found)]
    # The mean as whole numbers and what is left of it, so that no digit of the sums is lost.
    near = [total // max(n, 1) for total in sums]
    left = [total - n * c for total, c in zip(sums, near)]
    centre = {"near": np.array(near, float), "rest": np.array(left, float) / max(n, 1)}
    spread = _covariance(points, max(n, 1), turn=np.eye(len(sums)), **centre)
    values, directions = refined_eigenvectors(spread) if sums else (np.zeros(0), np.zeros((0, 0)))
    whole = float(np.trace(spread))
    kept = [i for i in range(min(components, len(values))) if values[i] > NO_VARIANCE * whole]
    turn = directions[:, kept] / np.sqrt(values[kept])
    error = np.abs(_covariance(points, max(n, 1), turn=turn, **centre) - np.eye(len(kept))).max(initial=0.0)

    exact = lambda value: F.lit(str(value)).cast("decimal(38,0)")
    offset = F.transform("x", lambda c, i: c - F.get(F.lit(near).cast("array<bigint>"), i))
    summed = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda total, c: total + c)
    own = summed(F.transform("_offset", lambda c: c * c)).cast("decimal(20,0)")
    mixed = summed(F.transform("_offset", lambda c, i: c * F.get(F.lit(left).cast("array<bigint>"), i)))
    deviation = own * n * n - mixed.cast("decimal(20,0)") * 2 * n + exact(sum(c * c for c in left))
    rows = points.withColumn("_offset", offset).select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), "x")
    schema = rows.drop("x").schema.add("whitened", T.ArrayType(T.DoubleType()))
    return rows.mapInArrow(partial(_whitened, turn=turn, **centre), schema).select(
        "vec_id",
        "whitened",
        F.lit([float(values[i] / whole) for i in kept]).cast("array<double>").alias("explained"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        F.lit(float(error)).alias("identity_error"),
    )
