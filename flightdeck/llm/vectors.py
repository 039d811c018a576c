"""Vectors of whole numbers, and comparisons of many of them in blocks of bounded size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inner products of whole numbers are exact in double precision below this.
EXACT = 2.0**53


def whole_vectors(vectors: DataFrame, scale: int, *keep: str | Column) -> DataFrame:
    """``keep`` and ``x``, the components of ``embedding`` times ``scale``, rounded down.

    Rows whose vector is null, or holds null or non-finite components, are left out.
    """
    finite = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))
    # Spark may scale a row before it drops it, so what isn't finite is left alone.
    scaled = lambda c: F.when(finite(c), F.floor(c.cast("double") * scale))
    return vectors.where(F.forall("embedding", finite)).select(*keep, F.transform("embedding", scaled).alias("x"))


def measured(points: DataFrame) -> tuple[DataFrame, int, float]:
    """``points`` with ``x`` filled up to one length by zeros, their number, and the greatest squared length.

    Raises when inner products could be too large to be exact.
    """
    squared = F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c.cast("double"))
    n, size, longest = points.agg(F.count("x"), F.max(F.size("x")), F.max(squared)).first()
    if n and longest >= EXACT:
        raise ValueError("the vectors are too long for exact scores")
    missing = F.array_repeat(F.lit(0).cast("bigint"), F.lit(size or 0) - F.size("x"))
    return points.withColumn("x", F.concat("x", missing).cast("array<int>")), n, longest or 0.0


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    flat = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(flat), len(values) // max(len(flat), 1))


def dealt(id_column: str, rows: int, block_rows: int) -> tuple[Column, int]:
    """A block number for each of ``rows`` ids, so that a block holds about ``block_rows``; and how many there are."""
    blocks = max(1, math.ceil(rows / block_rows))
    return F.pmod(F.xxhash64(id_column), F.lit(blocks)).cast("int"), blocks


def to_all(blocks: int) -> Column:
    """Repeats a row for every one of ``blocks`` blocks."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
