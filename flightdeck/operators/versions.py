"""Pick the current version of each record.

Selecting "the row with the greatest stamp per key" is written as a ``max``
over a struct whose leading fields are the ordering keys.  Unlike a
``row_number`` window this is an ordinary aggregate: each task reduces its
copies of a key to one candidate before the shuffle, so a key with millions
of versions never lands in one task as millions of rows.  Struct comparison
is field by field with null lowest, which is the tie-break the flight
tables use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ranking_struct(order: list[str], columns: list[str]) -> Column:
    """A struct comparing rows by ``order`` first, then by the other ``columns`` in order.

    Columns already in ``order`` are not repeated: once they compare equal
    a second comparison cannot change the result.
    """
    rest = [c for c in columns if c not in order]
    return F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])


def unpack_ranking(ranked: Column, columns: list[str]) -> list[Column]:
    """The named columns back out of a ``ranking_struct``."""
    return [ranked.getField(c).alias(c) for c in columns]


def latest_per_key(
    df: DataFrame, key: str, order: list[str], columns: list[str] | None = None
) -> DataFrame:
    """One row per ``key``: the row greatest by ``order``, then by ``columns`` in order.

    ``columns`` (default: all columns of ``df``) are returned unchanged and
    also serve as the final tie-break, so the result is deterministic.
    """
    columns = columns or df.columns
    best = df.groupBy(key).agg(F.max(ranking_struct(order, columns)).alias("_best"))
    return best.select(*unpack_ranking(F.col("_best"), columns))
