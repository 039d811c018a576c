"""Grouped statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Integer floor division of two integral columns, as bigint.

    ``numerator - pmod(numerator, denominator)`` is an exact multiple of the
    denominator, so the division is exact and the cast loses nothing.
    """
    return ((numerator - F.pmod(numerator, denominator)) / denominator).cast("bigint")


def late_stats(df: DataFrame, keys: list[str], value: str = "delay") -> DataFrame:
    """Per group: ``count``, ``average`` = floor(sum / count), ``min``, ``max`` of positive values.

    Conditional aggregates read the value once from the projection below,
    whereas a row filter on a computed value is pushed under that
    projection and recomputes it.  Groups with no positive value are
    dropped afterwards, as a row filter would have done.
    """
    v = F.col(value)
    late = F.when(v > 0, v)
    return (
        df.groupBy(*keys)
        .agg(
            F.count(late).alias("count"),
            F.sum(late).alias("_sum"),
            F.min(late).alias("min"),
            F.max(late).alias("max"),
        )
        .where(F.col("count") > 0)
        .select(*keys, "count", floor_div(F.col("_sum"), F.col("count")).alias("average"), "min", "max")
    )
