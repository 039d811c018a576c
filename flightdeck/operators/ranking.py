"""Sorting, global top-k and per-group top-k.

Global top-k compiles to ``TakeOrderedAndProject``: every task keeps its own
best k rows and only those reach the final merge.  Per-group top-k uses
``row_number`` over a window; Spark inserts a ``WindowGroupLimit`` before the
shuffle, so each task forwards at most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` (a true global order, ties broken by the caller)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: list[str], k: int, *order: Column, rank: str = "rank"
) -> DataFrame:
    """Rows numbered ``1..k`` within each group in ``order``; ties never extend the list."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def ranked_lists(
    df: DataFrame, group: list[str], label: str, k: int, *order: Column, out: str = "models"
) -> DataFrame:
    """One row per group holding its first ``k`` labels in ``order`` as an array.

    The list is built from (rank, label) pairs sorted by rank, so it never
    depends on the order in which ``collect_list`` sees rows, and each list
    holds at most ``k`` entries whatever the size of the group.
    """
    ranked = top_k_per_group(df, group, k, *order, rank="_rank")
    return ranked.groupBy(*group).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("_rank"), F.col(label)))),
            lambda x: x[label],
        ).alias(out)
    )


def attach_group_lists(
    rows: DataFrame, lists: DataFrame, group: list[str]
) -> DataFrame:
    """Give every row its group's list (the lists table has one row per group)."""
    return rows.join(lists, on=group, how="inner")


def sort_within_partitions(df: DataFrame, *order: Column) -> DataFrame:
    """Sort each partition on its own; the order is global only with one partition."""
    return df.sortWithinPartitions(*order)
