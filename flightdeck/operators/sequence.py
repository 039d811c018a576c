"""Earlier rows of a group in a given order, without gathering a group in one task.

A ``lag`` window partitioned by the group sends every row of a group to one
task, so a single hot key (a placeholder tail number, say) would serialise
the job.  Here the rows are range-partitioned on the group *and* order
keys, so a hot group spans many partitions.  Each (partition, group)
segment is short enough for a window; only a segment's first row needs
its predecessor from elsewhere, which is the last row of the preceding
segment of the same group.  That fix-up runs over one row per segment,
and a group has at most one segment per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.session import checkpointed


def previous_in_group(
    df: DataFrame, group: list[str], order: list[str], carry: list[str], partitions: int | None = None
) -> DataFrame:
    """``df`` plus ``previous_<c>`` for each ``c`` in ``carry``: its value on the previous row.

    The previous row is the one just before in ``order`` within the same
    ``group``; the columns are null on a group's first row.  ``order`` must
    be a total order within a group (add a unique column to break ties).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = group + order
    # Both branches below must see the same ranges, which are sampled anew each time they are computed.
    parts = df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()).transform(checkpointed)
    segment = group + ["_part"]
    in_segment = Window.partitionBy(*segment).orderBy(*order)
    rows = parts.select(
        "*",
        F.row_number().over(in_segment).alias("_pos"),
        *[F.lag(c).over(in_segment).alias(f"_lag_{c}") for c in carry],
    )
    last = rows.groupBy(*segment).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")
    )
    before = last.select(
        *segment, F.lag("_last").over(Window.partitionBy(*group).orderBy("_part")).alias("_before")
    )
    # Every row meets its segment's predecessor in one join (the window is
    # computed once); only a segment's first row uses it.
    joined = rows.join(before, segment, "left")
    previous = [
        F.when(F.col("_pos") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"previous_{c}")
        for c in carry
    ]
    return joined.select(*df.columns, *previous)


def running(
    df: DataFrame,
    group: list[str],
    order: list[str],
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
    own_row: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus running ``sums`` and ``maxima`` of expressions over all rows of a group so far.

    "So far" means up to a row in ``order``, a total order within a group, with
    that row or (``own_row=False``) without it.  Nulls are skipped; a sum over
    nothing is 0, a maximum null.  The maximum of a struct that begins with the
    ``order`` columns carries the last value forward, as an as-of join does.

    A group may hold any share of the rows: each range of rows is summed up
    on its own, and only one row per range and group is gathered to add what
    came before it.
    """
    sums, maxima = sums or {}, maxima or {}
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    inputs = {f"_in_{name}": value for name, value in {**sums, **maxima}.items()}
    parts = df.select("*", *(value.alias(name) for name, value in inputs.items()))
    # Both branches below must see the same ranges, which are sampled anew each time they are computed.
    parts = parts.repartitionByRange(n, *group, *order).withColumn("_part", F.spark_partition_id()).transform(checkpointed)
    segment = [*group, "_part"]
    so_far = Window.partitionBy(*segment).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    apply = {**{name: F.sum for name in sums}, **{name: F.max for name in maxima}}
    totals = parts.groupBy(*segment).agg(*(f(f"_in_{name}").alias(f"_all_{name}") for name, f in apply.items()))
    before = totals.select(*segment, *(f(f"_all_{name}").over(earlier).alias(f"_before_{name}") for name, f in apply.items()))
    rows = parts.select(*df.columns, "_part", *(f(f"_in_{name}").over(so_far).alias(f"_here_{name}") for name, f in apply.items()))
    return rows.join(before, segment).select(
        *df.columns,
        *(
            (F.coalesce(f"_before_{name}", F.lit(0)) + F.coalesce(f"_here_{name}", F.lit(0))).alias(name)
            for name in sums
        ),
        *(F.greatest(f"_before_{name}", f"_here_{name}").alias(name) for name in maxima),
    )
