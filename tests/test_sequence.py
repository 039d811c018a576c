"""The skew-safe previous-row operator equals a plain lag window, also for a hot group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from flightdeck.operators.sequence import previous_in_group


def test_previous_in_group_matches_lag_with_hot_group(spark):
    # Made-up legs: one group holds most rows, others are small, one has a single row.
    rows = [("HOT", 1, (i * 37) % 5000, i, i * 10) for i in range(5000)]
    rows += [(f"T{g}", 1, i, 100000 + g * 10 + i, i) for g in range(50) for i in range(3)]
    rows += [("LONE", 2, 5, 999999, 1)]
    df = spark.createDataFrame(rows, "tail string, day int, dep int, id long, arr long")

    got = previous_in_group(df, ["tail", "day"], ["dep", "id"], ["id", "arr"], partitions=8)
    w = Window.partitionBy("tail", "day").orderBy("dep", "id")
    expected = df.select(
        "*", F.lag("id").over(w).alias("previous_id"), F.lag("arr").over(w).alias("previous_arr")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))

    spread = (
        df.repartitionByRange(8, "tail", "day", "dep", "id")
        .where(F.col("tail") == "HOT")
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert spread > 1


def test_previous_in_group_with_columns_that_are_not_carried(spark):
    # Made-up legs: enough rows for the range bounds to be sampled, and a column that only one branch needs.
    df = spark.range(400_000, numPartitions=8).select(
        (F.col("id") % 3).alias("tail"), F.xxhash64("id").alias("dep"), "id", F.sha2(F.col("id").cast("string"), 256).alias("note")
    )
    got = previous_in_group(df, ["tail"], ["dep", "id"], ["id"], partitions=16)
    expected = df.withColumn("expected", F.lag("id").over(Window.partitionBy("tail").orderBy("dep", "id")))
    wrong = got.join(expected.select("id", "expected"), "id").where("not (previous_id <=> expected)")
    assert got.count() == 400_000 and wrong.count() == 0
