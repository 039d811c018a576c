"""An exactly-once table fed by ``foreachBatch``.

Spark re-runs a micro-batch with the same batch id after a failure, so a
sink must make the second attempt harmless.  Each attempt writes its rows
to a new folder tagged with (batch id, random attempt id) and then writes
a one-row commit record.  Readers keep, per batch id, only the
smallest committed attempt, so a batch is read exactly once however often
it ran, and an attempt that stopped before its commit record is never
read.  Nothing is overwritten or deleted.

The table is a log of batch outputs, so reading it costs more as batches
accumulate.  ``compact`` bounds that: it reduces everything up to the
latest batch with a report-specific reducer and writes the result as a
snapshot with its own commit record.  Readers then combine the newest
committed snapshot with the batches after it.  The reducer must give the
same answer when applied again to its own output plus later batches
(latest row per key, sums, maxima all do).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.sources.storage import exists

COMMIT_SCHEMA = T.StructType(
    [T.StructField("_batch", T.LongType()), T.StructField("_attempt", T.StringType())]
)
SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("_upto", T.LongType()), T.StructField("_attempt", T.StringType())]
)


class CommittedBatchTable:
    """Append-only table of micro-batch outputs with exactly-once reads."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; use as ``foreachBatch(table.append)``."""
        attempt = uuid.uuid4().hex
        name = f"{batch_id}-{attempt}"
        df.select("*", F.lit(batch_id).cast("bigint").alias("_batch"), F.lit(attempt).alias("_attempt")).write.mode(
            "errorifexists"
        ).parquet(f"{self.path}/data/{name}")
        df.sparkSession.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA).coalesce(1).write.mode(
            "errorifexists"
        ).parquet(f"{self.path}/commits/{name}")

    def _batches(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        full = T.StructType(list(schema.fields) + [COMMIT_SCHEMA.fields[0], COMMIT_SCHEMA.fields[1]])
        if not exists(spark, f"{self.path}/commits"):
            return spark.createDataFrame([], full).drop("_attempt")
        reader = spark.read.option("recursiveFileLookup", "true")
        commits = reader.schema(COMMIT_SCHEMA).parquet(f"{self.path}/commits")
        data = reader.schema(full).parquet(f"{self.path}/data")
        chosen = commits.groupBy("_batch").agg(F.min("_attempt").alias("_attempt"))
        return data.join(chosen, ["_batch", "_attempt"], "left_semi").drop("_attempt")

    def latest_snapshot(self, spark: SparkSession) -> tuple[int, str] | None:
        """(last batch covered, attempt) of the newest committed snapshot, if any."""
        path = f"{self.path}/snapshot_commits"
        if not exists(spark, path):
            return None
        commits = spark.read.option("recursiveFileLookup", "true").schema(SNAPSHOT_SCHEMA).parquet(path)
        row = commits.orderBy(F.col("_upto").desc(), F.col("_attempt")).first()
        return None if row is None else (int(row["_upto"]), row["_attempt"])

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Committed rows (with ``_batch``): the newest snapshot, then each later batch once."""
        batches = self._batches(spark, schema)
        snapshot = self.latest_snapshot(spark)
        if snapshot is None:
            return batches
        upto, attempt = snapshot
        full = T.StructType(list(schema.fields) + [COMMIT_SCHEMA.fields[0]])
        rows = spark.read.schema(full).parquet(f"{self.path}/snapshots/{upto}-{attempt}")
        return rows.unionByName(batches.where(F.col("_batch") > upto))

    def batches_since_snapshot(self, spark: SparkSession, schema: T.StructType) -> int:
        """How many committed batches a reader combines beyond the newest snapshot."""
        snapshot = self.latest_snapshot(spark)
        batches = self._batches(spark, schema)
        if snapshot is not None:
            batches = batches.where(F.col("_batch") > snapshot[0])
        return batches.select("_batch").distinct().count()

    def compact(
        self,
        spark: SparkSession,
        schema: T.StructType,
        reduce: Callable[[DataFrame], DataFrame],
        before: int | None = None,
    ) -> None:
        """Write a snapshot of ``reduce`` over everything committed so far, or only ``before`` a batch.

        ``reduce`` takes and returns rows with the table's columns and
        ``_batch``.  Batches committed while the snapshot is written are
        simply read after it.
        """
        current = self.read(spark, schema)
        if before is not None:
            current = current.where(F.col("_batch") < before)
        upto = current.agg(F.max("_batch")).first()[0]
        if upto is None:
            return
        attempt = uuid.uuid4().hex
        reduced = reduce(current.where(F.col("_batch") <= upto))
        reduced.select(*schema.names, "_batch").write.mode("errorifexists").parquet(
            f"{self.path}/snapshots/{upto}-{attempt}"
        )
        spark.createDataFrame([(int(upto), attempt)], SNAPSHOT_SCHEMA).coalesce(1).write.mode(
            "errorifexists"
        ).parquet(f"{self.path}/snapshot_commits/{upto}-{attempt}")
