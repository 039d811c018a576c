"""Restartable, exactly-once loading of the flight-file feed.

The loader keeps two tables in its state folder:

* ``batches``: the typed rows of each batch attempt, tagged with the batch
  number and a random attempt id;
* ``done``: the commit log, one row per delivery (file_name, received_at)
  whose rows are loaded, tagged with the batch and attempt that loaded it.

A run picks pending deliveries (in the feed but not in ``done``), writes
their rows as a new attempt and then appends the deliveries to ``done``.
Nothing is ever overwritten or deleted.  The loaded table only reads rows
whose (delivery, batch, attempt) is in ``done``, so:

* a run stopped before or while writing rows leaves an attempt nobody
  reads, and its deliveries stay pending for the next run;
* a run stopped while writing the commit leaves some deliveries committed
  (their rows are read) and the rest pending (loaded again later, under a
  new batch), so no line is lost or doubled.

Two loaders that run against one state folder at a time, as when a driver is
restarted while the old one still lives, may load a delivery twice; the table
reads one committed attempt of each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.sources.flight_files import LOADED_COLUMNS, delivered_once, typed_fields, with_reason
from flightdeck.sources.storage import exists

DONE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
    ]
)


class IncrementalFlightLoader:
    """Loads delivered flight files into a flight table.

    A run takes all pending deliveries, or the first ``deliveries_per_run``
    of them; each run scans the whole feed.
    """

    def __init__(self, spark: SparkSession, state_dir: str, deliveries_per_run: int | None = None):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.deliveries_per_run = deliveries_per_run
        self.done_path = f"{self.state_dir}/done"
        self.batches_path = f"{self.state_dir}/batches"
        self.plans_path = f"{self.state_dir}/plans"

    def _read(self, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        if not exists(self.spark, path):
            return None
        reader = self.spark.read.option("recursiveFileLookup", "true")
        return (reader.schema(schema) if schema is not None else reader).parquet(path)

    def done(self) -> DataFrame | None:
        """The commit log, or None before the first commit."""
        return self._read(self.done_path, DONE_SCHEMA)

    def next_batch_id(self) -> int:
        done = self.done()
        last = None if done is None else done.agg(F.max("batch_id")).first()[0]
        return 0 if last is None else int(last) + 1

    def plan_batch(self, lines: DataFrame) -> DataFrame | None:
        """Choose and record the deliveries of the next batch; None when nothing is pending."""
        deliveries = lines.select("file_name", "received_at").distinct()
        done = self.done()
        if done is not None:
            deliveries = deliveries.join(done.select("file_name", "received_at"), ["file_name", "received_at"], "left_anti")
        if deliveries.isEmpty():
            return None
        if self.deliveries_per_run:
            deliveries = deliveries.orderBy("received_at", "file_name").limit(self.deliveries_per_run)
        batch_id, attempt = self.next_batch_id(), uuid.uuid4().hex
        chosen = deliveries.select(
            "file_name", "received_at", F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt")
        )
        path = f"{self.plans_path}/batch-{batch_id}-{attempt}"
        chosen.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(DONE_SCHEMA).parquet(path)

    def write_batch(self, lines: DataFrame, planned: DataFrame) -> None:
        """Write the typed rows of the planned deliveries as a new attempt."""
        batch_id, attempt = planned.select("batch_id", "attempt").first()
        keys = planned.select("file_name", "received_at")
        rows = with_reason(delivered_once(lines.join(keys, ["file_name", "received_at"], "left_semi")))
        out = rows.where((F.col("line_no") != 1) & F.col("reason").isNull()).select(
            "file_name",
            "received_at",
            "line_no",
            *typed_fields(),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.lit(attempt).alias("attempt"),
        )
        out.write.mode("errorifexists").parquet(f"{self.batches_path}/batch-{batch_id}-{attempt}")

    def commit_batch(self, planned: DataFrame) -> None:
        """Record the planned deliveries as loaded."""
        batch_id, attempt = planned.select("batch_id", "attempt").first()
        planned.write.mode("errorifexists").parquet(f"{self.done_path}/batch-{batch_id}-{attempt}")

    def run_once(self, lines: DataFrame) -> bool:
        """Load one batch of pending deliveries; False when none was pending."""
        planned = self.plan_batch(lines)
        if planned is None:
            return False
        self.write_batch(lines, planned)
        self.commit_batch(planned)
        return True

    def run_until_done(self, lines: DataFrame) -> int:
        """Run batches until nothing is pending; returns the number of batches loaded."""
        runs = 0
        while self.run_once(lines):
            runs += 1
        return runs

    def loaded_table(self) -> DataFrame:
        """The flight table: committed rows of the latest committed delivery of each file."""
        done = self.done()
        data = self._read(self.batches_path)
        if done is None or data is None:
            return self.spark.createDataFrame([], _loaded_schema(self.spark))
        newest = done.groupBy("file_name").agg(
            F.max(F.struct("received_at", "batch_id", "attempt")).alias("newest")
        )
        keys = ["file_name", "received_at", "batch_id", "attempt"]
        return data.join(newest.select("file_name", "newest.*"), keys, "left_semi").select(*LOADED_COLUMNS)


def _loaded_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], "file_name string, line_no int, line string")
    return with_reason(empty).select("file_name", "line_no", *typed_fields()).schema
