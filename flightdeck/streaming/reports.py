"""Live reports over a stream of flight records.

Every ``start_*`` function starts a streaming query writing to
``<state_dir>``: the checkpoint (offsets and aggregation state) under
``checkpoint`` and the published results under ``table``.  Restarting with
the same ``state_dir`` resumes where the last committed micro-batch ended,
so no record counts twice.  Every ``read_*`` function returns the current
published result as a batch DataFrame, and every ``compact_*`` function
snapshots it once enough batches have accumulated, so reading stays
proportional to the result rather than to the number of batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flightdeck.functions import delay_minutes
from flightdeck.operators.aggregates import floor_div
from flightdeck.operators.ranking import top_k
from flightdeck.operators.versions import latest_per_key, ranking_struct, unpack_ranking
from flightdeck.plans.delays import timed_pairs, with_delay
from flightdeck.plans.families import flights_with_family
from flightdeck.schemas import FLIGHTS
from flightdeck.streaming.sinks import CommittedBatchTable


def _start(df: DataFrame, state_dir: str, mode: str, sink, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if isinstance(sink, CommittedBatchTable):
        return writer.foreachBatch(sink.append).start()
    return writer.format("parquet").start(sink)


def _latest_by_batch(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the row published by the latest batch (update-mode results), ``_batch`` kept."""
    columns = [c for c in rows.columns if c != "_batch"]
    best = rows.groupBy(*key).agg(F.max(ranking_struct(["_batch"], columns)).alias("_best"))
    return best.select(*unpack_ranking(F.col("_best"), columns + ["_batch"]))


def _latest_batch_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the row published by the latest batch, without ``_batch``."""
    return _latest_by_batch(rows, key).drop("_batch")


def compact_if_due(
    spark: SparkSession, table: CommittedBatchTable, schema, reduce, min_batches: int = 10
) -> bool:
    """Snapshot ``table`` once ``min_batches`` batches have accumulated since the last snapshot."""
    if table.batches_since_snapshot(spark, schema) < min_batches:
        return False
    table.compact(spark, schema, reduce)
    return True


# US airline delay statistics -------------------------------------------------


def start_us_airline_delay_stats(
    flights: DataFrame, airlines: DataFrame, state_dir: str, country: str = "United States",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep count, sum, min and max of late departures per airline name in state.

    Runs in update mode: each micro-batch publishes the airlines it changed.
    Conditional aggregates over all timed departures read the delay once per
    record (a row filter on the computed delay would parse the times twice).
    """
    timed = timed_pairs(flights, airlines, country)
    late = F.when(F.col("delay") > 0, F.col("delay"))
    sums = timed.groupBy("name").agg(
        F.count(late).alias("count"),
        F.sum(late).alias("total"),
        F.min(late).alias("min"),
        F.max(late).alias("max"),
    )
    return _start(sums, state_dir, "update", CommittedBatchTable(f"{state_dir}/table"), trigger)


_DELAY_STATS = T.StructType(
    [T.StructField("name", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("count", "total", "min", "max")]
)


def compact_us_airline_delay_stats(spark: SparkSession, state_dir: str, min_batches: int = 10) -> bool:
    """Snapshot the published statistics: the latest row per airline name."""
    table = CommittedBatchTable(f"{state_dir}/table")
    return compact_if_due(spark, table, _DELAY_STATS, lambda rows: _latest_by_batch(rows, ["name"]), min_batches)


def read_us_airline_delay_stats(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest published statistics: name, count, average (floor), min, max."""
    rows = CommittedBatchTable(f"{state_dir}/table").read(spark, _DELAY_STATS)
    latest = _latest_batch_rows(rows, ["name"]).where(F.col("count") > 0)
    return latest.select(
        "name", "count", floor_div(F.col("total"), F.col("count")).alias("average"), "min", "max"
    )


# Flights per carrier and day with bounded lateness ---------------------------


def day_deadline(days_after: int = 3) -> "F.Column":
    """Midnight UTC ``days_after`` days after ``flight_date``, whatever the session time zone."""
    return F.timestamp_seconds((F.unix_date("flight_date") + days_after) * 86400)


def on_time_for_day() -> "F.Column":
    """True when a record reached the table before its day's end plus 48 hours."""
    return F.col("loaded_at") < day_deadline(3)


def start_daily_carrier_flights(
    flights: DataFrame, state_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Count on-time records per carrier and flight date; store late records apart.

    A record is on time when ``loaded_at`` is before the end of its flight
    date plus 48 hours (``flight_date + 3 days`` at midnight).  The rule is
    judged on each record's own timestamps, so the counts never depend on
    the order or batching in which records arrive; an event-time watermark
    would instead drop records that are on time but reach the engine after
    later days did.  Each micro-batch therefore publishes its partial counts
    per (carrier, day) and its late records, both exactly once, and keeps no
    aggregation state between batches; readers add the partial counts up.
    """
    rows = flights.where(F.col("carrier_code").isNotNull() & F.col("flight_date").isNotNull())
    counts_table = CommittedBatchTable(f"{state_dir}/table")
    late_table = CommittedBatchTable(f"{state_dir}/late")

    def publish(batch: DataFrame, batch_id: int) -> None:
        on_time = on_time_for_day()
        counts = batch.where(on_time).groupBy("carrier_code", "flight_date").agg(
            F.count(F.lit(1)).alias("flights")
        )
        counts_table.append(counts, batch_id)
        late_table.append(batch.where(~F.coalesce(on_time, F.lit(False))), batch_id)

    writer = rows.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(publish).start()


_DAILY_COUNTS = T.StructType(
    [
        T.StructField("carrier_code", T.StringType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("flights", T.LongType()),
    ]
)


def _sum_daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("carrier_code", "flight_date").agg(
        F.sum("flights").cast("bigint").alias("flights"), F.max("_batch").alias("_batch")
    )


def compact_daily_carrier_flights(spark: SparkSession, state_dir: str, min_batches: int = 10) -> bool:
    """Snapshot the partial counts: one summed row per (carrier, day)."""
    table = CommittedBatchTable(f"{state_dir}/table")
    return compact_if_due(spark, table, _DAILY_COUNTS, _sum_daily, min_batches)


def read_daily_carrier_flights(spark: SparkSession, state_dir: str) -> DataFrame:
    """On-time records per (carrier_code, flight_date): the sum of committed partial counts."""
    rows = CommittedBatchTable(f"{state_dir}/table").read(spark, _DAILY_COUNTS)
    return _sum_daily(rows).drop("_batch")


def read_late_flight_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """The records excluded as late, each once."""
    return CommittedBatchTable(f"{state_dir}/late").read(spark, FLIGHTS).drop("_batch")


# Current record of every flight ----------------------------------------------

_VERSION_ORDER = ["loaded_at", "actual_departure", "actual_arrival"]
_COLUMNS = [f.name for f in FLIGHTS.fields]


def start_current_flight_state(flights: DataFrame, state_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the newest record of every flight id in each micro-batch.

    Records compare by load time, then actual departure and arrival, then
    all columns.  Readers and snapshots keep the newest one published, so an
    older record arriving after a newer one cannot win, and the query itself
    keeps no state however many flights there are.
    """
    table = CommittedBatchTable(f"{state_dir}/table")

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.append(latest_per_key(batch, "flight_id", _VERSION_ORDER, _COLUMNS), batch_id)

    writer = flights.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).foreachBatch(publish).start()


def compact_current_flight_state(spark: SparkSession, state_dir: str, min_batches: int = 10) -> bool:
    """Snapshot the state table: the newest published record per flight id."""
    table = CommittedBatchTable(f"{state_dir}/table")

    def newest(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, "flight_id", _VERSION_ORDER, _COLUMNS + ["_batch"])

    return compact_if_due(spark, table, FLIGHTS, newest, min_batches)


def read_current_flight_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state table: one row per flight id, all 13 flight columns."""
    rows = CommittedBatchTable(f"{state_dir}/table").read(spark, FLIGHTS)
    return latest_per_key(rows.drop("_batch"), "flight_id", _VERSION_ORDER, _COLUMNS)


# Top Cessna families -----------------------------------------------------------


def start_top_cessna_families(
    flights: DataFrame, aircraft: DataFrame, state_dir: str, k: int = 3, trigger: dict | None = None
) -> StreamingQuery:
    """Keep flights per Cessna family in state and publish the top ``k`` each batch.

    The state holds one count per family (bounded by the aircraft
    registry); complete mode hands every batch the full counts, of which
    only the top ``k`` are published.
    """
    counts = (
        flights_with_family(flights, aircraft, "CESSNA", require_year=True)
        .groupBy(F.col("family").alias("model"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    table = CommittedBatchTable(f"{state_dir}/table")

    def publish(df: DataFrame, batch_id: int) -> None:
        table.append(top_k(df, k, F.col("flights").desc(), F.col("model").asc()), batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.foreachBatch(publish).start()


_TOP_FAMILIES = T.StructType([T.StructField("model", T.StringType()), T.StructField("flights", T.LongType())])


def _last_batch(rows: DataFrame) -> DataFrame:
    last = rows.agg(F.max("_batch").alias("_batch"))
    return rows.join(last, "_batch", "left_semi")


def compact_top_cessna_families(spark: SparkSession, state_dir: str, min_batches: int = 10) -> bool:
    """Snapshot the published top families: the rows of the latest batch."""
    table = CommittedBatchTable(f"{state_dir}/table")
    return compact_if_due(spark, table, _TOP_FAMILIES, _last_batch, min_batches)


def read_top_cessna_families(spark: SparkSession, state_dir: str) -> DataFrame:
    """The top families published by the latest committed batch."""
    rows = CommittedBatchTable(f"{state_dir}/table").read(spark, _TOP_FAMILIES)
    return _last_batch(rows).select("model", "flights")


# Long delay alerts ---------------------------------------------------------------


_ALERTS = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("carrier_code", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("delay", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def start_long_delay_alerts(
    flights: DataFrame, state_dir: str, min_delay: int = 60, trigger: dict | None = None
) -> StreamingQuery:
    """Append an alert for every record departing ``min_delay`` minutes late or more.

    Stateless; Spark's file sink records committed files in its own log, so
    each input record yields its alert exactly once across restarts.
    """
    alerts = with_delay(
        flights, ["flight_id", "carrier_code", "origin", "flight_date", "loaded_at"]
    ).where(F.col("delay") >= min_delay)
    alerts = alerts.select(*_ALERTS.names)
    return _start(alerts, state_dir, "append", f"{state_dir}/alerts", trigger)


def read_long_delay_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All alerts written so far (only files committed by the sink are read)."""
    return spark.read.schema(_ALERTS).parquet(f"{state_dir}/alerts")


# Daily carrier summary, refreshed by the days that loads touch --------------------

_SUMMARY = T.StructType(
    [T.StructField("flight_date", T.DateType()), T.StructField("carrier_code", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("flights", "cancelled", "late", "late_minutes")]
)


def _daily_contributions(records: DataFrame, sign: int) -> DataFrame:
    """What each record adds to its day, or takes from it with ``sign`` -1."""
    delay = delay_minutes("scheduled_departure", "actual_departure")
    late = F.when(delay > 0, delay)
    amounts = [F.lit(1), F.when(F.col("actual_departure") == "", 1), F.when(late.isNotNull(), 1), late]
    return records.where(F.col("flight_date").isNotNull() & F.col("carrier_code").isNotNull()).select(
        "flight_date",
        "carrier_code",
        *((F.coalesce(a, F.lit(0)) * sign).cast("bigint").alias(c) for a, c in zip(amounts, _SUMMARY.names[2:])),
    )


def _sum_summary(rows: DataFrame, *more: Column) -> DataFrame:
    sums = [F.sum(c).cast("bigint").alias(c) for c in _SUMMARY.names[2:]]
    return rows.groupBy("flight_date", "carrier_code").agg(*sums, *more)


def start_daily_summary(
    flights: DataFrame, state_dir: str, trigger: dict | None = None, compact_loads: int = 10
) -> StreamingQuery:
    """Keep flights, cancellations and late departures per day and carrier right as records load.

    Each load adds what its newest records count and takes away what the
    records they replace counted, possibly on another day, so days without a
    new record are never touched.  A load that runs again after a stop
    compares with the records of earlier loads only, and so repeats itself.
    Every ``compact_loads`` loads the earlier ones become one row per flight
    and one per day and carrier, so a load doesn't read the whole history.
    """
    records, summary = (CommittedBatchTable(f"{state_dir}/{name}") for name in ("records", "table"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_loads == 0:
            # This load itself may have been written before a stop, so it stays out.
            latest = lambda rows: latest_per_key(rows, "flight_id", _VERSION_ORDER, _COLUMNS + ["_batch"])
            records.compact(batch.sparkSession, FLIGHTS, latest, before=batch_id)
            summed = lambda rows: _sum_summary(rows, F.max("_batch").alias("_batch"))
            summary.compact(batch.sparkSession, _SUMMARY, summed, before=batch_id)
        newest = latest_per_key(batch, "flight_id", _VERSION_ORDER, _COLUMNS)
        earlier = records.read(batch.sparkSession, FLIGHTS).where(F.col("_batch") < batch_id).drop("_batch")
        earlier = latest_per_key(earlier.join(newest, "flight_id", "left_semi"), "flight_id", _VERSION_ORDER, _COLUMNS)
        both = newest.withColumn("_is_new", F.lit(1)).unionByName(earlier.withColumn("_is_new", F.lit(0)))
        winners = latest_per_key(both, "flight_id", _VERSION_ORDER, _COLUMNS + ["_is_new"])
        # A repeat of the current record wins over it by the last column and cancels it out.
        changed = winners.where("_is_new = 1").drop("_is_new")
        replaced = earlier.join(changed, "flight_id", "left_semi")
        records.append(changed, batch_id)
        change = _daily_contributions(changed, 1).unionByName(_daily_contributions(replaced, -1))
        summary.append(_sum_summary(change), batch_id)

    writer = flights.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).foreachBatch(refresh).start()


def read_daily_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The summary after the last load; a day and carrier without records has no row."""
    rows = CommittedBatchTable(f"{state_dir}/table").read(spark, _SUMMARY)
    return _sum_summary(rows).where(F.col("flights") > 0)


# Alerts for arrivals that are missing ---------------------------------------------

_WAITING = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("departure_loaded_at", T.TimestampType()),
        T.StructField("clock", T.TimestampType()),
    ]
)
_MISSING = T.StructType(_WAITING.fields[:2] + [T.StructField("raised", T.BooleanType())])


def start_missing_arrivals(flights: DataFrame, state_dir: str, hours: int = 6, trigger: dict | None = None) -> StreamingQuery:
    """Raise an alert once a flight has departed and no arrival has loaded within ``hours``.

    ``loaded_at`` is the clock.  The engine's state holds the first departure and
    the first arrival of every flight, whatever the order in which they come.
    Each micro-batch hands on the flights that still wait for an arrival, so
    that the clock can run out for them without a new record.  An alert is
    published once; if a record delivered late disproves it or moves the
    departure, a withdrawal or a new alert follows.  A batch that runs again
    after a stop compares with earlier batches only, and so repeats itself.
    """
    loaded = lambda time: F.min(F.when(F.col(time) != "", F.col("loaded_at")))
    seen = flights.groupBy("flight_id").agg(
        loaded("actual_departure").alias("departure_loaded_at"),
        loaded("actual_arrival").alias("arrived"),
        F.max("loaded_at").alias("clock"),
    )
    waiting, alerts = (CommittedBatchTable(f"{state_dir}/{name}") for name in ("waiting", "table"))
    deadline = F.col("departure_loaded_at") + F.make_interval(hours=F.lit(hours))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        before = _last_batch(waiting.read(spark, _WAITING).where(F.col("_batch") < batch_id)).drop("_batch")
        clock = F.lit(before.select("clock").unionByName(batch.select("clock")).agg(F.max("clock")).first()[0])
        missing = F.col("departure_loaded_at").isNotNull() & (F.col("arrived").isNull() | (F.col("arrived") > deadline))
        still = before.where(F.col("flight_id").isNotNull()).join(batch, "flight_id", "left_anti")
        still = still.unionByName(batch.where(missing).drop("arrived")).drop("clock")
        known = read_missing_arrivals(spark, state_dir, batch_id).withColumnRenamed("departure_loaded_at", "known")
        due = still.where(deadline < clock)
        known = known.join(due.select("flight_id").unionByName(batch.select("flight_id")), "flight_id", "left_semi")
        changed = due.join(known, "flight_id", "full_outer").where(~F.col("departure_loaded_at").eqNullSafe(F.col("known")))
        raised = F.col("departure_loaded_at").isNotNull()
        alerts.append(
            changed.select("flight_id", F.coalesce("departure_loaded_at", "known").alias("departure_loaded_at"), raised.alias("raised")),
            batch_id,
        )
        # A row without a flight keeps the clock when no flight waits.
        tick = spark.range(1).select(F.lit(None).cast("bigint").alias("flight_id"), F.lit(None).cast("timestamp").alias("departure_loaded_at"))
        waiting.append(still.where(deadline >= clock).unionByName(tick).withColumn("clock", clock), batch_id)
        batch.unpersist()

    writer = seen.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).foreachBatch(publish).start()


def compact_missing_arrivals(spark: SparkSession, state_dir: str, min_batches: int = 10) -> bool:
    """Snapshot the alerts, the latest row per flight, and the flights that wait."""
    table = CommittedBatchTable(f"{state_dir}/table")
    if not compact_if_due(spark, table, _MISSING, lambda rows: _latest_by_batch(rows, ["flight_id"]), min_batches):
        return False
    CommittedBatchTable(f"{state_dir}/waiting").compact(spark, _WAITING, _last_batch)
    return True


def read_missing_arrivals(spark: SparkSession, state_dir: str, before_batch: int | None = None) -> DataFrame:
    """The alerts that stand, optionally as they were before a batch: ``flight_id`` and ``departure_loaded_at``."""
    rows = CommittedBatchTable(f"{state_dir}/table").read(spark, _MISSING)
    if before_batch is not None:
        rows = rows.where(F.col("_batch") < before_batch)
    return _latest_batch_rows(rows, ["flight_id"]).where("raised").drop("raised")
