"""Stopping and restarting the incremental loader and the streaming reports loses and doubles nothing."""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flightdeck.jobs.streaming import (
    DAILY_SUMMARY_REFRESH_SQL,
    daily_summary_refresh,
    streaming_current_flight_state,
    streaming_daily_carrier_flights,
    streaming_long_delay_alerts,
    streaming_top_cessna_families,
    streaming_us_airline_delay_stats,
)
from flightdeck.plans import delays, families
from flightdeck.schemas import FLIGHTS
from flightdeck.sources.flight_files import load_flight_files
from flightdeck.sources.incremental import IncrementalFlightLoader
from flightdeck.sources.tables import FlightTables
from flightdeck.streaming.sinks import CommittedBatchTable
from tests.conftest import assert_same_rows, duck_rows, spark_rows


def _fresh(scratch, name):
    path = os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def _made_up_feed(spark, data_root):
    """A feed of several deliveries built from the odd lines (made up for the test).

    File a.csv arrives twice; its later, shorter delivery replaces the first,
    so lines only in the first delivery must vanish.  b.csv and c.csv arrive
    once, and every delivery keeps the odd table's repeated rows.
    """
    odd = FlightTables(spark, os.path.join(data_root, "odd")).flight_lines
    start = F.col("received_at")
    return (
        odd.where(F.col("line_no") <= 400).select(F.lit("a.csv").alias("file_name"), "line_no", "line", start.alias("received_at"))
        .unionByName(odd.where(F.col("line_no") > 400).select(
            F.lit("b.csv").alias("file_name"), "line_no", "line", (start + F.expr("INTERVAL 1 HOUR")).alias("received_at")))
        .unionByName(odd.where(F.col("line_no") <= 300).select(
            F.lit("a.csv").alias("file_name"), "line_no", "line", (start + F.expr("INTERVAL 2 HOURS")).alias("received_at")))
        .unionByName(odd.select(
            F.lit("c.csv").alias("file_name"), "line_no", "line", (start + F.expr("INTERVAL 3 HOURS")).alias("received_at")))
    )


def test_incremental_load_survives_stops(spark, data_root, scratch):
    lines = _made_up_feed(spark, data_root)
    expected = spark_rows(load_flight_files(lines))
    assert {r[0] for r in expected} == {"a.csv", "b.csv", "c.csv"}
    assert max(r[1] for r in expected if r[0] == "a.csv") <= 300
    state = _fresh(scratch, "incremental")

    # A run that stops after writing its rows but before committing them.
    stopped = IncrementalFlightLoader(spark, state, deliveries_per_run=1)
    planned = stopped.plan_batch(lines)
    stopped.write_batch(lines, planned)

    # A run that stops half way through writing its commit record.
    partial = IncrementalFlightLoader(spark, state, deliveries_per_run=3)
    planned = partial.plan_batch(lines)
    assert planned.count() == 3
    partial.write_batch(lines, planned)
    first = planned.orderBy("received_at", "file_name").limit(1)
    first.write.parquet(f"{state}/done/partial-commit")

    # A run that loads only the first pending delivery, then a restart finishes.
    one = IncrementalFlightLoader(spark, state, deliveries_per_run=1)
    assert one.run_once(lines) is True
    resumed = IncrementalFlightLoader(spark, state, deliveries_per_run=2)
    resumed.run_until_done(lines)
    assert_same_rows(spark_rows(resumed.loaded_table()), expected)
    # Running again after everything is loaded changes nothing.
    assert resumed.run_once(lines) is False
    assert_same_rows(spark_rows(resumed.loaded_table()), expected)


def test_incremental_load_matches_one_shot_on_redelivered_feed(spark, data_root, scratch):
    lines = FlightTables(spark, os.path.join(data_root, "sf0.001")).flight_lines
    loader = IncrementalFlightLoader(spark, _fresh(scratch, "incremental"), deliveries_per_run=1)
    assert loader.run_until_done(lines) == 2
    assert_same_rows(spark_rows(loader.loaded_table()), spark_rows(load_flight_files(lines)))


@pytest.fixture(scope="module")
def landing(data_root, scratch):
    """The odd flights split into four files, shuffled so arrival order is arbitrary."""
    table = pq.read_table(os.path.join(data_root, "odd", "flights.parquet"))
    shuffled = table.take(
        __import__("numpy").random.default_rng(3).permutation(table.num_rows)
    )
    parts = []
    step = (table.num_rows + 3) // 4
    for i in range(4):
        folder = _fresh(scratch, f"landing{i}")
        pq.write_table(shuffled.slice(i * step, step), os.path.join(folder, f"part{i}.parquet"))
        parts.append(folder)
    return parts


def _deliver(parts, upto, target):
    for i in range(upto):
        name = f"part{i}.parquet"
        src = os.path.join(parts[i], name)
        dst = os.path.join(target, name)
        if not os.path.exists(dst):
            with open(src, "rb") as a, open(dst, "wb") as b:
                b.write(a.read())


@pytest.mark.parametrize(
    "job,batch",
    [
        (streaming_us_airline_delay_stats, lambda t: delays.airline_delay_stats(t.flights, t.airlines)),
        (streaming_current_flight_state, lambda t: delays.current_flights(t.flights)),
        (streaming_top_cessna_families, lambda t: families.top_families(t.flights, t.aircraft)),
        (
            streaming_long_delay_alerts,
            lambda t: delays.with_delay(
                t.flights, ["flight_id", "carrier_code", "origin", "flight_date", "loaded_at"]
            )
            .where(F.col("delay") >= 60)
            .select("flight_id", "carrier_code", "origin", "flight_date", "delay", "loaded_at"),
        ),
        (
            streaming_daily_carrier_flights,
            lambda t: t.flights.where(
                F.col("carrier_code").isNotNull()
                & F.col("flight_date").isNotNull()
                & (F.col("loaded_at") < F.timestamp_seconds((F.unix_date("flight_date") + 3) * 86400))
            )
            .groupBy("carrier_code", "flight_date")
            .agg(F.count(F.lit(1)).alias("flights")),
        ),
    ],
    ids=["delay_stats", "current_state", "top_families", "alerts", "daily_counts"],
)
def test_stream_restart_matches_batch(spark, data_root, scratch, landing, job, batch):
    tables_dir = os.path.join(data_root, "odd")
    source = _fresh(scratch, "source")
    state = _fresh(scratch, "state")
    _deliver(landing, 2, source)
    job(spark, tables_dir, state_dir=state, source=source, max_files_per_trigger=1)
    _deliver(landing, 4, source)
    final = job(spark, tables_dir, state_dir=state, source=source, max_files_per_trigger=1)
    expected = batch(FlightTables(spark, tables_dir))
    assert_same_rows(spark_rows(final), spark_rows(expected))


def test_late_records_are_kept_apart(spark, data_root, scratch):
    from flightdeck.streaming.reports import read_late_flight_records

    tables_dir = os.path.join(data_root, "odd")
    state = _fresh(scratch, "state")
    counts = streaming_daily_carrier_flights(spark, tables_dir, state_dir=state)
    flights = FlightTables(spark, tables_dir).flights.where(
        F.col("carrier_code").isNotNull() & F.col("flight_date").isNotNull()
    )
    deadline = F.timestamp_seconds((F.unix_date("flight_date") + 3) * 86400)
    late = read_late_flight_records(spark, state)
    assert_same_rows(spark_rows(late), spark_rows(flights.where(F.col("loaded_at") >= deadline)))
    total = counts.agg(F.sum("flights")).first()[0] + late.count()
    assert total == flights.count()


@pytest.mark.parametrize(
    "job,batch",
    [
        (streaming_us_airline_delay_stats, lambda t: delays.airline_delay_stats(t.flights, t.airlines)),
        (streaming_current_flight_state, lambda t: delays.current_flights(t.flights)),
        (streaming_top_cessna_families, lambda t: families.top_families(t.flights, t.aircraft)),
        (
            streaming_daily_carrier_flights,
            lambda t: t.flights.where(
                F.col("carrier_code").isNotNull()
                & F.col("flight_date").isNotNull()
                & (F.col("loaded_at") < F.timestamp_seconds((F.unix_date("flight_date") + 3) * 86400))
            )
            .groupBy("carrier_code", "flight_date")
            .agg(F.count(F.lit(1)).alias("flights")),
        ),
    ],
    ids=["delay_stats", "current_state", "top_families", "daily_counts"],
)
def test_compacted_tables_read_the_same(spark, data_root, scratch, landing, job, batch):
    tables_dir = os.path.join(data_root, "odd")
    source = _fresh(scratch, "source")
    state = _fresh(scratch, "state")
    _deliver(landing, 2, source)
    # Compact after every run, so the second run reads a snapshot plus newer batches.
    job(spark, tables_dir, state_dir=state, source=source, max_files_per_trigger=1, compact_after=1)
    assert os.path.isdir(os.path.join(state, "table", "snapshots"))
    _deliver(landing, 4, source)
    final = job(spark, tables_dir, state_dir=state, source=source, max_files_per_trigger=1, compact_after=100)
    expected = batch(FlightTables(spark, tables_dir))
    assert_same_rows(spark_rows(final), spark_rows(expected))


def test_daily_summary_survives_loads_in_any_order(spark, data_root, scratch, landing):
    tables_dir, source, state = os.path.join(data_root, "odd"), _fresh(scratch, "source"), _fresh(scratch, "state")
    for upto in (1, 3, 4):
        _deliver(landing, upto, source)
        final = daily_summary_refresh(spark, tables_dir, state, source, max_files_per_trigger=1, compact_loads=2)
    assert_same_rows(spark_rows(final), duck_rows(tables_dir, DAILY_SUMMARY_REFRESH_SQL))


def test_daily_summary_reads_level_history(spark, data_root, scratch):
    tables_dir, source, state = os.path.join(data_root, "odd"), _fresh(scratch, "source"), _fresh(scratch, "state")
    flights = FlightTables(spark, tables_dir).flights.where("flight_id is not null").dropDuplicates(["flight_id"]).limit(300)
    flights = flights.withColumn("loaded_at", F.make_timestamp(*map(F.lit, (2024, 1, 1, 0, 0, 0))))
    flights = spark.createDataFrame(flights.toArrow())
    # Made up for the test: the same flights load again and again, an hour apart.
    for load in range(7):
        later = flights.withColumn("loaded_at", F.col("loaded_at") + F.make_interval(hours=F.lit(load)))
        pq.write_table(later.toArrow(), os.path.join(source, f"load{load}.parquet"))
    final = daily_summary_refresh(spark, tables_dir, state, source, max_files_per_trigger=1, compact_loads=2)
    dated = flights.where("flight_date is not null and carrier_code is not null")
    expected = dated.groupBy("flight_date", "carrier_code").count()
    assert_same_rows(spark_rows(final.select("flight_date", "carrier_code", "flights")), spark_rows(expected))
    # One row for each flight from the first six loads, and the seventh load; not all 2,100 rows.
    assert CommittedBatchTable(f"{state}/records").read(spark, FLIGHTS).count() == 600


def test_overlapping_loaders_double_nothing(spark, data_root, scratch):
    lines = _made_up_feed(spark, data_root)
    state = _fresh(scratch, "incremental")
    # Both pick the same deliveries before either commits.
    one, other = (IncrementalFlightLoader(spark, state) for _ in range(2))
    plans = one.plan_batch(lines), other.plan_batch(lines)
    for loader, planned in zip((one, other), plans):
        loader.write_batch(lines, planned)
    for loader, planned in zip((one, other), plans):
        loader.commit_batch(planned)
    assert_same_rows(spark_rows(one.loaded_table()), spark_rows(load_flight_files(lines)))


@pytest.mark.parametrize(
    "job",
    [
        streaming_us_airline_delay_stats,
        streaming_current_flight_state,
        streaming_top_cessna_families,
        streaming_long_delay_alerts,
        streaming_daily_carrier_flights,
    ],
)
def test_streams_read_a_table_in_part_files(spark, data_root, scratch, job):
    tables_dir = os.path.join(data_root, "sf0.001")
    folder = _fresh(scratch, "tables")
    for name in ("aircraft", "airlines", "airports", "flight_lines"):
        os.symlink(os.path.join(tables_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    FlightTables(spark, tables_dir).flights.repartition(4).write.parquet(os.path.join(folder, "flights.parquet"))
    expected = spark_rows(job(spark, tables_dir))
    assert expected
    assert_same_rows(spark_rows(job(spark, folder)), expected)


def test_no_alerts_is_an_empty_table(spark, data_root, scratch):
    tables_dir, source = os.path.join(data_root, "sf0.001"), _fresh(scratch, "source")
    flights = FlightTables(spark, tables_dir).flights
    flights.where("actual_departure = scheduled_departure").write.parquet(os.path.join(source, "part"))
    assert streaming_long_delay_alerts(spark, tables_dir, source=os.path.join(source, "part")).count() == 0
