"""Alerts for missing arrivals over a feed made up for the test, a delivery at a time."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from flightdeck.jobs.streaming import STREAMING_MISSING_ARRIVALS_SQL, streaming_missing_arrivals
from flightdeck.schemas import FLIGHTS
from flightdeck.streaming.reports import _MISSING
from flightdeck.streaming.sinks import CommittedBatchTable
from tests.conftest import assert_same_rows, duck_rows, spark_rows


def at(hour: float) -> dt.datetime:
    return dt.datetime(2024, 5, 1) + dt.timedelta(hours=hour)


def record(number: int, loaded: float, departed: str | None, arrived: str | None) -> tuple:
    return (number, "AA", 1, dt.date(2024, 5, 1), "A", "B", "N1", "1:00:00", "2:00:00", departed, arrived, 9, at(loaded))


# Per delivery: its records, and the alerts that stand after it.
DELIVERIES = [
    ([record(1, 1, "1:00:00", ""), record(2, 2, "1:00:00", None), record(3, 3, "", "")], {}),
    ([record(3, 7.6, None, "2:00:00"), record(2, 7.5, "1:00:00", "2:00:00"), record(4, 7, "NA", "2:00:00")], {1: 1}),
    ([record(1, 1, "1:00:00", ""), record(1, 8, "1:00:00", "2:00:00"), record(5, 30, "1:00:00", "")], {1: 1}),
    # Delivered late: an arrival in time for flight 1, and an earlier departure of flight 2.
    ([record(1, 6.9, "", "2:00:00"), record(2, 1, "1:00:00", ""), record(6, 36, None, None)], {2: 1}),
    ([record(6, 36.1, None, None)], {2: 1, 5: 30}),
]


def test_alerts_are_raised_once_and_withdrawn(spark, scratch):
    source, state = (os.path.join(scratch, f"{name}-{uuid.uuid4().hex}") for name in ("feed", "state"))
    for number, (records, standing) in enumerate(DELIVERIES, 1):
        spark.createDataFrame(records, FLIGHTS).coalesce(1).write.mode("append").parquet(source)
        if number != 1 and number != 3:
            # One or two deliveries, one after the other, then a restart.
            found = streaming_missing_arrivals(spark, "", state, source, 1, compact_after=100).collect()
            assert {r.flight_id: r.departure_loaded_at for r in found} == {i: at(h) for i, h in standing.items()}, number
    published = CommittedBatchTable(f"{state}/table").read(spark, _MISSING).collect()
    assert sorted((r.flight_id, r._batch, r.raised) for r in published) == [(1, 1, True), (1, 3, False), (2, 3, True), (5, 4, True)]


def test_alerts_do_not_depend_on_the_order_of_delivery(spark, scratch, data_root):
    tables_dir = os.path.join(data_root, "odd")
    source, state = (os.path.join(scratch, f"{name}-{uuid.uuid4().hex}") for name in ("feed", "state"))
    flights = spark.read.parquet(f"{tables_dir}/flights.parquet")
    flights.repartition(3, "loaded_at").write.parquet(source)
    found = streaming_missing_arrivals(spark, tables_dir, state, source, max_files_per_trigger=1, compact_after=2)
    assert_same_rows(spark_rows(found), duck_rows(tables_dir, STREAMING_MISSING_ARRIVALS_SQL))
