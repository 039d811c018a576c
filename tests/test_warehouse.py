"""Record history, peaks and handed-on delays on flights made up for the test, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from flightdeck.plans import traffic, warehouse
from flightdeck.schemas import FLIGHTS


def flight(flight_id, times, day=1, carrier="AA", tail="N1", loaded=1, origin="AAA"):
    """``times``: scheduled departure and arrival, actual departure and arrival."""
    return (flight_id, carrier, 7, dt.date(2024, 1, day), origin, "BBB", tail, *times, 100, dt.datetime(2024, 2, loaded))


def test_history_keeps_changes_only(spark):
    planned, late = ("08:00:00", "09:00:00", "", ""), ("08:00:00", "09:00:00", "08:10:00", "09:20:00")
    rows = [flight(1, planned, loaded=1), flight(1, planned, loaded=2), flight(1, late, loaded=3)]
    rows += [flight(1, planned, loaded=3), flight(1, planned, loaded=4), flight(1, planned, loaded=4), flight(2, late)]
    history = warehouse.flight_record_history(spark.createDataFrame(rows, FLIGHTS)).orderBy("flight_id", "version")
    day = lambda n: dt.datetime(2024, 2, n)
    assert [(r.flight_id, r.version, r.actual_departure, r.valid_from, r.valid_to) for r in history.collect()] == [
        (1, 1, "", day(1), day(3)),
        (1, 2, "08:10:00", day(3), day(4)),
        (1, 3, "", day(4), None),
        (2, 1, "08:10:00", day(1), None),
    ]


def test_aircraft_needed(spark):
    rows = [
        flight(1, ("08:00:00", "10:00:00", "", "")),
        flight(2, ("09:00:00", "11:00:00", "", "")),
        flight(3, ("10:00:00", "10:30:00", "", "")),
        flight(4, ("12:00:00", "12:00:00", "", "")),
        flight(5, ("23:00:00", "01:00:00", "", "")),
        flight(6, ("NA", "01:00:00", "", "")),
    ]
    found = traffic.aircraft_needed_per_carrier_day(spark.createDataFrame(rows, FLIGHTS)).orderBy("day").collect()
    assert [tuple(r) for r in found] == [("AA", dt.date(2024, 1, 1), 2, 9 * 3600), ("AA", dt.date(2024, 1, 2), 1, 0)]


def test_knock_on_delays(spark):
    rows = [
        flight(1, ("08:00:00", "09:00:00", "08:30:00", "09:20:00")),
        flight(2, ("10:00:00", "11:00:00", "10:30:00", "11:00:00"), carrier="BB"),
        flight(3, ("12:00:00", "13:00:00", "12:05:00", "13:05:00")),
        flight(4, ("14:00:00", "15:00:00", "14:02:00", "15:05:00")),
        flight(5, ("16:00:00", "17:00:00", "16:09:00", "17:05:00"), tail=""),
    ]
    found = traffic.knock_on_delays_per_carrier(spark.createDataFrame(rows, FLIGHTS)).orderBy("carrier_code").collect()
    assert [tuple(r) for r in found] == [("AA", 3, 37, 1, 2), ("BB", 1, 30, 1, 20)]
