"""Traffic, quality and record reports on a few flights made up for the test, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from flightdeck.plans import records, traffic
from flightdeck.schemas import AIRCRAFT, AIRLINES, AIRPORTS, FLIGHT_LINES, FLIGHTS


def day(n: int, month: int = 1) -> dt.date:
    return dt.date(2024, month, n)


def loaded(n: int) -> dt.datetime:
    return dt.datetime(2024, 3, n)


# flight_id, carrier, date, origin, destination, tail, the four times, load day
ROWS = [
    (1, "AA", day(1), "AAA", "BBB", "N1", "08:00:00", "09:00:00", "08:20:00", "09:20:00", 1),
    (1, "AA", day(1), "AAA", "BBB", "N1", "08:00:00", "09:00:00", "08:20:00", "09:20:00", 1),
    (2, "AA", day(1), "BBB", "AAA", "N1", "09:45:00", "11:00:00", "09:46:00", "11:00:00", 1),
    (2, "AA", day(1), "BBB", "AAA", "N1", "09:45:00", "11:00:00", "09:45:00", "11:00:00", 2),
    (3, "AA", day(3), "AAA", "CCC", "N2", "10:00:00", "11:00:00", "", "", 1),
    (4, "AA", day(2, 2), "AAA", "CCC", "N1", "10:00:00", "11:00:00", "09:59:30", "11:00:00", 1),
    (5, "BB", day(1), "CCC", "AAA", "", "10:00:00", "11:00:00", "10:00:59", "11:00:00", 1),
    (6, None, day(1), None, "AAA", None, None, None, None, None, 1),
]


@pytest.fixture(scope="module")
def flights(spark):
    rows = [(r[0], r[1], 10, *r[2:10], 100, loaded(r[10])) for r in ROWS]
    return spark.createDataFrame(rows, FLIGHTS).repartition(3)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_airports_and_routes(flights):
    assert [tuple(r) for r in traffic.busiest_origin_airports(flights, k=2).collect()] == [("AAA", 4), ("BBB", 2)]
    assert rows_of(traffic.carrier_top_origin_airports(flights, k=1)) == [("AA", 1, "AAA", 4), ("BB", 1, "CCC", 1)]
    assert rows_of(traffic.carrier_route_counts(flights)) == [("AA", 3, 2, 6), ("BB", 1, 1, 1)]


def test_cancellations_and_months(flights):
    assert rows_of(traffic.cancellation_rate_per_carrier(flights)) == [("AA", 6, 1, 1 / 6), ("BB", 1, 0, 0.0)]
    assert rows_of(traffic.cumulative_monthly_flights_per_carrier(flights)) == [
        ("AA", day(1), 5, 5),
        ("AA", day(1, 2), 1, 6),
        ("BB", day(1), 1, 1),
    ]


def test_late_departures_over_time(flights):
    daily = {(r.carrier_code, r.flight_date): (r.late, r.avg7) for r in traffic.daily_late_flights_moving_average(flights).collect()}
    # Flight 1 stands in the table twice, and flight 2 once with a minute's delay; a minute less is no delay.
    assert daily["AA", day(1)] == (3, 3.0) and daily["AA", day(2)] == (0, 1.5) and daily["AA", day(7)] == (0, 3 / 7)
    assert daily["AA", day(8)] == (0, 0.0) and daily["AA", day(2, 2)] == (0, 0.0) and daily["BB", day(1)] == (0, 0.0)
    assert len(daily) == 33 + 1
    assert rows_of(traffic.carrier_on_time_streaks(flights)) == [
        ("AA", 32, day(2), day(2, 2)),
        ("BB", 1, day(1), day(1)),
    ]
    # Late counts of 3, 0 and 0: mean 1, deviation the square root of 2.
    found = traffic.carrier_daily_late_anomalies(flights, sigmas=1.4).collect()
    assert [(r.carrier_code, r.flight_date, r.late, r.mean) for r in found] == [("AA", day(1), 3, 1.0)]
    assert traffic.carrier_daily_late_anomalies(flights, sigmas=1.5).count() == 0


def test_aircraft_use(flights):
    assert rows_of(traffic.tail_daily_utilisation(flights)) == [
        ("", day(1), 1),
        ("N1", day(1), 2),
        ("N1", day(2, 2), 1),
        ("N2", day(3), 1),
    ]
    assert rows_of(traffic.tail_first_last_seen(flights)) == [
        ("", day(1), day(1), 1),
        ("N1", day(1), day(2, 2), 2),
        ("N2", day(3), day(3), 1),
    ]
    assert rows_of(traffic.tail_turnaround_gaps(flights)) == [(2, 1, 45)]


def test_delivered_lines_replace_older_records(spark, flights):
    line = lambda flight_id, number: f"{flight_id},ZZ,{number},2024-01-05,AAA,BBB,N9,1:00:00,2:00:00,1:00:00,2:00:00,50"
    lines = [
        ("a.csv", 1, "flight_id,and,so,on", loaded(9)),
        ("a.csv", 2, line(1, 11), loaded(9)),
        ("a.csv", 3, line(1, 12), loaded(9)),
        ("a.csv", 4, line(7, 13) + "\r", loaded(9)),
        ("a.csv", 5, "8,ZZ,too short", loaded(9)),
        ("b.csv", 2, line(2, 14), dt.datetime(2024, 3, 1, 12)),
    ]
    merged = records.upsert_flight_updates(flights, spark.createDataFrame(lines, FLIGHT_LINES)).collect()
    assert {r.flight_id: (r.carrier_code, r.flight_number, r.updated_at) for r in merged} == {
        1: ("ZZ", 12, loaded(9)),
        2: ("AA", 10, loaded(2)),
        3: ("AA", 10, loaded(1)),
        4: ("AA", 10, loaded(1)),
        5: ("BB", 10, loaded(1)),
        6: (None, 10, loaded(1)),
        7: ("ZZ", 13, loaded(9)),
    }
