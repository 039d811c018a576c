"""Schedule and rotation reports against plain counts over flights made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightdeck.jobs.schedules import OVERLAPPING_FLIGHT_PAIRS_SQL, overlapping_aircraft_schedules
from flightdeck.operators.sequence import running
from flightdeck.plans import rotations, schedules
from flightdeck.schemas import FLIGHTS
from tests.conftest import duck_rows

START = dt.date(2024, 1, 1)


def clock(second: int) -> str:
    return f"{second // 3600:02d}:{second // 60 % 60:02d}:{second % 60:02d}"


def flight(number, day, origin, destination, departs, arrives, tail="N1", late=0, late_arrival=0, carrier="AA"):
    times = [clock(departs), clock(arrives), clock(departs + 60 * late), clock(arrives + 60 * late_arrival)]
    date = START + dt.timedelta(day)
    return (number, carrier, 1, date, origin, destination, tail, *times, 100, dt.datetime(2024, 1, 20))


def hour(h: float) -> int:
    return int(h * 3600)


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_journeys_change_planes_in_time(spark):
    flights = [
        *(flight(n, 0, "HUB", "AAA", hour(8), hour(9)) for n in range(3)),
        flight(10, 0, "AAA", "BBB", hour(9.75), hour(11)),
        flight(11, 0, "AAA", "CCC", hour(9.74), hour(10)),
        flight(12, 0, "HUB", "BBB", hour(20), hour(1)),
        flight(13, 0, "BBB", "CCC", hour(23), hour(0.5)),
        flight(14, 0, "CCC", "HUB", hour(23), hour(23.5)),
        flight(15, 1, "AAA", "BBB", hour(12), hour(13)),
    ]
    found = schedules.earliest_arrivals_from_hub(spark.createDataFrame(flights, FLIGHTS))
    # BBB at 11 by changing in AAA, not at 1 the next day; CCC only after midnight, since 9:44 is a minute too early.
    assert rows(found) == {(START, "AAA", hour(9)), (START, "BBB", hour(11)), (START, "CCC", hour(24.5))}


def _fewest_aircraft(flights: list[tuple[int, int, str, str]]) -> int:
    """Flights less the most that can follow another one, matched by trying every rearrangement."""
    after = [[j for j, (a, _, o, _) in enumerate(flights) if o == d and a > b] for _, b, _, d in flights]
    taken: dict[int, int] = {}

    def place(i: int, tried: set[int]) -> bool:
        for j in after[i]:
            if j not in tried:
                tried.add(j)
                if j not in taken or place(taken[j], tried):
                    taken[j] = i
                    return True
        return False

    return len(flights) - sum(place(i, set()) for i in range(len(flights)))


def test_fewest_aircraft_equals_a_best_matching(spark):
    rng, flights, plain = random.Random(3), [], defaultdict(list)
    for number in range(240):
        day, departs = rng.randrange(3), hour(rng.randrange(24))
        length, origin, destination = hour(rng.randrange(5)), rng.choice("ABC"), rng.choice("ABC")
        carrier = rng.choice(["X", "Y", "Z"])
        flights.append(flight(number, day, origin, destination, departs, (departs + length) % 86_400, carrier=carrier))
        begins = day * 86_400 + departs
        plain[carrier].append((begins, begins + length, origin, destination))
    found = schedules.aircraft_needed_with_continuity(spark.createDataFrame(flights, FLIGHTS))
    assert rows(found) == {(carrier, len(legs), _fewest_aircraft(legs)) for carrier, legs in plain.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_overlaps_are_counted_without_pairs(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    others = defaultdict(set)
    for flight_id, tail, other in duck_rows(tables_dir, OVERLAPPING_FLIGHT_PAIRS_SQL):
        others[flight_id, tail].add(other)
    found = overlapping_aircraft_schedules(spark, tables_dir).collect()
    assert {(r.flight_id, r.tail_number): r.others for r in found} == {key: len(ids) for key, ids in others.items()}
    assert all(r.example_flight_id in others[r.flight_id, r.tail_number] for r in found)


def test_delays_are_traced_to_their_root(spark):
    flights = [
        flight(1, 0, "A", "B", hour(8), hour(9), late=0, late_arrival=20),
        flight(2, 0, "B", "A", hour(10), hour(11), late=15, late_arrival=10),
        flight(3, 4, "A", "B", hour(8), hour(9), late=5, late_arrival=0),
        flight(4, 4, "B", "A", hour(10), hour(11), late=5, late_arrival=5),
        flight(5, 4, "B", "A", hour(10), hour(11), tail="N2", late=5),
        flight(6, 4, "B", "A", hour(10), hour(11), tail="", late=5),
    ]
    found = rotations.root_delay_attribution(spark.createDataFrame(flights, FLIGHTS))
    assert rows(found) == {(2, 1, 1), (3, 1, 2), (4, 4, 0), (5, 5, 0)}


def test_running_values_cross_ranges(spark):
    rng = random.Random(1)
    data = [(rng.choice("aab"), i, rng.choice([None, 1, 5, 9])) for i in range(500)]
    df = spark.createDataFrame(data, "g string, i long, v long").repartition(4)
    for own in (True, False):
        found = running(df, ["g"], ["i"], {"total": F.col("v")}, {"last": F.when(F.col("v") > 1, F.struct("i", "v"))}, own, 7)
        for g, i, v, total, last in found.collect():
            before = [r for r in data if r[0] == g and (r[1] < i or own and r[1] == i) and r[2] is not None]
            assert total == sum(r[2] for r in before)
            assert (last and tuple(last)) == next(((r[1], r[2]) for r in reversed(before) if r[2] > 1), None)


def test_overlap_counts_read_clock_times_once(spark, monkeypatch):
    """What is sorted into ranges, and so read more than once, holds seconds and no text to take apart."""
    plans = []

    def noted(moments, *args, **options):
        plans.append(moments._jdf.queryExecution().optimizedPlan().toString().lower())
        return running(moments, *args, **options)

    monkeypatch.setattr(schedules, "running", noted)
    flights = [flight(1, 0, "A", "B", hour(8), hour(10)), flight(2, 0, "A", "B", hour(9), hour(11))]
    found = schedules.overlapping_aircraft_schedules(spark.createDataFrame(flights, FLIGHTS))
    assert rows(found) == {(1, "N1", 1, 2), (2, "N1", 1, 1)}
    assert len(plans) == 1 and "regexp" not in plans[0] and "rlike" not in plans[0]
