"""Approximate reports stay within their stated bounds of the exact answers."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from flightdeck.jobs import estimates
from flightdeck.jobs.delays import FLIGHT_DELAYS_CTE
from flightdeck.plans import estimates as plans_estimates
from tests.conftest import duck_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_delay_quantiles_within_rank_error(spark, tables_dir):
    got = {r.carrier_code: r for r in estimates.approx_delay_quantiles_per_carrier(spark, tables_dir).collect()}
    sorted_delays = duck_rows(
        tables_dir,
        "WITH " + FLIGHT_DELAYS_CTE + " SELECT carrier_code, list(dep_delay ORDER BY dep_delay) FROM flight_delays "
        "WHERE carrier_code IS NOT NULL AND dep_delay IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(sorted_delays)
    for code, values in sorted_delays:
        row = got[code]
        n = len(values)
        assert row.n == n
        for q, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} is not a delay of {code}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_route_quantiles_within_rank_error(spark, tables_dir):
    got = {(r.origin, r.destination): r for r in estimates.route_delay_quantiles(spark, tables_dir).collect()}
    sorted_delays = duck_rows(
        tables_dir,
        "WITH " + FLIGHT_DELAYS_CTE + " SELECT origin, destination, list(dep_delay ORDER BY dep_delay) "
        "FROM flight_delays WHERE origin IS NOT NULL AND destination IS NOT NULL AND dep_delay IS NOT NULL "
        "GROUP BY 1, 2",
    )
    assert len(got) == len(sorted_delays)
    for origin, destination, values in sorted_delays:
        row = got[(origin, destination)]
        n = len(values)
        assert row.n == n
        for q, value in [(0.5, row.p50), (0.9, row.p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_distinct_counts_within_bounds(spark, tables_dir):
    exact_tails = dict(duck_rows(tables_dir, "SELECT carrier_code, count(DISTINCT tail_number) FROM flights "
                                 "WHERE carrier_code IS NOT NULL AND tail_number IS NOT NULL GROUP BY 1"))
    exact_routes = dict(duck_rows(tables_dir, "SELECT flight_date, count(DISTINCT (origin, destination)) FROM flights "
                                  "WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1"))
    for got, exact in [
        (dict(estimates.approx_distinct_tails_per_carrier(spark, tables_dir).collect()), exact_tails),
        (dict(estimates.approx_distinct_routes_per_day(spark, tables_dir).collect()), exact_routes),
    ]:
        assert got.keys() == exact.keys()
        for key, n in exact.items():
            assert abs(got[key] - n) <= (0.05 * n if n > 100 else 5)


def test_frequent_tails_bounds(spark, tables_dir):
    counts = dict(duck_rows(tables_dir, "SELECT tail_number, count(*) FROM flights WHERE tail_number IS NOT NULL GROUP BY 1"))
    total = sum(counts.values())
    got = dict(estimates.frequent_tail_numbers(spark, tables_dir).collect())
    for tail, n in counts.items():
        if n >= 0.002 * total:
            assert tail in got
    for tail, est in got.items():
        assert counts[tail] >= 0.001 * total
        assert abs(est - counts[tail]) <= 0.001 * total


def test_frequent_tails_among_many_rare_ones(spark):
    # Made-up tails: far more distinct ones than the summary tracks.
    rare = spark.range(400_000).select(F.concat(F.lit("N"), F.col("id") % 150_000).alias("tail_number"))
    often = spark.range(3_000).select(F.concat(F.lit("HOT"), F.col("id") % 3).alias("tail_number"))
    seldom = spark.range(350).select(F.lit("SELDOM").alias("tail_number"))
    flights = rare.unionByName(often).unionByName(seldom).repartition(6)
    found = {r.tail_number: r.flights for r in plans_estimates.frequent_tail_numbers(flights).collect()}
    assert set(found) == {"HOT0", "HOT1", "HOT2"}
    assert all(abs(n - 1000) <= 0.001 * 403_350 for n in found.values())


def test_quantiles_of_any_period_come_from_stored_days(spark, tables_dir):
    spans = [(dt.date(2024, 1, 1), dt.date(2024, 12, 31)), (dt.date(2024, 3, 5), dt.date(2024, 4, 2)), (dt.date(2024, 4, 2), dt.date(2024, 4, 2))]
    # A span that is given twice, and one that ends before it starts, add nothing.
    given = spark.createDataFrame([*spans, spans[1], (spans[0][1], spans[0][0])], "first_day date, last_day date")
    got = estimates.delay_quantiles_for_any_period(spark, tables_dir, given).collect()
    found = {(r.first_day, r.last_day, r.carrier_code): r for r in got}
    delays = duck_rows(
        tables_dir,
        "WITH " + FLIGHT_DELAYS_CTE + " SELECT carrier_code, flight_date, dep_delay FROM flight_delays "
        "WHERE carrier_code IS NOT NULL AND flight_date IS NOT NULL AND dep_delay IS NOT NULL",
    )
    exact = {}
    for first, last in spans:
        for code, date, delay in delays:
            if first <= date <= last:
                exact.setdefault((first, last, code), []).append(delay)
    assert len(got) == len(found) and found.keys() == exact.keys()
    for key, values in exact.items():
        values.sort()
        assert found[key].n == len(values)
        for share, value in [(0.5, found[key].p50), (0.9, found[key].p90), (0.99, found[key].p99)]:
            target = math.ceil(share * len(values))
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert ranks and min(abs(i - target) for i in ranks) <= max(1, 0.01 * len(values))


def test_every_month_and_year_with_a_delay_is_a_period(spark):
    days = spark.createDataFrame([(dt.date(2024, 2, 3),), (dt.date(2024, 2, 29),), (dt.date(2023, 12, 31),)], "flight_date date")
    assert {tuple(r) for r in plans_estimates.calendar_periods(days).collect()} == {
        (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
        (dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
        (dt.date(2023, 12, 1), dt.date(2023, 12, 31)),
        (dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
    }
