"""Physical plans of the core reports have the intended shape."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flightdeck.jobs.delays import us_airline_delay_stats
from flightdeck.plans import delays, families, fleet
from flightdeck.sources.tables import FlightTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return FlightTables(spark, os.path.join(data_root, "sf0.001"))


def test_scans_are_pruned_and_filtered(tables):
    df = delays.airline_delay_stats(tables.flights, tables.airlines)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(carrier_code), IsNotNull(scheduled_departure)" in text
    assert "ReadSchema: struct<carrier_code:string,scheduled_departure:string,actual_departure:string>" in text


def test_top_k_operators(tables):
    top = families.top_families(tables.flights, tables.aircraft)
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().sparkPlan().toString()
    types = fleet.airline_top_types(tables.flights, tables.airports, tables.aircraft, tables.airlines)
    assert "WindowGroupLimit" in types._jdf.queryExecution().sparkPlan().toString()


def test_latest_record_is_an_aggregate_not_a_window(tables):
    text = delays.current_flights(tables.flights)._jdf.queryExecution().sparkPlan().toString()
    assert "Window" not in text
    assert "partial_max" in text


def test_sorted_per_partition(spark, tables):
    # Without adaptive execution the few counts stay spread over several partitions.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = families.families_sorted_per_partition(tables.flights, tables.aircraft).rdd.glom().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(len(part) > 1 for part in parts) > 1
    for part in parts:
        assert [(-r.flights, r.model) for r in part] == sorted((-r.flights, r.model) for r in part)
    flat = sorted(tuple(r) for p in parts for r in p)
    expected = sorted(tuple(r) for r in families.family_flight_counts(tables.flights, tables.aircraft).collect())
    assert flat == expected


def test_delay_report_is_in_name_order(spark, data_root):
    rows = us_airline_delay_stats(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(rows) > 1 and [r.name for r in rows] == sorted((r.name for r in rows), key=str.encode)
