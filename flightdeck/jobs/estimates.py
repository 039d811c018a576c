"""Jobs: approximate statistics with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.plans import estimates
from flightdeck.session import run_folder
from flightdeck.sources.tables import FlightTables


def approx_delay_quantiles_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: row count and approximate median, p90 and p99 departure delay."""
    return estimates.approx_delay_quantiles_per_carrier(FlightTables(spark, tables_dir).flights)


def route_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route with a timed departure: approximate median and p90 delay."""
    return estimates.route_delay_quantiles(FlightTables(spark, tables_dir).flights)


def approx_distinct_tails_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: approximate number of distinct aircraft flown."""
    return estimates.approx_distinct_tails_per_carrier(FlightTables(spark, tables_dir).flights)


def approx_distinct_routes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: approximate number of distinct routes flown."""
    return estimates.approx_distinct_routes_per_day(FlightTables(spark, tables_dir).flights)


def frequent_tail_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft holding at least 0.2% of all flight rows, with estimated counts."""
    return estimates.frequent_tail_numbers(FlightTables(spark, tables_dir).flights)


def delay_quantiles_for_any_period(
    spark: SparkSession, tables_dir: str, periods: DataFrame | None = None, output_dir: str | None = None
) -> DataFrame:
    """Delay quantiles per carrier for ``periods`` (default: every month and year), from stored daily summaries.

    The summaries go to ``daily_delays`` in a new folder per run, or in ``output_dir``.
    """
    path = f"{output_dir or run_folder(spark, 'delay_quantiles')}/daily_delays"
    estimates.daily_delay_summaries(FlightTables(spark, tables_dir).flights).write.parquet(path)
    summaries = spark.read.parquet(path)
    return estimates.delay_quantiles(summaries, estimates.calendar_periods(summaries) if periods is None else periods)
