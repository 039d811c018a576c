"""Jobs: the live reports, run over the flight table as a stream until it is drained.

Each job starts its streaming query with ``availableNow`` (process what is
there, then stop), waits for it and returns the published result.  Pass the
same ``state_dir`` again to resume from the checkpoint; pass a ``source``
folder to stream files arriving somewhere else.  Once ``compact_after``
batches have been published since the last snapshot, the published table
is compacted so that reading it stays proportional to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.jobs.delays import CURRENT_FLIGHTS_CTE, FLIGHT_DELAYS_CTE, US_AIRLINE_DELAY_STATS_SQL
from flightdeck.jobs.families import TOP_CESSNA_FAMILIES_SQL
from flightdeck.jobs.quality import CURRENT_FLIGHT_RECORDS_SQL
from flightdeck.session import run_folder
from flightdeck.sources.storage import is_folder
from flightdeck.sources.tables import FlightTables
from flightdeck.streaming import reports
from flightdeck.streaming.sources import read_flight_stream


def _stream(spark: SparkSession, tables_dir: str, source: str | None, max_files: int | None) -> DataFrame:
    if source:
        return read_flight_stream(spark, source, "*.parquet", max_files)
    table = f"{tables_dir.rstrip('/')}/flights.parquet"
    if is_folder(spark, table):
        return read_flight_stream(spark, table, "*.parquet", max_files)
    return read_flight_stream(spark, tables_dir, "flights.parquet", max_files)


def streaming_us_airline_delay_stats(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, compact_after: int = 10,
) -> DataFrame:
    """US airline delay statistics kept current while flight records arrive."""
    state = state_dir or run_folder(spark, "streaming_us_airline_delay_stats")
    flights = _stream(spark, tables_dir, source, max_files_per_trigger)
    reports.start_us_airline_delay_stats(flights, FlightTables(spark, tables_dir).airlines, state).awaitTermination()
    reports.compact_us_airline_delay_stats(spark, state, compact_after)
    return reports.read_us_airline_delay_stats(spark, state)


STREAMING_US_AIRLINE_DELAY_STATS_SQL = US_AIRLINE_DELAY_STATS_SQL


def streaming_daily_carrier_flights(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, compact_after: int = 10,
) -> DataFrame:
    """On-time flight records per carrier and flight date, late records kept apart."""
    state = state_dir or run_folder(spark, "streaming_daily_carrier_flights")
    flights = _stream(spark, tables_dir, source, max_files_per_trigger)
    reports.start_daily_carrier_flights(flights, state).awaitTermination()
    reports.compact_daily_carrier_flights(spark, state, compact_after)
    return reports.read_daily_carrier_flights(spark, state)


STREAMING_DAILY_CARRIER_FLIGHTS_SQL = """
SELECT carrier_code, flight_date, count(*) AS flights FROM flights
WHERE carrier_code IS NOT NULL AND flight_date IS NOT NULL
  AND loaded_at < CAST(flight_date + INTERVAL 3 DAY AS TIMESTAMP)
GROUP BY 1, 2
"""


def streaming_current_flight_state(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, compact_after: int = 10,
) -> DataFrame:
    """The current record of every flight, maintained as records and corrections arrive."""
    state = state_dir or run_folder(spark, "streaming_current_flight_state")
    flights = _stream(spark, tables_dir, source, max_files_per_trigger)
    reports.start_current_flight_state(flights, state).awaitTermination()
    reports.compact_current_flight_state(spark, state, compact_after)
    return reports.read_current_flight_state(spark, state)


STREAMING_CURRENT_FLIGHT_STATE_SQL = CURRENT_FLIGHT_RECORDS_SQL


def streaming_top_cessna_families(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, compact_after: int = 10,
) -> DataFrame:
    """The three most-flown Cessna families, kept current while records arrive."""
    state = state_dir or run_folder(spark, "streaming_top_cessna_families")
    flights = _stream(spark, tables_dir, source, max_files_per_trigger)
    aircraft = FlightTables(spark, tables_dir).aircraft
    reports.start_top_cessna_families(flights, aircraft, state).awaitTermination()
    reports.compact_top_cessna_families(spark, state, compact_after)
    return reports.read_top_cessna_families(spark, state)


STREAMING_TOP_CESSNA_FAMILIES_SQL = TOP_CESSNA_FAMILIES_SQL


def streaming_long_delay_alerts(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An alert row for every record departing an hour or more late."""
    state = state_dir or run_folder(spark, "streaming_long_delay_alerts")
    flights = _stream(spark, tables_dir, source, max_files_per_trigger)
    reports.start_long_delay_alerts(flights, state).awaitTermination()
    return reports.read_long_delay_alerts(spark, state)


STREAMING_LONG_DELAY_ALERTS_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT flight_id, carrier_code, origin, flight_date, dep_delay AS delay, loaded_at
FROM flight_delays WHERE dep_delay >= 60
"""


def daily_summary_refresh(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, compact_loads: int = 10,
) -> DataFrame:
    """Flights, cancellations and late departures per day and carrier, refreshed load by load."""
    state = state_dir or run_folder(spark, "daily_summary_refresh")
    flights = _stream(spark, tables_dir, source, max_files_per_trigger)
    reports.start_daily_summary(flights, state, compact_loads=compact_loads).awaitTermination()
    return reports.read_daily_summary(spark, state)


DAILY_SUMMARY_REFRESH_SQL = (
    "WITH " + CURRENT_FLIGHTS_CTE + ", " + FLIGHT_DELAYS_CTE.replace("FROM flights)", "FROM current_flights)") + """
SELECT flight_date, carrier_code, count(*) AS flights, count(*) FILTER (WHERE actual_departure = '') AS cancelled,
       count(*) FILTER (WHERE dep_delay > 0) AS late,
       coalesce(sum(dep_delay) FILTER (WHERE dep_delay > 0), 0)::BIGINT AS late_minutes
FROM flight_delays WHERE flight_date IS NOT NULL AND carrier_code IS NOT NULL GROUP BY 1, 2
"""
)


def streaming_missing_arrivals(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, compact_after: int = 10,
) -> DataFrame:
    """Flights that departed and for which no arrival loaded within six hours."""
    state = state_dir or run_folder(spark, "streaming_missing_arrivals")
    reports.start_missing_arrivals(_stream(spark, tables_dir, source, max_files_per_trigger), state).awaitTermination()
    reports.compact_missing_arrivals(spark, state, compact_after)
    return reports.read_missing_arrivals(spark, state)


STREAMING_MISSING_ARRIVALS_SQL = """
WITH seen AS (
  SELECT flight_id, min(loaded_at) FILTER (WHERE actual_departure <> '') AS departed,
         min(loaded_at) FILTER (WHERE actual_arrival <> '') AS arrived
  FROM flights GROUP BY 1)
SELECT flight_id, departed AS departure_loaded_at FROM seen
WHERE departed + INTERVAL 6 HOURS < (SELECT max(loaded_at) FROM flights)
  AND (arrived IS NULL OR arrived > departed + INTERVAL 6 HOURS)
"""
