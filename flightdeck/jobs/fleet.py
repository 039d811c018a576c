"""Jobs: aircraft types per airline and flights per airport country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.plans import fleet
from flightdeck.session import checkpointed, run_folder
from flightdeck.sources.sinks import numbered_lines, write_delimited, write_lines
from flightdeck.sources.tables import FlightTables

# DuckDB: one (airline, type label) row per flight from a USA airport.
_US_TYPE_PAIRS = """
pairs AS (
  SELECT l.name AS airline, a.manufacturer || ' ' || a.model AS model
  FROM flights f
  JOIN airports p ON f.origin = p.airport_code
  JOIN aircraft a ON f.tail_number = a.tail_number
  JOIN airlines l ON f.carrier_code = l.carrier_code
  WHERE p.country = 'USA' AND a.manufacturer IS NOT NULL AND a.model IS NOT NULL
    AND l.name IS NOT NULL)
"""

# DuckDB: per airline, its first k labels by flights descending, label ascending.
_RANKED_LISTS = """
, counts AS (SELECT airline, model, count(*) AS flights FROM pairs GROUP BY 1, 2)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY airline ORDER BY flights DESC, model) AS rn FROM counts)
SELECT airline, list(model ORDER BY rn) AS models FROM ranked WHERE rn <= @K GROUP BY airline
"""


def _tables(spark: SparkSession, tables_dir: str):
    t = FlightTables(spark, tables_dir)
    return t.flights, t.airports, t.aircraft, t.airlines


def us_airline_top_types(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    country: str = "USA",
    k: int = 5
) -> DataFrame:
    """Per airline name: its five most-flown aircraft types out of one country's airports.

    ``country`` is the airport country (default ``USA``).  The result is
    checkpointed once, written as one tab-separated file ordered by airline
    with lists rendered ``[a, b, c]`` (no header) under
    ``<output_dir>/us_airline_top_types`` and returned.  ``output_dir``
    defaults to a new folder for this run; an existing report is never
    replaced.
    """
    result = fleet.airline_top_types(*_tables(spark, tables_dir), country=country, k=k).transform(checkpointed)
    out = output_dir or run_folder(spark, "us_airline_top_types")
    write_delimited(result, f"{out}/us_airline_top_types", "\t", F.col("airline"))
    return result


US_AIRLINE_TOP_TYPES_SQL = "WITH " + _US_TYPE_PAIRS + _RANKED_LISTS.replace("@K", "5")


def us_airline_top_types_file_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The numbered lines of the tab-separated airline type report, which is also written.

    One line ``<airline>\t[type, type, ...]`` per airline in binary name order.
    """
    result = fleet.airline_top_types(*_tables(spark, tables_dir), country="USA", k=5)
    lines = numbered_lines(result, "\t", F.col("airline")).transform(checkpointed)
    out = output_dir or run_folder(spark, "us_airline_top_types_file_lines")
    write_lines(lines, f"{out}/us_airline_top_types")
    return lines


US_AIRLINE_TOP_TYPES_FILE_LINES_SQL = "WITH " + _US_TYPE_PAIRS + """
, counts AS (SELECT airline, model, count(*) AS flights FROM pairs GROUP BY 1, 2)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY airline ORDER BY flights DESC, model) AS rn FROM counts)
, lists AS (
  SELECT airline, string_agg(model, ', ' ORDER BY rn) AS models FROM ranked WHERE rn <= 5 GROUP BY airline)
SELECT CAST(row_number() OVER (ORDER BY airline) AS INTEGER) AS line_no,
       airline || chr(9) || '[' || models || ']' AS line
FROM lists
"""


def us_airline_top_types_four(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airline type report with four types per airline instead of five."""
    return fleet.airline_top_types(*_tables(spark, tables_dir), country="USA", k=4)


US_AIRLINE_TOP_TYPES_FOUR_SQL = "WITH " + _US_TYPE_PAIRS + _RANKED_LISTS.replace("@K", "4")


def us_airline_top_cessna_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline name: its five most-flown Cessna families out of USA airports."""
    return fleet.airline_top_types(*_tables(spark, tables_dir), country="USA", k=5, cessna_families=True)


US_AIRLINE_TOP_CESSNA_FAMILIES_SQL = """
WITH pairs AS (
  SELECT l.name AS airline, left('Cessna ' || a.model, 10) AS model
  FROM flights f
  JOIN airports p ON f.origin = p.airport_code
  JOIN aircraft a ON f.tail_number = a.tail_number
  JOIN airlines l ON f.carrier_code = l.carrier_code
  WHERE p.country = 'USA' AND a.manufacturer = 'CESSNA' AND a.model IS NOT NULL
    AND l.name IS NOT NULL)
""" + _RANKED_LISTS.replace("@K", "5")


def airline_top_types_by_origin_country(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five-type ranking per airline for every airport country at once."""
    return fleet.airline_top_types(*_tables(spark, tables_dir), country=None, k=k)


AIRLINE_TOP_TYPES_BY_ORIGIN_COUNTRY_SQL = """
WITH counts AS (
  SELECT p.country, l.name AS airline, a.manufacturer || ' ' || a.model AS model, count(*) AS flights
  FROM flights f
  JOIN airports p ON f.origin = p.airport_code
  JOIN aircraft a ON f.tail_number = a.tail_number
  JOIN airlines l ON f.carrier_code = l.carrier_code
  WHERE p.country IS NOT NULL AND a.manufacturer IS NOT NULL AND a.model IS NOT NULL
    AND l.name IS NOT NULL
  GROUP BY 1, 2, 3)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, airline ORDER BY flights DESC, model) AS rn
  FROM counts)
SELECT country, airline, list(model ORDER BY rn) AS models FROM ranked WHERE rn <= 5
GROUP BY country, airline
"""


def airline_type_flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per (airline name, aircraft type) out of USA airports."""
    return fleet.airline_type_counts(*_tables(spark, tables_dir), country="USA")


AIRLINE_TYPE_FLIGHT_COUNTS_SQL = "WITH " + _US_TYPE_PAIRS + """
SELECT airline, model, count(*) AS flights FROM pairs GROUP BY 1, 2
"""


def airline_type_rows_with_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (airline, type) count out of USA airports, with the airline's type list."""
    return fleet.airline_type_rows_with_list(*_tables(spark, tables_dir))


AIRLINE_TYPE_ROWS_WITH_LIST_SQL = "WITH " + _US_TYPE_PAIRS + """
, counts AS (SELECT airline, model, count(*) AS flights FROM pairs GROUP BY 1, 2)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY airline ORDER BY flights DESC, model) AS rn FROM counts)
, lists AS (SELECT airline, list(model ORDER BY rn) AS models FROM ranked WHERE rn <= 5 GROUP BY airline)
SELECT c.airline, c.model, c.flights, l.models FROM counts c JOIN lists l ON c.airline = l.airline
"""


def one_list_row_per_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list-carrying (airline, type) rows collapsed to one row per airline."""
    return fleet.one_list_row_per_airline(fleet.airline_type_rows_with_list(*_tables(spark, tables_dir)))


ONE_LIST_ROW_PER_AIRLINE_SQL = US_AIRLINE_TOP_TYPES_SQL


def flights_from_us_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights leaving USA airports, one row per matching airport row."""
    t = FlightTables(spark, tables_dir)
    return fleet.flights_from_airports(t.flights, t.airports, "USA")


FLIGHTS_FROM_US_AIRPORTS_SQL = """
SELECT f.carrier_code, f.origin, f.tail_number
FROM flights f JOIN airports p ON f.origin = p.airport_code
WHERE p.country = 'USA' AND f.carrier_code IS NOT NULL AND f.tail_number IS NOT NULL
"""


def flight_airline_type_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star join out of USA airports: one (airline, type) row per combination."""
    return fleet.airline_type_rows(*_tables(spark, tables_dir), country="USA")


FLIGHT_AIRLINE_TYPE_ROWS_SQL = "WITH " + _US_TYPE_PAIRS + "SELECT airline, model FROM pairs"


def flights_per_origin_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight rows per country of the origin airport."""
    t = FlightTables(spark, tables_dir)
    return fleet.flights_per_origin_country(t.flights, t.airports)


FLIGHTS_PER_ORIGIN_COUNTRY_SQL = """
SELECT p.country, count(*) AS flights
FROM flights f JOIN airports p ON f.origin = p.airport_code
WHERE p.country IS NOT NULL GROUP BY 1
"""


def fleet_age_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier code: distinct aircraft flown and their mean build year."""
    t = FlightTables(spark, tables_dir)
    return fleet.fleet_age_per_carrier(t.flights, t.aircraft)


FLEET_AGE_PER_CARRIER_SQL = """
SELECT c.carrier_code, count(DISTINCT a.tail_number) AS tails, avg(CAST(a.year AS INTEGER)) AS mean_year
FROM (SELECT DISTINCT carrier_code, tail_number FROM flights
      WHERE carrier_code IS NOT NULL AND tail_number IS NOT NULL) c
JOIN (SELECT DISTINCT tail_number, year FROM aircraft WHERE regexp_full_match(year, '[0-9]{4}')) a
  ON c.tail_number = a.tail_number
GROUP BY 1
"""
