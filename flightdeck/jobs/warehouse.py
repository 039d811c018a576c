"""Jobs: tables built to be queried by others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.jobs.delays import CURRENT_FLIGHTS_CTE, FLIGHT_DELAYS_CTE
from flightdeck.plans import warehouse
from flightdeck.session import run_folder
from flightdeck.sources.tables import FlightTables


def flight_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each flight record with the period it was current."""
    return warehouse.flight_record_history(FlightTables(spark, tables_dir).flights)


_CONTENT = """carrier_code, flight_number, flight_date, origin, destination, tail_number,
  scheduled_departure, scheduled_arrival, actual_departure, actual_arrival, distance"""

FLIGHT_RECORD_HISTORY_SQL = f"""
WITH loads AS (
  SELECT * FROM flights QUALIFY row_number() OVER (
    PARTITION BY flight_id, loaded_at
    ORDER BY actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST,
      carrier_code DESC NULLS LAST, flight_number DESC NULLS LAST, flight_date DESC NULLS LAST,
      origin DESC NULLS LAST, destination DESC NULLS LAST, tail_number DESC NULLS LAST,
      scheduled_departure DESC NULLS LAST, scheduled_arrival DESC NULLS LAST, distance DESC NULLS LAST) = 1),
rows AS (SELECT *, row({_CONTENT})::VARCHAR AS content FROM loads),
versions AS (
  SELECT * FROM rows QUALIFY content IS DISTINCT FROM
    lag(content) OVER (PARTITION BY flight_id ORDER BY loaded_at))
SELECT flight_id, row_number() OVER w AS version, {_CONTENT},
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY flight_id ORDER BY loaded_at)
"""


def flight_fact_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One analysis-ready row per flight, written to a table partitioned by flight month.

    Flights without a date have a partition of their own.  Fails rather than
    replace a table already under ``output_dir``.
    """
    t = FlightTables(spark, tables_dir)
    facts = warehouse.flight_fact_table(t.flights, t.airlines, t.airports, t.aircraft)
    path = f"{output_dir or run_folder(spark, 'flight_fact_table')}/flight_facts"
    month = F.date_format("flight_date", "yyyy-MM")
    facts.withColumn("flight_month", month).write.partitionBy("flight_month").parquet(path)
    return spark.read.schema(facts.schema.add("flight_month", "string")).parquet(path).drop("flight_month")


FLIGHT_FACT_TABLE_SQL = "WITH " + CURRENT_FLIGHTS_CTE + ", " + FLIGHT_DELAYS_CTE.replace("FROM flights)", "FROM current_flights)") + """
, names AS (SELECT * FROM airlines QUALIFY row_number() OVER (
    PARTITION BY carrier_code ORDER BY name DESC NULLS LAST, country DESC NULLS LAST) = 1)
, ports AS (SELECT * FROM airports QUALIFY row_number() OVER (
    PARTITION BY airport_code
    ORDER BY name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST) = 1)
, tails AS (SELECT * FROM aircraft QUALIFY row_number() OVER (
    PARTITION BY tail_number
    ORDER BY owner_type DESC NULLS LAST, manufacturer DESC NULLS LAST, issue_date DESC NULLS LAST,
      model DESC NULLS LAST, status DESC NULLS LAST, aircraft_type DESC NULLS LAST,
      engine_type DESC NULLS LAST, year DESC NULLS LAST) = 1)
SELECT f.flight_id, f.flight_date, f.carrier_code, n.name AS airline, n.country AS airline_country,
       f.origin, o.country AS origin_country, f.destination, d.country AS destination_country,
       f.tail_number, t.manufacturer || ' ' || t.model AS aircraft_type,
       f.dep_delay AS departure_delay, f.arr_delay AS arrival_delay
FROM flight_delays f LEFT JOIN names n USING (carrier_code)
LEFT JOIN ports o ON f.origin = o.airport_code LEFT JOIN ports d ON f.destination = d.airport_code
LEFT JOIN tails t ON f.tail_number = t.tail_number
"""
