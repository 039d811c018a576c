"""Jobs: punctuality and delay statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.plans import delays
from flightdeck.session import checkpointed, run_folder
from flightdeck.sources.sinks import numbered_lines, write_delimited, write_lines
from flightdeck.sources.tables import FlightTables

# DuckDB expression for the seconds after midnight of a lenient H:M:S time.
_CLOCK = "^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
_SECONDS = (
    "(CASE WHEN length(@) > 3 THEN"
    " TRY_CAST(regexp_extract(@, '" + _CLOCK + "', 1) AS BIGINT) * 3600"
    " + TRY_CAST(regexp_extract(@, '" + _CLOCK + "', 2) AS BIGINT) * 60"
    " + TRY_CAST(regexp_extract(@, '" + _CLOCK + "', 3) AS BIGINT) END)"
)

# DuckDB: flights with departure and arrival delays in whole minutes.
FLIGHT_DELAYS_CTE = f"""
flight_seconds AS (
  SELECT *,
    {_SECONDS.replace('@', 'scheduled_departure')} AS sched_dep_s,
    {_SECONDS.replace('@', 'actual_departure')} AS act_dep_s,
    {_SECONDS.replace('@', 'scheduled_arrival')} AS sched_arr_s,
    {_SECONDS.replace('@', 'actual_arrival')} AS act_arr_s
  FROM flights),
flight_delays AS (
  SELECT *, (act_dep_s - sched_dep_s) // 60 AS dep_delay,
         (act_arr_s - sched_arr_s) // 60 AS arr_delay
  FROM flight_seconds)
"""

# DuckDB: the current record of every flight id.
CURRENT_FLIGHTS_CTE = """
current_flights AS (
  SELECT * FROM flights
  QUALIFY row_number() OVER (
    PARTITION BY flight_id
    ORDER BY loaded_at DESC NULLS LAST, actual_departure DESC NULLS LAST,
             actual_arrival DESC NULLS LAST, flight_id DESC NULLS LAST,
             carrier_code DESC NULLS LAST, flight_number DESC NULLS LAST,
             flight_date DESC NULLS LAST, origin DESC NULLS LAST,
             destination DESC NULLS LAST, tail_number DESC NULLS LAST,
             scheduled_departure DESC NULLS LAST, scheduled_arrival DESC NULLS LAST,
             actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST,
             distance DESC NULLS LAST, loaded_at DESC NULLS LAST) = 1)
"""

# DuckDB: per airline name of the US, statistics of departure delays > 0.
_US_STATS_BODY = """
SELECT l.name, count(*) AS "count", CAST(sum(f.dep_delay) // count(*) AS BIGINT) AS average,
       min(f.dep_delay) AS "min", max(f.dep_delay) AS "max"
FROM flight_delays f JOIN airlines l ON f.carrier_code = l.carrier_code
WHERE l.name IS NOT NULL AND l.country = 'United States' AND f.dep_delay > 0
GROUP BY l.name
"""


def us_airline_delay_stats(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, country: str = "United States"
) -> DataFrame:
    """Per US airline name: count, integer average, min and max departure delay.

    Late means at least one whole minute; rows are in name order.  The result is checkpointed once,
    written as one tab-separated file in name order (no header) under
    ``<output_dir>/us_airline_delay_stats`` and returned.  ``output_dir``
    defaults to a new folder for this run; an existing report is never
    replaced.
    """
    t = FlightTables(spark, tables_dir)
    result = delays.airline_delay_stats(t.flights, t.airlines, country).orderBy("name").transform(checkpointed)
    out = output_dir or run_folder(spark, "us_airline_delay_stats")
    write_delimited(result, f"{out}/us_airline_delay_stats", "\t", F.col("name"))
    return result


US_AIRLINE_DELAY_STATS_SQL = "WITH " + FLIGHT_DELAYS_CTE + _US_STATS_BODY


def us_delay_report_file_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The numbered text lines of the US delay report file, which is also written.

    One line per airline name in binary name order: name, count, average,
    min, max joined by tabs.
    """
    t = FlightTables(spark, tables_dir)
    stats = delays.airline_delay_stats(t.flights, t.airlines)
    lines = numbered_lines(stats, "\t", F.col("name")).transform(checkpointed)
    out = output_dir or run_folder(spark, "us_delay_report_file_lines")
    write_lines(lines, f"{out}/us_airline_delay_stats")
    return lines


US_DELAY_REPORT_FILE_LINES_SQL = (
    "WITH " + FLIGHT_DELAYS_CTE + ", stats AS (" + _US_STATS_BODY + ")"
    + """
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS line_no,
       name || chr(9) || "count" || chr(9) || average || chr(9) || "min" || chr(9) || "max" AS line
FROM stats
"""
)


def us_airline_arrival_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The US airline delay report measured on arrival times."""
    t = FlightTables(spark, tables_dir)
    return delays.airline_delay_stats(t.flights, t.airlines, times=delays.ARRIVAL)


US_AIRLINE_ARRIVAL_DELAY_STATS_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT l.name, count(*) AS "count", CAST(sum(f.arr_delay) // count(*) AS BIGINT) AS average,
       min(f.arr_delay) AS "min", max(f.arr_delay) AS "max"
FROM flight_delays f JOIN airlines l ON f.carrier_code = l.carrier_code
WHERE l.name IS NOT NULL AND l.country = 'United States' AND f.arr_delay > 0
GROUP BY l.name
"""


def us_airline_delay_stats_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The US airline delay report over the current record of each flight id."""
    t = FlightTables(spark, tables_dir)
    return delays.airline_delay_stats(delays.current_flights(t.flights), t.airlines)


US_AIRLINE_DELAY_STATS_CURRENT_SQL = (
    "WITH "
    + CURRENT_FLIGHTS_CTE
    + ","
    + FLIGHT_DELAYS_CTE.replace("FROM flights)", "FROM current_flights)")
    + _US_STATS_BODY
)


def airline_delay_stats_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay statistics per (airline country, airline name) for every country."""
    t = FlightTables(spark, tables_dir)
    return delays.airline_delay_stats_by_country(t.flights, t.airlines)


AIRLINE_DELAY_STATS_BY_COUNTRY_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT l.country, l.name, count(*) AS "count", CAST(sum(f.dep_delay) // count(*) AS BIGINT) AS average,
       min(f.dep_delay) AS "min", max(f.dep_delay) AS "max"
FROM flight_delays f JOIN airlines l ON f.carrier_code = l.carrier_code
WHERE l.name IS NOT NULL AND l.country IS NOT NULL AND f.dep_delay > 0
GROUP BY l.country, l.name
"""


def airline_delay_rank_within_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines ranked within their country by average late-departure delay."""
    t = FlightTables(spark, tables_dir)
    return delays.airline_delay_rank_within_country(t.flights, t.airlines)


AIRLINE_DELAY_RANK_WITHIN_COUNTRY_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
, stats AS (
  SELECT l.country, l.name, CAST(sum(f.dep_delay) // count(*) AS BIGINT) AS average, count(*) AS "count"
  FROM flight_delays f JOIN airlines l ON f.carrier_code = l.carrier_code
  WHERE l.name IS NOT NULL AND l.country IS NOT NULL AND f.dep_delay > 0
  GROUP BY l.country, l.name)
SELECT country, name, average, "count",
       CAST(dense_rank() OVER (PARTITION BY country ORDER BY average DESC) AS INTEGER) AS rank
FROM stats
"""


def us_late_flight_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (airline name, delay) row per late departure of a US airline, unaggregated."""
    t = FlightTables(spark, tables_dir)
    return delays.late_pairs(t.flights, t.airlines)


US_LATE_FLIGHT_PAIRS_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT l.name, f.dep_delay AS delay
FROM flight_delays f JOIN airlines l ON f.carrier_code = l.carrier_code
WHERE l.name IS NOT NULL AND l.country = 'United States' AND f.dep_delay > 0
"""


def late_share_per_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline name: timed departures, late ones and the late share."""
    t = FlightTables(spark, tables_dir)
    return delays.late_share_per_airline(t.flights, t.airlines)


LATE_SHARE_PER_AIRLINE_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT l.name, count(*) AS timed, count(*) FILTER (WHERE f.dep_delay > 0) AS late,
       (count(*) FILTER (WHERE f.dep_delay > 0)) / count(*) AS late_share
FROM flight_delays f JOIN airlines l ON f.carrier_code = l.carrier_code
WHERE l.name IS NOT NULL AND f.dep_delay IS NOT NULL
GROUP BY l.name
"""


def flight_delay_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight row: departure times as seconds after midnight and the delay."""
    return delays.flight_delay_minutes(FlightTables(spark, tables_dir).flights)


FLIGHT_DELAY_MINUTES_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT flight_id, sched_dep_s AS scheduled_s, act_dep_s AS actual_s, dep_delay AS delay_minutes
FROM flight_delays
"""


def flight_delay_with_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight row: the departure delay, ``-1`` when a time is empty."""
    return delays.flight_delay_with_sentinel(FlightTables(spark, tables_dir).flights)


FLIGHT_DELAY_WITH_SENTINEL_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT flight_id, carrier_code, scheduled_departure, actual_departure,
       CASE WHEN scheduled_departure = '' OR actual_departure = '' THEN -1 ELSE dep_delay END AS delay
FROM flight_delays
WHERE carrier_code IS NOT NULL AND scheduled_departure IS NOT NULL AND actual_departure IS NOT NULL
"""


def monthly_carrier_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier code and month: count, integer average, min and max late delay."""
    return delays.monthly_carrier_delay_stats(FlightTables(spark, tables_dir).flights)


MONTHLY_CARRIER_DELAY_STATS_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT carrier_code, CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS "count",
       CAST(sum(dep_delay) // count(*) AS BIGINT) AS average, min(dep_delay) AS "min", max(dep_delay) AS "max"
FROM flight_delays
WHERE carrier_code IS NOT NULL AND flight_date IS NOT NULL AND dep_delay > 0
GROUP BY 1, 2
"""


def delay_histogram_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier code: departures in each fixed delay band."""
    return delays.delay_histogram_per_carrier(FlightTables(spark, tables_dir).flights)


DELAY_HISTOGRAM_PER_CARRIER_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT carrier_code,
       CASE WHEN dep_delay <= 0 THEN 'early_or_on_time' WHEN dep_delay < 15 THEN '1_14'
            WHEN dep_delay < 60 THEN '15_59' WHEN dep_delay < 180 THEN '60_179'
            ELSE '180_plus' END AS band,
       count(*) AS flights
FROM flight_delays
WHERE carrier_code IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY 1, 2
"""


def delay_stats_per_origin_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin: flights, timed, late, mean and maximum departure delay."""
    return delays.delay_stats_per_origin_airport(FlightTables(spark, tables_dir).flights)


DELAY_STATS_PER_ORIGIN_AIRPORT_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT origin, count(*) AS flights, count(dep_delay) AS timed,
       count(*) FILTER (WHERE dep_delay > 0) AS late, avg(dep_delay) AS mean_delay,
       max(dep_delay) AS max_delay
FROM flight_delays WHERE origin IS NOT NULL GROUP BY origin
"""


def arrival_stats_per_destination_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination: flights, timed, late, mean and maximum arrival delay."""
    return delays.arrival_stats_per_destination_airport(FlightTables(spark, tables_dir).flights)


ARRIVAL_STATS_PER_DESTINATION_AIRPORT_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT destination, count(*) AS flights, count(arr_delay) AS timed,
       count(*) FILTER (WHERE arr_delay > 0) AS late, avg(arr_delay) AS mean_delay,
       max(arr_delay) AS max_delay
FROM flight_delays WHERE destination IS NOT NULL GROUP BY destination
"""


def delay_stats_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (origin, destination): flights, late flights and mean departure delay."""
    return delays.delay_stats_per_route(FlightTables(spark, tables_dir).flights)


DELAY_STATS_PER_ROUTE_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT origin, destination, count(*) AS flights,
       count(*) FILTER (WHERE dep_delay > 0) AS late, avg(dep_delay) AS mean_delay
FROM flight_delays WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination
"""


def delay_stats_per_distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distance band: flights, timed, late and mean departure delay."""
    return delays.delay_stats_per_distance_band(FlightTables(spark, tables_dir).flights)


DELAY_STATS_PER_DISTANCE_BAND_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT CASE WHEN distance < 500 THEN 'under_500' WHEN distance < 1000 THEN '500_999'
            WHEN distance < 2000 THEN '1000_1999' ELSE '2000_plus' END AS band,
       count(*) AS flights, count(dep_delay) AS timed,
       count(*) FILTER (WHERE dep_delay > 0) AS late, avg(dep_delay) AS mean_delay
FROM flight_delays WHERE distance IS NOT NULL GROUP BY 1
"""


def delay_stats_per_aircraft_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aircraft type label: statistics of late departure delays."""
    t = FlightTables(spark, tables_dir)
    return delays.delay_stats_per_aircraft_type(t.flights, t.aircraft)


DELAY_STATS_PER_AIRCRAFT_TYPE_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT a.manufacturer || ' ' || a.model AS model, count(*) AS "count",
       CAST(sum(f.dep_delay) // count(*) AS BIGINT) AS average,
       min(f.dep_delay) AS "min", max(f.dep_delay) AS "max"
FROM flight_delays f JOIN aircraft a ON f.tail_number = a.tail_number
WHERE a.manufacturer IS NOT NULL AND a.model IS NOT NULL AND f.dep_delay > 0
GROUP BY 1
"""


def midnight_wrap_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight rows whose departure delay exceeds half a day either way."""
    return delays.midnight_wrap_suspects(FlightTables(spark, tables_dir).flights)


MIDNIGHT_WRAP_SUSPECTS_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
SELECT flight_id, dep_delay AS delay,
       CASE WHEN dep_delay < -720 THEN dep_delay + 1440 ELSE dep_delay - 1440 END AS corrected_delay
FROM flight_delays WHERE dep_delay < -720 OR dep_delay > 720
"""


def hourly_departures_per_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled departures per origin and hour of day."""
    return delays.hourly_departures_per_origin(FlightTables(spark, tables_dir).flights)


HOURLY_DEPARTURES_PER_ORIGIN_SQL = """
SELECT origin, CAST(regexp_extract(scheduled_departure, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 1) AS INTEGER) AS hour,
       count(*) AS flights
FROM flights
WHERE origin IS NOT NULL AND length(scheduled_departure) > 3
  AND regexp_matches(scheduled_departure, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})')
GROUP BY 1, 2
"""
