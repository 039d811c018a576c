"""Jobs: traffic volumes over airports, carriers, aircraft and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.jobs.delays import CURRENT_FLIGHTS_CTE, FLIGHT_DELAYS_CTE, _SECONDS
from flightdeck.plans import traffic
from flightdeck.sources.tables import FlightTables


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FlightTables(spark, tables_dir).flights


def busiest_origin_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten origin codes with the most flight rows."""
    return traffic.busiest_origin_airports(_flights(spark, tables_dir))


BUSIEST_ORIGIN_AIRPORTS_SQL = """
SELECT origin, count(*) AS flights FROM flights WHERE origin IS NOT NULL
GROUP BY origin ORDER BY flights DESC, origin LIMIT 10
"""


def carrier_top_origin_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier code, its three busiest origins with ranks."""
    return traffic.carrier_top_origin_airports(_flights(spark, tables_dir))


CARRIER_TOP_ORIGIN_AIRPORTS_SQL = """
SELECT carrier_code, CAST(rn AS INTEGER) AS rank, origin, flights FROM (
  SELECT carrier_code, origin, count(*) AS flights,
         row_number() OVER (PARTITION BY carrier_code ORDER BY count(*) DESC, origin) AS rn
  FROM flights WHERE carrier_code IS NOT NULL AND origin IS NOT NULL GROUP BY 1, 2)
WHERE rn <= 3
"""


def carrier_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier code: distinct routes, distinct origins and flight rows."""
    return traffic.carrier_route_counts(_flights(spark, tables_dir))


CARRIER_ROUTE_COUNTS_SQL = """
SELECT carrier_code, count(*) AS routes, count(DISTINCT origin) AS origins, sum(n)::BIGINT AS flights
FROM (SELECT carrier_code, origin, destination, count(*) AS n FROM flights
      WHERE carrier_code IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
      GROUP BY 1, 2, 3)
GROUP BY 1
"""


def cancellation_rate_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier code: the share of rows with an empty actual departure."""
    return traffic.cancellation_rate_per_carrier(_flights(spark, tables_dir))


CANCELLATION_RATE_PER_CARRIER_SQL = """
SELECT carrier_code, count(*) AS flights, count(*) FILTER (WHERE actual_departure = '') AS cancelled,
       (count(*) FILTER (WHERE actual_departure = '')) / count(*) AS rate
FROM flights WHERE carrier_code IS NOT NULL AND actual_departure IS NOT NULL GROUP BY 1
"""


def cumulative_monthly_flights_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight rows per carrier and month with a running total."""
    return traffic.cumulative_monthly_flights_per_carrier(_flights(spark, tables_dir))


CUMULATIVE_MONTHLY_FLIGHTS_PER_CARRIER_SQL = """
SELECT carrier_code, month, flights,
       sum(flights) OVER (PARTITION BY carrier_code ORDER BY month ROWS UNBOUNDED PRECEDING)::BIGINT AS running
FROM (SELECT carrier_code, CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS flights
      FROM flights WHERE carrier_code IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2)
"""

# DuckDB: late departures per carrier day with any row.
_DAILY_LATE = """
, daily AS (
  SELECT carrier_code, flight_date, count(*) FILTER (WHERE dep_delay > 0) AS late
  FROM flight_delays WHERE carrier_code IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2)
"""


def daily_late_flights_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and calendar day: late departures and their trailing 7-day mean."""
    return traffic.daily_late_flights_moving_average(_flights(spark, tables_dir))


DAILY_LATE_FLIGHTS_MOVING_AVERAGE_SQL = "WITH " + FLIGHT_DELAYS_CTE + _DAILY_LATE + """
, span AS (SELECT carrier_code, min(flight_date) AS lo, max(flight_date) AS hi FROM daily GROUP BY 1)
, days AS (
  SELECT carrier_code, CAST(unnest(range(lo::TIMESTAMP, hi::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS flight_date
  FROM span)
SELECT d.carrier_code, d.flight_date, coalesce(x.late, 0) AS late,
       avg(coalesce(x.late, 0)) OVER (PARTITION BY d.carrier_code ORDER BY d.flight_date
                                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg7
FROM days d LEFT JOIN daily x ON d.carrier_code = x.carrier_code AND d.flight_date = x.flight_date
"""


def carrier_on_time_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: the longest run of days without a departure 15 or more minutes late."""
    return traffic.carrier_on_time_streaks(_flights(spark, tables_dir))


CARRIER_ON_TIME_STREAKS_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
, daily AS (
  SELECT carrier_code, flight_date, count(*) FILTER (WHERE dep_delay >= 15) AS bad
  FROM flight_delays WHERE carrier_code IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2)
, span AS (SELECT carrier_code, min(flight_date) AS lo, max(flight_date) AS hi FROM daily GROUP BY 1)
, days AS (
  SELECT carrier_code, lo,
         CAST(unnest(range(lo::TIMESTAMP, hi::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS flight_date
  FROM span)
, clean AS (
  SELECT d.carrier_code, d.flight_date, d.flight_date - d.lo AS day
  FROM days d LEFT JOIN daily x ON d.carrier_code = x.carrier_code AND d.flight_date = x.flight_date
  WHERE coalesce(x.bad, 0) = 0)
, runs AS (
  SELECT carrier_code, day - row_number() OVER (PARTITION BY carrier_code ORDER BY day) AS island,
         flight_date FROM clean)
, islands AS (
  SELECT carrier_code, count(*) AS length, min(flight_date) AS streak_start, max(flight_date) AS streak_end
  FROM runs GROUP BY carrier_code, island)
, best AS (
  SELECT * FROM islands
  QUALIFY row_number() OVER (PARTITION BY carrier_code ORDER BY length DESC, streak_start) = 1)
SELECT c.carrier_code, coalesce(b.length, 0) AS longest_streak, b.streak_start, b.streak_end
FROM (SELECT DISTINCT carrier_code FROM daily) c LEFT JOIN best b ON c.carrier_code = b.carrier_code
"""


def carrier_daily_late_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier days with far more late departures than the carrier's usual day."""
    return traffic.carrier_daily_late_anomalies(_flights(spark, tables_dir))


CARRIER_DAILY_LATE_ANOMALIES_SQL = "WITH " + FLIGHT_DELAYS_CTE + _DAILY_LATE + """
, scored AS (
  SELECT carrier_code, flight_date, late,
         avg(late) OVER (PARTITION BY carrier_code) AS mean,
         stddev_pop(late) OVER (PARTITION BY carrier_code) AS sd
  FROM daily)
SELECT * FROM scored WHERE sd > 0 AND late > mean + 3 * sd
"""


def tail_daily_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flight ids per aircraft and day."""
    return traffic.tail_daily_utilisation(_flights(spark, tables_dir))


TAIL_DAILY_UTILISATION_SQL = """
SELECT tail_number, flight_date, count(DISTINCT flight_id) AS flights
FROM flights WHERE tail_number IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2
"""


def tail_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last flight date and active days of every tail number."""
    return traffic.tail_first_last_seen(_flights(spark, tables_dir))


TAIL_FIRST_LAST_SEEN_SQL = """
SELECT tail_number, min(flight_date) AS first_date, max(flight_date) AS last_date,
       count(DISTINCT flight_date) AS active_days
FROM flights WHERE tail_number IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1
"""


def tail_turnaround_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled ground time between consecutive flights of an aircraft on one day."""
    return traffic.tail_turnaround_gaps(_flights(spark, tables_dir))


TAIL_TURNAROUND_GAPS_SQL = "WITH " + CURRENT_FLIGHTS_CTE + """
, legs AS (
  SELECT flight_id, tail_number, flight_date,
         """ + _SECONDS.replace("@", "scheduled_departure") + """ AS dep_s,
         """ + _SECONDS.replace("@", "scheduled_arrival") + """ AS arr_s
  FROM current_flights
  WHERE tail_number IS NOT NULL AND tail_number <> '' AND flight_date IS NOT NULL)
, ordered AS (
  SELECT flight_id, dep_s,
         lag(flight_id) OVER w AS previous_flight_id, lag(arr_s) OVER w AS prev_arr_s
  FROM legs WHERE dep_s IS NOT NULL AND arr_s IS NOT NULL
  WINDOW w AS (PARTITION BY tail_number, flight_date ORDER BY dep_s, flight_id))
SELECT flight_id, previous_flight_id, (dep_s - prev_arr_s) // 60 AS gap_minutes
FROM ordered WHERE previous_flight_id IS NOT NULL
"""


def aircraft_needed_per_carrier_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest aircraft each carrier's schedule of a day needs, and when."""
    return traffic.aircraft_needed_per_carrier_day(_flights(spark, tables_dir))


AIRCRAFT_NEEDED_PER_CARRIER_DAY_SQL = "WITH " + CURRENT_FLIGHTS_CTE + """
, times AS (
  SELECT carrier_code, flight_date,
         """ + _SECONDS.replace("@", "scheduled_departure") + """ AS a,
         """ + _SECONDS.replace("@", "scheduled_arrival") + """ AS b
  FROM current_flights WHERE carrier_code IS NOT NULL AND flight_date IS NOT NULL)
, flown AS (
  SELECT carrier_code, epoch(flight_date)::BIGINT + a AS a,
         epoch(flight_date)::BIGINT + CASE WHEN b < a THEN b + 86400 * ((a - b + 86399) // 86400) ELSE b END AS b
  FROM times WHERE a IS NOT NULL AND b IS NOT NULL)
, days AS (
  SELECT carrier_code, unnest(range(a // 86400, (b - 1) // 86400 + 1)) AS day, a, b FROM flown WHERE b > a)
, moments AS (SELECT DISTINCT carrier_code, day, greatest(a, day * 86400) AS moment FROM days)
, counts AS (
  SELECT m.carrier_code, m.day, m.moment, count(*) AS aircraft
  FROM moments m JOIN days d ON m.carrier_code = d.carrier_code AND m.day = d.day AND d.a <= m.moment AND m.moment < d.b
  GROUP BY 1, 2, 3)
SELECT carrier_code, DATE '1970-01-01' + day::INTEGER AS day, aircraft, (moment - day * 86400)::INTEGER AS peak_second
FROM counts QUALIFY row_number() OVER (PARTITION BY carrier_code, day ORDER BY aircraft DESC, moment) = 1
"""


def knock_on_delays_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late departures per carrier, and the delay that late arrivals of the same aircraft handed on."""
    return traffic.knock_on_delays_per_carrier(_flights(spark, tables_dir))


KNOCK_ON_DELAYS_PER_CARRIER_SQL = (
    "WITH " + CURRENT_FLIGHTS_CTE + ", " + FLIGHT_DELAYS_CTE.replace("FROM flights)", "FROM current_flights)") + """
, legs AS (
  SELECT *, lag(arr_delay) OVER (PARTITION BY tail_number, flight_date ORDER BY sched_dep_s, flight_id) AS before
  FROM flight_delays
  WHERE carrier_code IS NOT NULL AND flight_date IS NOT NULL AND tail_number <> ''
    AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL)
SELECT carrier_code, count(*) AS late_flights, sum(dep_delay)::BIGINT AS late_minutes,
       count(*) FILTER (WHERE before > 0) AS knock_on_flights,
       coalesce(sum(least(dep_delay, before)) FILTER (WHERE before > 0), 0)::BIGINT AS knock_on_minutes
FROM legs WHERE dep_delay > 0 GROUP BY 1
"""
)
