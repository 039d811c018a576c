"""Jobs: what the schedule allows, and what one aircraft's flights say about the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.jobs.delays import _SECONDS, CURRENT_FLIGHTS_CTE
from flightdeck.plans import rotations, schedules
from flightdeck.sources.tables import FlightTables

# DuckDB: current records with all four times in seconds, a (departure) and b (arrival, moved to a later day where needed).
TIMED_FLIGHTS_CTE = (
    "WITH RECURSIVE " + CURRENT_FLIGHTS_CTE + """
, seconds AS (
  SELECT *, """ + _SECONDS.replace("@", "scheduled_departure") + " AS a, " + _SECONDS.replace("@", "scheduled_arrival") + """ AS c,
         """ + _SECONDS.replace("@", "actual_departure") + " AS d, " + _SECONDS.replace("@", "actual_arrival") + """ AS e
  FROM current_flights WHERE flight_date IS NOT NULL)
, timed AS (SELECT *, CASE WHEN c < a THEN c + 86400 * ((a - c + 86399) // 86400) WHEN a IS NOT NULL THEN c END AS b FROM seconds)
"""
)


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FlightTables(spark, tables_dir).flights


def earliest_arrivals_from_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how early each airport can be reached from the busiest origin."""
    return schedules.earliest_arrivals_from_hub(_flights(spark, tables_dir))


EARLIEST_ARRIVALS_FROM_HUB_SQL = TIMED_FLIGHTS_CTE + """
, legs AS (SELECT flight_date, origin, destination, a, b FROM timed WHERE b IS NOT NULL AND origin <> '' AND destination <> '')
, hub AS (SELECT origin AS hub FROM legs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
, reached AS (
  SELECT flight_date, destination AS airport, b FROM legs, hub WHERE origin = hub
  UNION
  SELECT l.flight_date, l.destination, l.b
  FROM reached r JOIN legs l ON l.flight_date = r.flight_date AND l.origin = r.airport AND l.a >= r.b + 2700)
SELECT flight_date, airport, min(b) AS arrival_second FROM reached, hub WHERE airport <> hub GROUP BY 1, 2
"""


def aircraft_needed_with_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest aircraft each carrier needs if none ever moves without a flight."""
    return schedules.aircraft_needed_with_continuity(_flights(spark, tables_dir))


AIRCRAFT_NEEDED_WITH_CONTINUITY_SQL = TIMED_FLIGHTS_CTE + """
, legs AS (
  SELECT carrier_code, origin, destination, epoch(flight_date)::BIGINT + a AS a, epoch(flight_date)::BIGINT + b AS b
  FROM timed WHERE b IS NOT NULL AND carrier_code IS NOT NULL AND origin <> '' AND destination <> '')
, moves AS (
  SELECT carrier_code, origin AS airport, a AS second, 0 AS landed FROM legs
  UNION ALL SELECT carrier_code, destination, b, 1 FROM legs)
, missing AS (
  SELECT *, sum(1 - 2 * landed) OVER (PARTITION BY carrier_code, airport ORDER BY second, landed) AS missing FROM moves)
, needed AS (SELECT carrier_code, airport, greatest(0, max(missing)) AS aircraft FROM missing GROUP BY 1, 2)
SELECT carrier_code, (SELECT count(*) FROM legs l WHERE l.carrier_code = n.carrier_code) AS flights, sum(aircraft)::BIGINT AS aircraft
FROM needed n GROUP BY 1
"""


def root_delay_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight where every late departure's chain of delays began."""
    return rotations.root_delay_attribution(_flights(spark, tables_dir))


ROOT_DELAY_ATTRIBUTION_SQL = TIMED_FLIGHTS_CTE + """
, legs AS (
  SELECT flight_id, (d - a) // 60 > 0 AS left_late,
         row_number() OVER aircraft AS place, tail_number,
         coalesce(lag((e - c) // 60 > 0) OVER aircraft, false) AS handed_on
  FROM timed WHERE tail_number <> '' AND a IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL AND e IS NOT NULL
  WINDOW aircraft AS (PARTITION BY tail_number ORDER BY flight_date, a, flight_id))
, chains AS (
  SELECT flight_id, left_late, place, tail_number,
         max(CASE WHEN NOT (left_late AND handed_on) THEN place END) OVER (PARTITION BY tail_number ORDER BY place) AS root
  FROM legs)
SELECT c.flight_id, r.flight_id AS root_flight_id, c.place - c.root AS steps
FROM chains c JOIN chains r ON r.tail_number = c.tail_number AND r.place = c.root WHERE c.left_late
"""


def overlapping_aircraft_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights scheduled while their aircraft is due to be on another flight."""
    return schedules.overlapping_aircraft_schedules(_flights(spark, tables_dir))


# Every pair behind the report, which itself shows any one of a flight's pairs.
OVERLAPPING_FLIGHT_PAIRS_SQL = TIMED_FLIGHTS_CTE + """
, legs AS (
  SELECT flight_id, tail_number, epoch(flight_date)::BIGINT + a AS a, epoch(flight_date)::BIGINT + b AS b
  FROM timed WHERE b > a AND tail_number <> '')
SELECT x.flight_id, x.tail_number, y.flight_id
FROM legs x JOIN legs y ON x.tail_number = y.tail_number AND x.flight_id <> y.flight_id AND x.a < y.b AND y.a < x.b
"""


def delay_known_at_departure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aircraft's latest arrival delay that was known when each flight was due to leave."""
    return rotations.delay_known_at_departure(_flights(spark, tables_dir))


DELAY_KNOWN_AT_DEPARTURE_SQL = TIMED_FLIGHTS_CTE + """
, asked AS (SELECT flight_id, tail_number, flight_date + to_seconds(a) AS at FROM timed WHERE tail_number <> '' AND a IS NOT NULL)
, every AS (
  SELECT flight_id, tail_number, flight_date, loaded_at,
         """ + _SECONDS.replace("@", "scheduled_departure") + " AS a, " + _SECONDS.replace("@", "scheduled_arrival") + """ AS c,
         """ + _SECONDS.replace("@", "actual_arrival") + """ AS e
  FROM flights WHERE flight_date IS NOT NULL AND tail_number <> '')
, known AS (
  SELECT *, flight_date + to_seconds(CASE WHEN c < a THEN c + 86400 * ((a - c + 86399) // 86400) ELSE c END) AS arrival,
         (e - c) // 60 AS delay
  FROM every WHERE a IS NOT NULL AND c IS NOT NULL AND e IS NOT NULL)
SELECT a.flight_id, k.flight_id AS known_flight_id, k.delay AS known_delay
FROM asked a LEFT JOIN known k ON k.tail_number = a.tail_number AND k.arrival < a.at AND k.loaded_at < a.at
QUALIFY row_number() OVER (PARTITION BY a.flight_id ORDER BY k.arrival DESC NULLS LAST, k.loaded_at DESC, k.flight_id DESC, k.delay DESC) = 1
"""


def frequent_aircraft_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport sequences that many aircraft fly on many days."""
    return rotations.frequent_aircraft_rotations(_flights(spark, tables_dir))


FREQUENT_AIRCRAFT_ROTATIONS_SQL = TIMED_FLIGHTS_CTE + """
, legs AS (
  SELECT *, row_number() OVER (PARTITION BY tail_number ORDER BY flight_date, a, flight_id) AS place
  FROM timed WHERE a IS NOT NULL AND origin <> '' AND destination <> '' AND tail_number <> '' AND actual_departure <> '')
, runs AS (
  SELECT tail_number, flight_date, place, [origin, destination] AS airports FROM legs
  UNION ALL
  SELECT r.tail_number, r.flight_date, l.place, list_append(r.airports, l.destination)
  FROM runs r JOIN legs l ON l.tail_number = r.tail_number AND l.place = r.place + 1 AND l.origin = r.airports[-1])
SELECT airports, count(DISTINCT tail_number) AS aircraft, count(DISTINCT flight_date) AS days, count(*) AS runs
FROM runs WHERE len(airports) > 2 GROUP BY 1 HAVING aircraft >= 5 AND days >= 5
"""


def missed_connections_per_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many scheduled passenger connections each airport offers, and how many the actual times broke."""
    return schedules.missed_connections_per_airport(_flights(spark, tables_dir))


MISSED_CONNECTIONS_PER_AIRPORT_SQL = TIMED_FLIGHTS_CTE + """
, legs AS (
  SELECT carrier_code, origin, destination, epoch(flight_date)::BIGINT + a AS a, epoch(flight_date)::BIGINT + b AS b,
         d - a AS left_late, e - b AS arrived_late
  FROM timed WHERE b IS NOT NULL AND d IS NOT NULL AND e IS NOT NULL AND carrier_code IS NOT NULL AND origin <> '' AND destination <> '')
, near AS (
  SELECT *, left_late - 86400 * ceil((left_late - 43200) / 86400)::BIGINT AS x,
         arrived_late - 86400 * ceil((arrived_late - 43200) / 86400)::BIGINT AS y
  FROM legs)
SELECT i.carrier_code, i.destination AS airport, count(*) AS connections,
       count(*) FILTER (WHERE (o.a + o.x) - (i.b + i.y) < 2700) AS missed
FROM near i JOIN near o
  ON o.carrier_code = i.carrier_code AND o.origin = i.destination AND o.destination <> i.origin AND o.a - i.b BETWEEN 2700 AND 14400
GROUP BY 1, 2
"""
