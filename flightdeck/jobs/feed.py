"""Jobs: loading the delivered flight files and merging them into the flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.jobs.delays import CURRENT_FLIGHTS_CTE
from flightdeck.plans import records
from flightdeck.schemas import FLIGHT_FILE_FIELDS
from flightdeck.session import run_folder
from flightdeck.sources import flight_files
from flightdeck.sources.incremental import IncrementalFlightLoader
from flightdeck.sources.tables import FlightTables

# DuckDB: delivered lines split into fields, with the first failing reason.
_LINES = """
cleaned AS (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM @SOURCE),
split AS (SELECT *, string_split(clean, ',') AS f FROM cleaned),
judged AS (
  SELECT *, CASE
      WHEN clean = '' THEN 'empty'
      WHEN len(f) < 12 THEN 'short'
      WHEN NOT regexp_full_match(f[1], '[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad_id'
      WHEN NOT regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(f[4] AS DATE) IS NULL THEN 'bad_date'
    END AS reason
  FROM split)
"""

# DuckDB: the typed flight fields of a loadable line.
_TYPED = """
CAST(f[1] AS BIGINT) AS flight_id, f[2] AS carrier_code,
CASE WHEN regexp_full_match(f[3], '[0-9]{1,9}') THEN CAST(f[3] AS INTEGER) END AS flight_number,
CAST(f[4] AS DATE) AS flight_date, f[5] AS origin, f[6] AS destination, f[7] AS tail_number,
f[8] AS scheduled_departure, f[9] AS scheduled_arrival, f[10] AS actual_departure,
f[11] AS actual_arrival,
CASE WHEN regexp_full_match(f[12], '[0-9]{1,9}') THEN CAST(f[12] AS INTEGER) END AS distance
"""

# DuckDB: data lines of the latest delivery of each file, repeats removed.
_LATEST = """
latest AS (SELECT file_name, max(received_at) AS received_at FROM flight_lines GROUP BY 1),
latest_lines AS (
  SELECT DISTINCT ON (l.file_name, l.received_at, l.line_no) l.*
  FROM flight_lines l JOIN latest USING (file_name, received_at) WHERE l.line_no <> 1),
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FlightTables(spark, tables_dir).flight_lines


def split_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line split into its comma-separated fields."""
    return flight_files.split_flight_lines(_lines(spark, tables_dir))


SPLIT_FLIGHT_LINES_SQL = """
SELECT file_name, line_no, received_at, CAST(len(f) AS INTEGER) AS n_fields, f AS fields
FROM (SELECT *, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f
      FROM flight_lines)
"""


def load_flight_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the latest deliveries into typed flight records, quarantining bad lines.

    Writes the flight table and the quarantine table (one pass, see
    ``sources.flight_files.ingest_flight_files``) under ``output_dir`` and
    returns the loaded flight table.  Writing fails rather than replace
    tables that already exist there.
    """
    out = output_dir or run_folder(spark, "load_flight_files")
    loaded, _ = flight_files.ingest_flight_files(spark, _lines(spark, tables_dir), out)
    return loaded


LOAD_FLIGHT_FILES_SQL = (
    "WITH " + _LATEST + _LINES.replace("@SOURCE", "latest_lines")
    + "SELECT file_name, line_no, " + _TYPED + " FROM judged WHERE reason IS NULL"
)


def quarantined_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the latest deliveries that cannot load, with the first reason."""
    return flight_files.quarantined_flight_lines(_lines(spark, tables_dir))


QUARANTINED_FLIGHT_LINES_SQL = (
    "WITH " + _LATEST + _LINES.replace("@SOURCE", "latest_lines")
    + "SELECT file_name, line_no, line, reason FROM judged WHERE reason IS NOT NULL"
)


def flight_file_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: distinct lines, loaded lines and failures by reason."""
    return flight_files.flight_file_load_summary(_lines(spark, tables_dir))


FLIGHT_FILE_LOAD_SUMMARY_SQL = (
    "WITH once AS (SELECT DISTINCT ON (file_name, received_at, line_no) * FROM flight_lines), "
    + _LINES.replace("@SOURCE", "once")
    + """
SELECT file_name, received_at, count(*) AS lines,
       count(*) FILTER (WHERE line_no <> 1 AND reason IS NULL) AS loaded,
       count(*) FILTER (WHERE line_no <> 1 AND reason = 'empty') AS empty,
       count(*) FILTER (WHERE line_no <> 1 AND reason = 'short') AS short,
       count(*) FILTER (WHERE line_no <> 1 AND reason = 'bad_id') AS bad_id,
       count(*) FILTER (WHERE line_no <> 1 AND reason = 'bad_date') AS bad_date
FROM judged GROUP BY 1, 2
"""
)


def upsert_flight_updates(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge loadable delivered lines into the flight table, newest record per flight id.

    The merged table (existing ids updated, new ids inserted) is written as
    a new table under ``output_dir`` and returned from storage; writing
    fails rather than replace a table already there.
    """
    t = FlightTables(spark, tables_dir)
    merged = records.upsert_flight_updates(t.flights, t.flight_lines)
    path = f"{output_dir or run_folder(spark, 'upsert_flight_updates')}/flights"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


UPSERT_FLIGHT_UPDATES_SQL = (
    "WITH " + _LINES.replace("@SOURCE", "flight_lines")
    + """
, loadable AS (SELECT file_name, line_no, received_at, """ + _TYPED + """ FROM judged
               WHERE reason IS NULL AND line_no <> 1)
, candidates AS (
  SELECT flight_id, carrier_code, flight_number, flight_date, origin, destination, tail_number,
         scheduled_departure, scheduled_arrival, actual_departure, actual_arrival, distance,
         loaded_at AS updated_at, 0 AS is_line, CAST(NULL AS VARCHAR) AS file_name,
         CAST(NULL AS INTEGER) AS line_no
  FROM flights
  UNION ALL
  SELECT flight_id, carrier_code, flight_number, flight_date, origin, destination, tail_number,
         scheduled_departure, scheduled_arrival, actual_departure, actual_arrival, distance,
         received_at, 1, file_name, line_no
  FROM loadable)
SELECT flight_id, carrier_code, flight_number, flight_date, origin, destination, tail_number,
       scheduled_departure, scheduled_arrival, actual_departure, actual_arrival, distance, updated_at
FROM candidates
QUALIFY row_number() OVER (
  PARTITION BY flight_id
  ORDER BY updated_at DESC NULLS LAST, is_line DESC, file_name DESC NULLS LAST, line_no DESC NULLS LAST,
           actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST,
           carrier_code DESC NULLS LAST, flight_number DESC NULLS LAST, flight_date DESC NULLS LAST,
           origin DESC NULLS LAST, destination DESC NULLS LAST, tail_number DESC NULLS LAST,
           scheduled_departure DESC NULLS LAST, scheduled_arrival DESC NULLS LAST,
           actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST,
           distance DESC NULLS LAST) = 1
"""
)


def incremental_flight_load_restart(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, deliveries_per_run: int | None = None
) -> DataFrame:
    """Load the deliveries of the feed that aren't loaded yet and return the flight table.

    Runs can stop at any point and be restarted with the same ``state_dir``;
    the final table equals a one-shot load (see ``sources.incremental``).
    """
    loader = IncrementalFlightLoader(
        spark, state_dir or run_folder(spark, "incremental_flight_load"), deliveries_per_run
    )
    loader.run_until_done(_lines(spark, tables_dir))
    return loader.loaded_table()


INCREMENTAL_FLIGHT_LOAD_RESTART_SQL = LOAD_FLIGHT_FILES_SQL


def feed_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after the flight dates the lines of each delivery arrived."""
    return flight_files.feed_delivery_lag(_lines(spark, tables_dir))


FEED_DELIVERY_LAG_SQL = (
    "WITH once AS (SELECT DISTINCT ON (file_name, received_at, line_no) * FROM flight_lines), "
    + _LINES.replace("@SOURCE", "once")
    + """
, lags AS (
  SELECT file_name, received_at, CASE WHEN line_no <> 1 AND reason IS NULL
    THEN floor(epoch(received_at))::BIGINT - epoch(TRY_CAST(f[4] AS DATE))::BIGINT END AS lag FROM judged)
SELECT file_name, received_at, count(lag) AS lines, min(lag) AS min_lag,
       quantile_disc(lag, 0.5) AS median_lag, quantile_disc(lag, 0.99) AS p99_lag, max(lag) AS max_lag
FROM lags GROUP BY 1, 2
"""
)


def flight_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered flight records that the flight table lacks or still holds with older values."""
    t = FlightTables(spark, tables_dir)
    return records.flight_load_reconciliation(t.flights, t.flight_lines)


FLIGHT_LOAD_RECONCILIATION_SQL = (
    "WITH " + CURRENT_FLIGHTS_CTE + ", " + _LINES.replace("@SOURCE", "flight_lines") + """
, newest AS (
  SELECT file_name, line_no, received_at, """ + _TYPED + """ FROM judged WHERE reason IS NULL AND line_no <> 1
  QUALIFY row_number() OVER (PARTITION BY CAST(f[1] AS BIGINT) ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1)
, compared AS (
  SELECT n.flight_id, n.file_name, n.line_no, c.flight_id IS NULL AS missing, c.loaded_at <= n.received_at AS older,
         list_filter([""" + ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in FLIGHT_FILE_FIELDS) + """],
                     lambda x: x IS NOT NULL) AS differing
  FROM newest n LEFT JOIN current_flights c ON c.flight_id = n.flight_id)
SELECT flight_id, file_name, line_no, CASE WHEN missing THEN 'missing' ELSE 'outdated' END AS status,
       CASE WHEN missing THEN [] ELSE differing END AS differing
FROM compared WHERE missing OR (older AND len(differing) > 0)
"""
)
