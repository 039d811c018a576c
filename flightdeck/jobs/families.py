"""Jobs: most-flown aircraft model families and makers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.plans import families
from flightdeck.session import checkpointed, run_folder
from flightdeck.sources.sinks import numbered_lines, write_delimited, write_lines
from flightdeck.sources.tables import FlightTables


def top_cessna_families(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """The three Cessna model families with the most flights, written as a CSV report.

    Aircraft need maker ``CESSNA`` exactly, a model and a valid integer
    build year.  The result is checkpointed once, then written to
    ``<output_dir>/top_cessna_families`` (comma-separated, no header) and
    returned.  ``output_dir`` defaults to a new folder for this run; an
    existing report is never replaced.
    """
    t = FlightTables(spark, tables_dir)
    result = families.top_families(t.flights, t.aircraft, "CESSNA", k, require_year=True)
    result = result.transform(checkpointed)
    out = output_dir or run_folder(spark, "top_cessna_families")
    write_delimited(result, f"{out}/top_cessna_families", ",", F.col("flights").desc(), F.col("model"))
    return result


TOP_CESSNA_FAMILIES_SQL = """
SELECT left('Cessna ' || a.model, 10) AS model, count(*) AS flights
FROM flights f JOIN aircraft a ON f.tail_number = a.tail_number
WHERE a.manufacturer = 'CESSNA' AND a.model IS NOT NULL
  AND regexp_full_match(a.year, '-?[0-9]+')
GROUP BY 1 ORDER BY flights DESC, model LIMIT 3
"""


def top_cessna_families_file_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """The numbered lines of the comma-separated Cessna family report, which is also written.

    One line ``<family>,<flights>`` per kept family, most flights first,
    ties by family name.
    """
    t = FlightTables(spark, tables_dir)
    result = families.top_families(t.flights, t.aircraft, "CESSNA", k, require_year=True)
    lines = numbered_lines(result, ",", F.col("flights").desc(), F.col("model")).transform(checkpointed)
    out = output_dir or run_folder(spark, "top_cessna_families_file_lines")
    write_lines(lines, f"{out}/top_cessna_families")
    return lines


TOP_CESSNA_FAMILIES_FILE_LINES_SQL = (
    "WITH top AS (" + TOP_CESSNA_FAMILIES_SQL + ")"
    + """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, model) AS INTEGER) AS line_no,
       model || ',' || flights AS line
FROM top
"""
)


def top_cessna_families_any_year(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The three most-flown Cessna families, counting aircraft whatever their build year."""
    t = FlightTables(spark, tables_dir)
    return families.top_families(t.flights, t.aircraft, "CESSNA", k, require_year=False)


TOP_CESSNA_FAMILIES_ANY_YEAR_SQL = """
SELECT left('Cessna ' || a.model, 10) AS model, count(*) AS flights
FROM flights f JOIN aircraft a ON f.tail_number = a.tail_number
WHERE a.manufacturer = 'CESSNA' AND a.model IS NOT NULL
GROUP BY 1 ORDER BY flights DESC, model LIMIT 3
"""


def cessna_family_flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights of every Cessna family (valid build year), not only the top three."""
    t = FlightTables(spark, tables_dir)
    return families.family_flight_counts(t.flights, t.aircraft, "CESSNA", require_year=True)


CESSNA_FAMILY_FLIGHT_COUNTS_SQL = """
SELECT left('Cessna ' || a.model, 10) AS model, count(*) AS flights
FROM flights f JOIN aircraft a ON f.tail_number = a.tail_number
WHERE a.manufacturer = 'CESSNA' AND a.model IS NOT NULL
  AND regexp_full_match(a.year, '-?[0-9]+')
GROUP BY 1
"""


def flight_counts_sorted_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cessna family counts sorted by count inside each partition (no global order)."""
    t = FlightTables(spark, tables_dir)
    return families.families_sorted_per_partition(t.flights, t.aircraft, "CESSNA", require_year=True)


def top_families_per_manufacturer(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every maker, its three most-flown model families."""
    t = FlightTables(spark, tables_dir)
    return families.top_families_per_manufacturer(t.flights, t.aircraft, k)


TOP_FAMILIES_PER_MANUFACTURER_SQL = """
SELECT manufacturer, family, flights FROM (
  SELECT manufacturer, family, count(*) AS flights,
         row_number() OVER (PARTITION BY manufacturer ORDER BY count(*) DESC, family) AS rn
  FROM (
    SELECT a.manufacturer,
           upper(left(a.manufacturer, 1)) || lower(substr(a.manufacturer, 2)) || ' ' || left(a.model, 3) AS family
    FROM flights f JOIN aircraft a ON f.tail_number = a.tail_number
    WHERE a.manufacturer IS NOT NULL AND a.model IS NOT NULL
      AND regexp_full_match(a.year, '-?[0-9]+'))
  GROUP BY 1, 2)
WHERE rn <= 3
"""


def manufacturer_flight_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each maker's number and share of flights, matched by tail number."""
    t = FlightTables(spark, tables_dir)
    return families.manufacturer_flight_share(t.flights, t.aircraft)


MANUFACTURER_FLIGHT_SHARE_SQL = """
SELECT a.manufacturer, count(*) AS flights,
       count(*) / sum(count(*)) OVER () AS share
FROM flights f JOIN aircraft a ON f.tail_number = a.tail_number
WHERE a.manufacturer IS NOT NULL
GROUP BY 1
"""


def model_flight_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per maker and model with maker subtotals and a grand total."""
    t = FlightTables(spark, tables_dir)
    return families.model_flight_rollup(t.flights, t.aircraft)


MODEL_FLIGHT_ROLLUP_SQL = """
SELECT CASE GROUPING(a.manufacturer, a.model) WHEN 0 THEN 'model'
            WHEN 1 THEN 'manufacturer' ELSE 'total' END AS level,
       a.manufacturer, a.model, count(*) AS flights
FROM flights f JOIN aircraft a ON f.tail_number = a.tail_number
WHERE a.manufacturer IS NOT NULL AND a.model IS NOT NULL
GROUP BY ROLLUP (a.manufacturer, a.model)
"""
