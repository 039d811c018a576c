"""Keeping the flight table current: corrections, repeated deliveries, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.versions import latest_per_key
from flightdeck.plans.delays import current_flights
from flightdeck.schemas import FLIGHT_FILE_FIELDS, FLIGHTS
from flightdeck.sources.flight_files import loadable_lines


def upsert_flight_updates(flights: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge loadable delivered lines into the flight table, newest record per flight id.

    Candidates are every flight row, stamped with ``loaded_at``, and every
    loadable line of every delivery, stamped with ``received_at``.  The
    latest stamp wins; on a tie a delivered line beats a table row, then the
    greater file name and line number; tied table rows go by actual
    departure, actual arrival, then all columns, nulls lowest.  The result
    has the twelve flight fields and ``updated_at``, the winning stamp.

    The winner is chosen by a partial ``max`` aggregate, so an id with many
    candidates never gathers them in one task.
    """
    table_rows = flights.select(
        *FLIGHT_FILE_FIELDS,
        F.col("loaded_at").alias("updated_at"),
        F.lit(0).alias("is_line"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
    )
    line_rows = loadable_lines(lines).select(
        *FLIGHT_FILE_FIELDS,
        F.col("received_at").alias("updated_at"),
        F.lit(1).alias("is_line"),
        "file_name",
        "line_no",
    )
    candidates = table_rows.unionByName(line_rows)
    order = ["updated_at", "is_line", "file_name", "line_no", "actual_departure", "actual_arrival"]
    columns = [f.name for f in FLIGHTS.fields if f.name != "loaded_at"] + ["updated_at"]
    return latest_per_key(candidates, "flight_id", order, columns)


def flight_load_reconciliation(flights: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivered flight records that the flight table lacks, or still holds with older values.

    The newest delivered record of each flight id is compared with the current
    one in the table.  Both sides are cut down to one row per id first, so the
    join never multiplies repeated deliveries.
    """
    order = ["received_at", "file_name", "line_no"]
    delivered = latest_per_key(loadable_lines(lines), "flight_id", order, [*order, *FLIGHT_FILE_FIELDS])
    held = current_flights(flights).select("flight_id", "loaded_at", F.struct(*FLIGHT_FILE_FIELDS).alias("held"))
    differs = (F.when(~F.col(c).eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in FLIGHT_FILE_FIELDS)
    compared = delivered.join(held, "flight_id", "left").withColumns(
        {"missing": F.col("held").isNull(), "differing": F.array_compact(F.array(*differs))}
    )
    outdated = (F.col("loaded_at") <= F.col("received_at")) & (F.size("differing") > 0)
    return compared.where(F.col("missing") | outdated).select(
        "flight_id",
        "file_name",
        "line_no",
        F.when(F.col("missing"), "missing").otherwise("outdated").alias("status"),
        F.when(F.col("missing"), F.array().cast("array<string>")).otherwise(F.col("differing")).alias("differing"),
    )
