"""Comma-separated input files with a layout fixed in code.

A layout names the 0-based positions to keep and their types.  The header line is skipped, quotes are
ordinary characters, and a line is dropped when it is too short to reach
the last kept position or when a kept integer field does not parse.  Lines
wider than needed are fine.  Empty fields stay empty strings (not null).

Spark's CSV reader cannot express this (its malformed-line handling
depends on which columns a query reads, and it turns empty fields into
nulls), so each line is read as one text column and split with native
expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.validity import integer_text

# Layouts by table: 0-based position -> (column name, type), as each
# report reads it.  Types are "string" or "int".
FLIGHTS_FOR_FAMILIES = {6: ("tail_number", "string")}
FLIGHTS_FOR_DELAYS = {1: ("carrier_code", "string"), 7: ("scheduled_departure", "string"), 9: ("actual_departure", "string")}
FLIGHTS_FOR_TYPES = {1: ("carrier_code", "string"), 4: ("origin", "string"), 6: ("tail_number", "string")}
AIRCRAFT_WITH_YEAR = {0: ("tail_number", "string"), 2: ("manufacturer", "string"), 4: ("model", "string"), 8: ("year", "int")}
AIRCRAFT = {0: ("tail_number", "string"), 2: ("manufacturer", "string"), 4: ("model", "string")}
AIRLINES = {0: ("carrier_code", "string"), 1: ("name", "string"), 2: ("country", "string")}
AIRPORTS = {0: ("airport_code", "string"), 4: ("country", "string")}


def read_delimited(
    spark: SparkSession, path: str, layout: dict[int, tuple[str, str]], sep: str = ","
) -> DataFrame:
    """Read the positions in ``layout`` from the delimited file(s) at ``path``.

    The first line of each file is a header and is skipped (Spark's CSV
    reader does that per file, also when a file is split across tasks).
    Every line arrives whole, as a single column, because the separator
    given to the reader never occurs in text; it is then split at ``sep``
    with quotes kept as data.  Lines that do not reach the last position,
    or whose ``int`` fields are not integers, are dropped.
    """
    raw = (
        spark.read.option("header", "true")
        .option("sep", "\u0000")
        .option("quote", "")
        .option("escape", "")
        .option("comment", "")
        .option("inferSchema", "false")
        .csv(path)
    )
    line = F.col(raw.columns[0])
    fields = F.split(F.coalesce(line, F.lit("")), re.escape(sep), -1)
    keep = F.size(fields) > max(layout)
    cols = []
    for pos, (name, kind) in sorted(layout.items()):
        value = F.get(fields, pos)
        if kind == "int":
            # The digit test keeps junk off try_cast's slow failure path; the
            # cast then rejects values that do not fit an int.
            keep = keep & integer_text(value) & value.try_cast("int").isNotNull()
            value = value.try_cast("int")
        cols.append(value.alias(name))
    return raw.where(keep).select(*cols)
