"""Delimited report files.

Reports are written as text, one line per row, fields joined by a
separator with no header, quoting or escaping, so the lines can be
compared and parsed by simple tools.  Numbers print in plain decimal, nulls as the empty
string and string arrays as ``[a, b, c]``.  Spark writes a folder holding a
single part file.  Writers never replace an existing path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions import render_list


def _field_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.ArrayType):
        text = render_list(F.col(name))
    else:
        text = F.col(name).cast("string")
    return F.coalesce(text, F.lit(""))


def delimited_text(df: DataFrame, sep: str) -> Column:
    """One text line per row: every column rendered and joined by ``sep``."""
    return F.concat_ws(sep, *[_field_text(df, c) for c in df.columns])


def numbered_lines(df: DataFrame, sep: str, *order: Column) -> DataFrame:
    """(line_no, line) for a small report, numbered from 1 in ``order``.

    The numbering window has no partition key, so use it only on results
    whose size is bounded (per airline, per model family), never on facts.
    """
    lines = df.withColumn("line", delimited_text(df, sep))
    return lines.select(
        F.row_number().over(Window.orderBy(*order)).alias("line_no"), "line"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a (line_no, line) frame as one text file in line order; fails if ``path`` exists."""
    single_file(lines, F.col("line_no")).select("line").write.text(path)


def single_file(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` in one partition, sorted by ``order``: the rows of one output file.

    One shuffle into a single partition and a local sort give the same file
    as a global sort, without the sampling job a range partitioning needs.
    Use it only for report-sized results.
    """
    one = df.repartition(1)
    return one.sortWithinPartitions(*order) if order else one


def write_delimited(df: DataFrame, path: str, sep: str, *order: Column) -> None:
    """Write a small report as one delimited text file, rows in ``order``; fails if ``path`` exists."""
    single_file(df, *order).select(delimited_text(df, sep).alias("line")).write.text(path)
