"""Fixed-schema readers for the Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
part files).  The schema is always given, never inferred, and callers select
only the columns they use so the Parquet scan reads nothing else.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flightdeck.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


class FlightTables:
    """Lazy handles to the tables of one data folder.

    Nothing is read until a DataFrame is used; each attribute is a plain scan
    that Catalyst later prunes to the columns and rows a report needs.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @cached_property
    def flights(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "flights")

    @cached_property
    def flight_lines(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "flight_lines")

    @cached_property
    def aircraft(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "aircraft")

    @cached_property
    def airlines(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "airlines")

    @cached_property
    def airports(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "airports")
