"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.schemas import FLIGHTS


def read_flight_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Flight records as a stream of the Parquet files arriving in ``folder``.

    ``file_glob`` limits the stream to matching file names (for example
    ``flights.parquet`` in a folder holding several tables).  Each file is
    read once; the offsets live in the query's checkpoint.
    """
    reader = spark.readStream.schema(FLIGHTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
