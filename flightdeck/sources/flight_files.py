"""The raw feed of delivered flight files.

Each row of the ``flight_lines`` table is one line of a delivered
comma-separated file, with the file name, the 1-based line number and the
time the delivery arrived.  Line 1 of every file is a header.  A file may be
delivered again under the same name; only its latest delivery counts, and
rows repeated within a delivery count once.

Parsing rules (the fixed 12-field layout of the flights table, no
``loaded_at``):

* one trailing carriage return is removed;
* fields are split at every comma; quotes are ordinary characters and
  spaces are kept, so a quoted field holding a comma splits in two;
* a line loads when it has at least 12 fields (extra fields are ignored),
  field 0 is ASCII digits that fit a bigint and field 3 is a valid
  ``YYYY-MM-DD`` date; fields 2 and 11 become int when they are 1 to 9
  digits, otherwise null; the other fields stay text, ``''`` kept;
* a line that does not load gets the first failing reason of ``empty``,
  ``short``, ``bad_id``, ``bad_date``.

Everything is column expressions over the line table; no row reaches Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions import bigint_text, iso_date, small_int_text
from flightdeck.schemas import FLIGHT_FILE_FIELDS

MIN_FIELDS = 12
REASONS = ["empty", "short", "bad_id", "bad_date"]
LOADED_COLUMNS = ["file_name", "line_no", *FLIGHT_FILE_FIELDS]


def clean_line(line: str | Column = "line") -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def line_fields(line: str | Column = "line") -> Column:
    """The comma-separated fields of a line, quotes and spaces kept as data."""
    return F.split(clean_line(line), ",", -1)


def split_flight_lines(lines: DataFrame) -> DataFrame:
    """Every line (headers and repeats included) split into its fields."""
    fields = line_fields("line")
    return lines.select(
        "file_name",
        "line_no",
        "received_at",
        F.size(fields).alias("n_fields"),
        fields.alias("fields"),
    )


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def with_reason(lines: DataFrame) -> DataFrame:
    """Adds ``_fields`` and ``reason`` (null when the line loads) to data lines."""
    fields = line_fields("line")
    reason = (
        F.when(clean_line("line") == "", "empty")
        .when(F.size(F.col("_fields")) < MIN_FIELDS, "short")
        .when(bigint_text(_field(0)).isNull(), "bad_id")
        .when(iso_date(_field(3)).isNull(), "bad_date")
    )
    return lines.withColumn("_fields", fields).withColumn("reason", reason)


def typed_fields() -> list[Column]:
    """The 12 flight fields of a loadable line, typed as in the flights table."""
    text = {1: "carrier_code", 4: "origin", 5: "destination", 6: "tail_number",
            7: "scheduled_departure", 8: "scheduled_arrival", 9: "actual_departure",
            10: "actual_arrival"}
    cols = {
        0: bigint_text(_field(0)).alias("flight_id"),
        2: small_int_text(_field(2)).alias("flight_number"),
        3: iso_date(_field(3)).alias("flight_date"),
        11: small_int_text(_field(11)).alias("distance"),
    }
    for i, name in text.items():
        cols[i] = _field(i).alias(name)
    return [cols[i] for i in range(MIN_FIELDS)]


def delivered_once(lines: DataFrame) -> DataFrame:
    """Lines with exact repeats removed; rows of one (file_name, received_at, line_no) are copies."""
    return lines.select("file_name", "received_at", "line_no", "line").distinct()


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each file name, repeats removed.

    The per-file latest time is an aggregate with one row per file; the
    semi-join against it is planned by Spark from its measured size (a
    broadcast when small, a shuffle join otherwise, with skewed files split
    by adaptive execution).
    """
    latest = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return delivered_once(lines.join(latest, ["file_name", "received_at"], "left_semi"))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Data lines (no headers) of the latest deliveries, with ``reason`` and typed fields."""
    data = latest_deliveries(lines).where(F.col("line_no") != 1)
    return with_reason(data)


def load_flight_files(lines: DataFrame) -> DataFrame:
    """Typed flight records, one per loadable (file_name, line_no) of the latest deliveries."""
    c = classified_lines(lines)
    return c.where(F.col("reason").isNull()).select("file_name", "line_no", *typed_fields())


def quarantined_flight_lines(lines: DataFrame) -> DataFrame:
    """Lines of the latest deliveries that cannot load, as delivered, with the first reason."""
    c = classified_lines(lines)
    return c.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def flight_file_load_summary(lines: DataFrame) -> DataFrame:
    """Per delivery (file_name, received_at): lines, loaded lines and failures by reason."""
    once = with_reason(delivered_once(lines))
    data = F.col("line_no") != 1
    return once.groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(data & F.col("reason").isNull(), 1)).alias("loaded"),
        *[F.count(F.when(data & (F.col("reason") == r), 1)).alias(r) for r in REASONS],
    )


def ingest_flight_files(spark: SparkSession, lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate the latest deliveries and write the flight and quarantine tables.

    Lines are classified once and written in one pass to
    ``<output_dir>/flight_files``, partitioned by ``outcome``: the
    ``outcome=loaded`` partition is the loaded flight table and
    ``outcome=quarantined`` the quarantine table with the line as delivered
    and its reason.  Returns both tables read back from storage.
    """
    c = classified_lines(lines)
    loaded = F.col("reason").isNull()
    out = c.select(
        "file_name",
        "line_no",
        *typed_fields(),
        F.when(~loaded, F.col("line")).alias("line"),
        "reason",
        F.when(loaded, "loaded").otherwise("quarantined").alias("outcome"),
    )
    path = f"{output_dir}/flight_files"
    out.write.partitionBy("outcome").mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    return (
        stored.where(F.col("outcome") == "loaded").select(*LOADED_COLUMNS),
        stored.where(F.col("outcome") == "quarantined").select("file_name", "line_no", "line", "reason"),
    )


def loadable_lines(lines: DataFrame) -> DataFrame:
    """Typed records of every loadable data line of every delivery, with its ``received_at``."""
    data = with_reason(lines.where(F.col("line_no") != 1))
    return data.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "received_at", *typed_fields()
    )


def feed_delivery_lag(lines: DataFrame) -> DataFrame:
    """Per delivery, how many seconds after the flight dates its loadable lines arrived.

    A delivery has one arrival time, so it has no more different lags than
    flight dates, and the exact percentiles stay small.
    """
    counted = (F.col("line_no") != 1) & F.col("reason").isNull()
    since = F.floor(F.unix_micros("received_at") / 1_000_000) - F.unix_date("flight_date").cast("long") * 86_400
    rows = with_reason(delivered_once(lines)).select("*", *typed_fields())
    lags = rows.select("file_name", "received_at", F.when(counted, since).alias("lag"))
    least = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY lag)").cast("long")
    return lags.groupBy("file_name", "received_at").agg(
        F.count("lag").alias("lines"),
        F.min("lag").alias("min_lag"),
        least(0.5).alias("median_lag"),
        least(0.99).alias("p99_lag"),
        F.max("lag").alias("max_lag"),
    )
