"""Column functions on made-up edge values."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightdeck.functions import (
    bigint_text,
    cessna_family_label,
    clock_hour,
    clock_seconds,
    delay_minutes,
    delay_or_sentinel,
    family_label,
    four_digit_year,
    integer_text,
    iso_date,
    small_int_text,
)
from flightdeck.sources.flight_files import line_fields


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clock_seconds_is_lenient_about_the_prefix(spark):
    values = ["08:05:00", "7:05:00", "24:00:00", "25:10:00", "19:45:00.000", "9:30:00 PM", "8:5:0",
              "NA", "--:--:--", "12:3", "", None, "123:00:00", " 7:05:00", "07:05:00\r"]
    got = one_column(spark, values, clock_seconds)
    assert got == [29100, 25500, 86400, 90600, 71100, 34200, 29100,
                   None, None, None, None, None, None, None, 25500]
    assert one_column(spark, ["24:00:00", "7:05:00", "NA"], clock_hour) == [24, 7, None]


def test_delay_truncates_toward_zero_without_date(spark):
    df = spark.createDataFrame(
        [("09:00:00", "09:05:59"), ("14:00:00", "13:59:01"), ("11:00:00", "10:50:00"),
         ("23:50:00", "00:10:00"), ("00:05:00", "23:55:00"), ("12:00:00", ""), ("12:00:00", "NA")],
        "s string, a string",
    )
    got = [r[0] for r in df.select(delay_minutes("s", "a")).collect()]
    assert got == [5, 0, -10, -1420, 1430, None, None]
    sentinel = [r[0] for r in df.select(delay_or_sentinel("s", "a")).collect()]
    assert sentinel == [5, 0, -10, -1420, 1430, -1, None]


def test_labels(spark):
    df = spark.createDataFrame([("CESSNA", "T210N"), ("BOEING", "737-824"), ("cessna aircraft co", "15")],
                               "m string, model string")
    rows = df.select(family_label("m", "model"), cessna_family_label("model")).collect()
    assert [tuple(r) for r in rows] == [
        ("Cessna T21", "Cessna T21"), ("Boeing 737", "Cessna 737"), ("Cessna aircraft co 15", "Cessna 15")
    ]


def test_validity(spark):
    assert one_column(spark, ["1999", "-5", " 1999", "1999 ", "None", "", None, "19a9", "1999\r"], integer_text) == [
        True, True, False, False, False, False, None, False, False
    ]
    assert one_column(spark, ["1999", "199", "19999"], four_digit_year) == [True, False, False]
    assert one_column(spark, ["123", "0001", "9223372036854775808", "-1", "1 "], bigint_text) == [
        123, 1, None, None, None
    ]
    assert one_column(spark, ["123456789", "1234567890", "", "12a"], small_int_text) == [123456789, None, None, None]
    got = one_column(spark, ["2024-02-29", "2023-02-29", "2024-2-01", "2024-02-01 ", "24-02-01"], iso_date)
    assert [str(d) if d else None for d in got] == ["2024-02-29", None, None, None, None]


def test_line_fields_keep_quotes_and_spaces(spark):
    # Made-up delivered lines, including a quoted comma and a trailing carriage return.
    lines = ['1,"A,B", x ,4\r', "", "a,,b,", "only\r\r"]
    got = one_column(spark, lines, line_fields)
    assert got == [["1", '"A', 'B"', " x ", "4"], [""], ["a", "", "b", ""], ["only\r"]]
