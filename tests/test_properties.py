"""Column functions agree with small pure-Python versions on generated odd text.

Each example is a batch of generated strings checked in one Spark job.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightdeck.functions import clock_seconds, delay_minutes
from flightdeck.sources.flight_files import line_fields, with_reason

CLOCK = re.compile(r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}")
# Characters that make clock times and file lines awkward, including a
# non-ASCII digit that must not count as a digit.
ODD = st.sampled_from(list("0123456789:::,, .PM\r\n\"x-") + ["٣", "é"])
TEXT = st.one_of(st.none(), st.text(ODD, max_size=14), st.from_regex(r"\A[0-9]{1,3}:[0-9]{1,3}:[0-9]{1,3}.{0,3}\Z"))
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])


def py_seconds(text):
    if text is None:
        return None
    m = CLOCK.match(text)
    if not m:
        return None
    h, mi, s = m.group(0).split(":")
    return int(h) * 3600 + int(mi) * 60 + int(s)


def py_delay(scheduled, actual):
    a, s = py_seconds(actual), py_seconds(scheduled)
    if a is None or s is None:
        return None
    return int((a - s) / 60)


@SLOW
@given(st.lists(st.tuples(TEXT, TEXT), min_size=50, max_size=200))
def test_clock_and_delay_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "s string, a string")
    got = [tuple(r) for r in df.select(clock_seconds("s"), delay_minutes("s", "a")).collect()]
    assert got == [(py_seconds(s), py_delay(s, a)) for s, a in pairs]


def py_reason(line):
    clean = line[:-1] if line.endswith("\r") else line
    fields = clean.split(",")
    if clean == "":
        return "empty"
    if len(fields) < 12:
        return "short"
    if not re.fullmatch(r"[0-9]+", fields[0]) or int(fields[0]) > 2**63 - 1:
        return "bad_id"
    try:
        ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fields[3]) and dt.date.fromisoformat(fields[3])
    except ValueError:
        ok = False
    return None if ok else "bad_date"


FIELD = st.one_of(
    st.text(ODD, max_size=6),
    st.from_regex(r"\A[0-9]{1,20}\Z"),
    st.from_regex(r"\A20[0-9]{2}-[01][0-9]-[0-3][0-9]\Z"),
)
LINE = st.one_of(
    st.lists(FIELD, min_size=0, max_size=15).map(",".join),
    st.lists(FIELD, min_size=12, max_size=14).map(",".join).map(lambda s: s + "\r"),
)


@SLOW
@given(st.lists(LINE, min_size=50, max_size=200))
def test_line_split_and_reasons_match_python(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    rows = with_reason(df).select(line_fields("line"), "reason").collect()
    for line, row in zip(lines, rows):
        clean = line[:-1] if line.endswith("\r") else line
        assert row[0] == clean.split(",")
        assert row[1] == py_reason(line), line
