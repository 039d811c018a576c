"""The three reports end to end on small hand-made CSV files.

All rows below are made up for the test.  They cover short and wide lines,
a bad build year, case-sensitive makers, families that merge, truncation
toward zero, cancelled flights, lenient clock times, midnight crossings,
ties at the cut and unmatched keys.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flightdeck.functions import delay_or_sentinel, render_list
from flightdeck.plans import delays, families, fleet
from flightdeck.sources import delimited
from flightdeck.sources.sinks import numbered_lines, write_delimited

AIRLINES_CSV = """carrier_code,name,country
AA,Alpha Air,United States
A2,Alpha Air,United States
BB,Beta Air,United States
CC,Gamma Air,Canada
DD,Idle Air,United States
XX
"""

AIRPORTS_CSV = """airport_code,_c1,_c2,_c3,country
JFK,x,x,x,USA
LAX,x,x,x,USA,extra,extra
YYZ,x,x,x,Canada
"""

AIRCRAFT_CSV = """tail_number,_c1,manufacturer,_c3,model,_c5,_c6,_c7,year
N1,x,CESSNA,x,172S,x,x,x,1999
N2,x,CESSNA,x,172M,x,x,x,1975
N3,x,CESSNA,x,550,x,x,x,1990
N4,x,CESSNA,x,T210N,x,x,x,1980
N5,x,CESSNA,x,182A,x,x,x,None
N6,x,BOEING,x,737-800,x,x,x,2005
N7,x,Cessna,x,150,x,x,x,1970
N8,x,CESSNA,x,650,x,x,x,1988
N9
"""

FLIGHTS_CSV = """_c0,carrier_code,_c2,_c3,origin,_c5,tail_number,scheduled_time,_c8,actual_time,_c10,_c11
1,AA,x,x,JFK,x,N1,08:00:00,x,08:10:00,x,x
2,AA,x,x,JFK,x,N1,09:00:00,x,09:05:59,x,x
3,A2,x,x,LAX,x,N1,10:00:00,x,10:00:59,x,x
4,AA,x,x,JFK,x,N2,11:00:00,x,10:50:00,x,x
5,AA,x,x,JFK,x,N3,12:00:00,x,,x,x
6,A2,x,x,LAX,x,N3,23:40:00,x,24:00:00,x,x
7,AA,x,x,JFK,x,N4,23:50:00,x,00:10:00,x,x
8,AA,x,x,JFK,x,N5,13:00:00,x,13:00:00,x,x
9,AA,x,x,JFK,x,N6,14:00:00,x,13:59:01,x,x
10,BB,x,x,JFK,x,N6,00:05:00,x,23:55:00,x,x
11,BB,x,x,YYZ,x,N8,7:00:00,x,7:03:00,x,x
12,BB,x,x,LAX,x,N7,15:00:00,x,15:00:00,x,x
13,BB,x,x,LAX,x,N9,16:00:00,x,16:01:00,x,x
14,CC,x,x,YYZ,x,N5,17:00:00,x,17:30:00,x,x
15,ZZ,x,x,JFK,x,N2,18:00:00,x,18:45:00,x,x
16,AA
"""


@pytest.fixture(scope="module")
def csv_dir(scratch):
    folder = os.path.join(scratch, "golden")
    os.makedirs(folder, exist_ok=True)
    for name, text in [("airlines", AIRLINES_CSV), ("airports", AIRPORTS_CSV),
                       ("aircraft", AIRCRAFT_CSV), ("flights", FLIGHTS_CSV)]:
        with open(os.path.join(folder, f"{name}.csv"), "w") as f:
            f.write(text)
    return folder


def read(spark, csv_dir, name, layout):
    return delimited.read_delimited(spark, os.path.join(csv_dir, f"{name}.csv"), layout)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_families_require_year(spark, csv_dir):
    flights = read(spark, csv_dir, "flights", delimited.FLIGHTS_FOR_FAMILIES)
    aircraft = read(spark, csv_dir, "aircraft", delimited.AIRCRAFT_WITH_YEAR).withColumn(
        "year", F.col("year").cast("string")
    )
    out = families.top_families(flights, aircraft)
    assert rows(out) == [("Cessna 172", 5), ("Cessna 550", 2), ("Cessna 650", 1)]


def test_top_families_any_year(spark, csv_dir):
    flights = read(spark, csv_dir, "flights", delimited.FLIGHTS_FOR_FAMILIES)
    aircraft = read(spark, csv_dir, "aircraft", delimited.AIRCRAFT)
    out = families.top_families(flights, aircraft, require_year=False)
    assert rows(out) == [("Cessna 172", 5), ("Cessna 182", 2), ("Cessna 550", 2)]


def test_delay_stats(spark, csv_dir):
    flights = read(spark, csv_dir, "flights", delimited.FLIGHTS_FOR_DELAYS)
    airlines = read(spark, csv_dir, "airlines", delimited.AIRLINES)
    us = delays.airline_delay_stats(flights, airlines).orderBy("name")
    assert rows(us) == [("Alpha Air", 3, 11, 5, 20), ("Beta Air", 3, 478, 1, 1430)]
    ca = delays.airline_delay_stats(flights, airlines, country="Canada")
    assert rows(ca) == [("Gamma Air", 1, 30, 30, 30)]


def test_delay_with_sentinel(spark, csv_dir):
    layout = dict(delimited.FLIGHTS_FOR_DELAYS)
    layout[0] = ("flight_id", "int")
    flights = read(spark, csv_dir, "flights", layout)
    out = flights.select("flight_id", delay_or_sentinel("scheduled_departure", "actual_departure").alias("d"))
    got = [d for _, d in sorted(rows(out))]
    assert got == [10, 5, 0, -10, -1, 20, -1420, 0, 0, 1430, 3, 0, 1, 30, 45]


def _types(spark, csv_dir, **kw):
    flights = read(spark, csv_dir, "flights", delimited.FLIGHTS_FOR_TYPES)
    airports = read(spark, csv_dir, "airports", delimited.AIRPORTS)
    aircraft = read(spark, csv_dir, "aircraft", delimited.AIRCRAFT)
    airlines = read(spark, csv_dir, "airlines", delimited.AIRLINES)
    out = fleet.airline_top_types(flights, airports, aircraft, airlines, **kw)
    return rows(out.select("airline", render_list("models")).orderBy("airline"))


def test_airline_top_types(spark, csv_dir):
    assert _types(spark, csv_dir) == [
        ("Alpha Air", "[CESSNA 172S, CESSNA 550, BOEING 737-800, CESSNA 172M, CESSNA 182A]"),
        ("Beta Air", "[BOEING 737-800, Cessna 150]"),
    ]
    assert _types(spark, csv_dir, country="Canada") == [
        ("Beta Air", "[CESSNA 650]"),
        ("Gamma Air", "[CESSNA 182A]"),
    ]
    assert _types(spark, csv_dir, k=4) == [
        ("Alpha Air", "[CESSNA 172S, CESSNA 550, BOEING 737-800, CESSNA 172M]"),
        ("Beta Air", "[BOEING 737-800, Cessna 150]"),
    ]
    assert _types(spark, csv_dir, cessna_families=True) == [
        ("Alpha Air", "[Cessna 172, Cessna 550, Cessna 182, Cessna T21]"),
    ]


def test_report_files(spark, csv_dir, scratch):
    flights = read(spark, csv_dir, "flights", delimited.FLIGHTS_FOR_DELAYS)
    airlines = read(spark, csv_dir, "airlines", delimited.AIRLINES)
    stats = delays.airline_delay_stats(flights, airlines)
    out = os.path.join(scratch, "golden_out", "delays")
    write_delimited(stats, out, "\t", F.col("name"))
    part = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(part) == 1
    with open(os.path.join(out, part[0])) as f:
        assert f.read().splitlines() == ["Alpha Air\t3\t11\t5\t20", "Beta Air\t3\t478\t1\t1430"]
    lines = rows(numbered_lines(stats, "\t", F.col("name")))
    assert lines == [(1, "Alpha Air\t3\t11\t5\t20"), (2, "Beta Air\t3\t478\t1\t1430")]
    # An existing report is never replaced.
    with pytest.raises(AnalysisException):
        write_delimited(stats.where(F.col("name") == "Beta Air"), out, "\t", F.col("name"))
    assert [f for f in os.listdir(out) if f.startswith("part-")] == part
    with open(os.path.join(out, part[0])) as f:
        assert f.read().splitlines() == ["Alpha Air\t3\t11\t5\t20", "Beta Air\t3\t478\t1\t1430"]


def test_short_lines_dropped_wide_lines_kept(spark, csv_dir):
    airports = read(spark, csv_dir, "airports", delimited.AIRPORTS)
    assert sorted(rows(airports)) == [("JFK", "USA"), ("LAX", "USA"), ("YYZ", "Canada")]
    airlines = read(spark, csv_dir, "airlines", delimited.AIRLINES)
    assert "XX" not in [r[0] for r in rows(airlines)]


def test_integer_fields_that_overflow_drop_the_line(spark, scratch):
    # Made-up aircraft rows: one year is too large for an int.
    path = os.path.join(scratch, "golden", "big_year.csv")
    with open(path, "w") as f:
        f.write("tail_number,_c1,manufacturer,_c3,model,_c5,_c6,_c7,year\n")
        f.write("N1,x,CESSNA,x,172S,x,x,x,1999\n")
        f.write("N2,x,CESSNA,x,172M,x,x,x,99999999999\n")
    got = rows(delimited.read_delimited(spark, path, delimited.AIRCRAFT_WITH_YEAR))
    assert got == [("N1", "CESSNA", "172S", 1999)]
