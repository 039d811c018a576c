"""The delay classifier learns a planted signal and generalises to held-out rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flightdeck.plans import learning
from flightdeck.schemas import AIRCRAFT, FLIGHTS


def test_classifier_learns_planted_signal(spark):
    # Made-up flights: carrier LT always leaves 30 minutes late, OK on time.
    rows = []
    for i in range(2000):
        late = i % 2 == 0
        rows.append((
            i, "LT" if late else "OK", 100, dt.date(2024, 1 + i % 12, 1 + i % 28), "AAA", "BBB",
            f"N{i % 50}", "10:00:00", "12:00:00", "10:30:00" if late else "10:00:00", "12:30:00",
            500, dt.datetime(2024, 12, 31),
        ))
    flights = spark.createDataFrame(rows, FLIGHTS)
    aircraft = spark.createDataFrame(
        [(f"N{i}", None, "CESSNA", None, "172S", None, None, None, "1999") for i in range(50)], AIRCRAFT
    )
    features = learning.late_departure_features(flights, aircraft)
    _, held_out = learning.train_late_departure_classifier(features, test_share=0.25, seed=1)
    stats = held_out.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("late") == F.col("predicted_late")).cast("double")).alias("accuracy"),
    ).first()
    assert stats.n > 300
    assert stats.accuracy > 0.99


def test_linear_fit_recovers_line(spark):
    # Made-up flights whose delay is exactly 2 * hour + 3 minutes.
    rows = []
    for i in range(40):
        hour = 5 + i % 10
        delay = 2 * hour + 3
        rows.append((
            i, "LN", 1, dt.date(2024, 1, 1), "AAA", "BBB", "N1",
            f"{hour:02d}:00:00", None, f"{hour + delay // 60:02d}:{delay % 60:02d}:00", None, 1,
            dt.datetime(2024, 1, 2),
        ))
    rows.append((99, "ONE", 1, dt.date(2024, 1, 1), "A", "B", "N", "08:00:00", None, "08:05:00", None, 1,
                 dt.datetime(2024, 1, 2)))
    got = {r.carrier_code: r for r in learning.delay_by_hour_linear_fit(spark.createDataFrame(rows, FLIGHTS)).collect()}
    assert abs(got["LN"].slope - 2) < 1e-9 and abs(got["LN"].intercept - 3) < 1e-9
    assert got["ONE"].n == 1 and got["ONE"].slope is None and got["ONE"].intercept is None


def test_equal_hours_have_no_line(spark):
    # Made-up flights that all leave in one hour, over several partitions of an odd number of rows.
    rows = [
        (i, "ONE", 1, dt.date(2024, 1, 1), "AAA", "BBB", "N1", "01:10:00", "02:00:00", f"01:{10 + i % 7}:00", "02:00:00", 9,
         dt.datetime(2024, 2, 1))
        for i in range(147)
    ]
    fit = learning.delay_by_hour_linear_fit(spark.createDataFrame(rows, FLIGHTS).repartition(3)).collect()
    assert [tuple(r) for r in fit] == [("ONE", 147, None, None)]
