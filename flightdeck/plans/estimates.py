"""Approximate statistics with stated error bounds, for very large flight volumes.

All of them are mergeable summaries computed as partial aggregates, so
memory per task is bounded whatever the data size or skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.plans.delays import with_delay


def approx_delay_quantiles_per_carrier(flights: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per carrier: exact row count and approximate delay median, p90 and p99.

    ``percentile_approx`` returns values present in the data whose rank is
    within ``n / accuracy`` of the exact rank: 0.1% of the carrier's rows by
    default, ten times inside a 1% rank tolerance, with a summary a tenth
    the size of the 10,000 setting.
    """
    timed = with_delay(flights.where(F.col("carrier_code").isNotNull()), ["carrier_code"])
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (
        timed.groupBy("carrier_code")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "carrier_code",
            "n",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def route_delay_quantiles(flights: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per route with a timed departure: count, approximate median and p90.

    Routes are exact (origin, destination) pairs.  Quantiles are values
    present in the data whose rank is within ``n / accuracy`` of the exact
    rank.  Percentiles of a handful of delays say little; ``n`` tells readers
    which routes those are.
    """
    timed = with_delay(
        flights.where(F.col("origin").isNotNull() & F.col("destination").isNotNull()),
        ["origin", "destination"],
    )
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return (
        timed.groupBy("origin", "destination")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "origin",
            "destination",
            "n",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
        )
    )


def approx_distinct_tails_per_carrier(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per carrier: HyperLogLog++ estimate of distinct tail numbers (relative s.d. ``rsd``)."""
    return (
        flights.where(F.col("carrier_code").isNotNull() & F.col("tail_number").isNotNull())
        .groupBy("carrier_code")
        .agg(F.approx_count_distinct("tail_number", rsd).alias("tails"))
    )


def approx_distinct_routes_per_day(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per flight date: HyperLogLog++ estimate of distinct (origin, destination) routes."""
    return (
        flights.where(
            F.col("flight_date").isNotNull() & F.col("origin").isNotNull() & F.col("destination").isNotNull()
        )
        .groupBy("flight_date")
        .agg(F.approx_count_distinct(F.struct("origin", "destination"), rsd).alias("routes"))
    )


def frequent_tail_numbers(flights: DataFrame, share: float = 0.002, tracked: int = 8192) -> DataFrame:
    """Tails holding at least ``share`` of all flight rows, found in one bounded pass.

    ``approx_top_k`` tracks up to ``tracked`` tails; its estimates are off by
    at most about ``3.5 * N / tracked``.  A tail is reported when its estimate
    reaches ``0.75 * share * N``, so every tail with ``share * N`` rows or more
    is, and none with fewer than ``share / 2 * N`` rows can be.
    """
    most = int(1 / (0.5 * share))
    tails = F.expr(f"approx_top_k(tail_number, {most}, {tracked})")
    found = flights.agg(tails.alias("tails"), F.count("*").alias("n"))
    return (
        found.select(F.explode("tails").alias("tail"), "n")
        .where((F.col("tail.count") >= 0.75 * share * F.col("n")) & F.col("tail.item").isNotNull())
        .select(F.col("tail.item").alias("tail_number"), F.col("tail.count").alias("flights"))
    )


def daily_delay_summaries(flights: DataFrame, size: int = 2_000) -> DataFrame:
    """One mergeable sketch of departure delays per carrier and day.

    Ranks read from a sketch of this ``size`` are off by about 0.2% of the
    rows, however many sketches were merged into it; up to about ``size``
    rows are kept as they are.
    """
    timed = with_delay(flights.where(F.col("carrier_code").isNotNull() & F.col("flight_date").isNotNull()), ["carrier_code", "flight_date"])
    return timed.groupBy("carrier_code", "flight_date").agg(F.kll_sketch_agg_bigint("delay", size).alias("delays"))


def calendar_periods(summaries: DataFrame) -> DataFrame:
    """Every calendar month and year that holds a summarised day, as ``first_day`` and ``last_day``."""
    day = F.col("flight_date")
    year = F.make_date(F.year(day), F.lit(1), F.lit(1)), F.make_date(F.year(day), F.lit(12), F.lit(31))
    month = F.trunc(day, "month"), F.last_day(day)
    spans = F.array(*(F.struct(first.alias("first_day"), last.alias("last_day")) for first, last in (month, year)))
    return summaries.select(F.inline(spans)).distinct()


def delay_quantiles(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period and carrier: number of delays, median, p90 and p99, from ``daily_delay_summaries`` alone.

    ``periods`` has ``first_day`` and ``last_day``, both included, and may
    overlap.  Each is spelled out as its days, so that summaries are found by
    an equal date.  Periods without a delay have no row.
    """
    spans = periods.where("first_day <= last_day").select("first_day", "last_day").distinct()
    days = spans.select("*", F.explode(F.sequence("first_day", "last_day")).alias("flight_date"))
    merged = days.join(summaries, "flight_date").groupBy("first_day", "last_day", "carrier_code")
    merged = merged.agg(F.kll_merge_agg_bigint("delays").alias("delays"))
    quantile = lambda share: F.kll_sketch_get_quantile_bigint("delays", F.lit(share))
    return merged.select(
        "first_day",
        "last_day",
        "carrier_code",
        F.kll_sketch_get_n_bigint("delays").alias("n"),
        quantile(0.5).alias("p50"),
        quantile(0.9).alias("p90"),
        quantile(0.99).alias("p99"),
    )
