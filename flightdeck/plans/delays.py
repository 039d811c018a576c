"""Punctuality reports: delay statistics per airline, carrier, airport, route and more.

A flight's delay is actual minus scheduled clock time in whole minutes,
truncated toward zero (``functions.clock``).  Rows whose times are missing
or unparseable have no delay and drop out of delay statistics, but still
count as flights where a report counts flights.  Delays of at least one
minute are "late".

Plan shape: the delay is a projection evaluated in the scan stage; the
airline and aircraft dimensions are broadcast after a size check, so the
flight table is never shuffled; every statistic is a partial aggregate, so
the shuffle carries one row per group and task whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions import (
    clock_hour,
    clock_seconds,
    clock_valid,
    delay_minutes,
    delay_or_sentinel,
    type_label,
)
from flightdeck.functions.clock import minutes_between
from flightdeck.operators.aggregates import late_stats
from flightdeck.operators.versions import latest_per_key

DEPARTURE = ("scheduled_departure", "actual_departure")
ARRIVAL = ("scheduled_arrival", "actual_arrival")


def with_delay(flights: DataFrame, keep: list[str], times: tuple[str, str] = DEPARTURE) -> DataFrame:
    """``keep`` columns plus ``delay`` for rows whose two times both parse.

    Rows are selected by cheap tests on the raw times (null checks reach the
    Parquet scan, the validity test is an anchored ``rlike``) and the delay
    is computed once, in the projection.  Filtering on the computed delay
    instead would make the optimizer inline its parsing into the filter.
    """
    scheduled, actual = times
    return flights.where(
        F.col(scheduled).isNotNull()
        & F.col(actual).isNotNull()
        & (F.length(scheduled) > 3)
        & (F.length(actual) > 3)
        & clock_valid(scheduled)
        & clock_valid(actual)
    ).select(*keep, delay_minutes(scheduled, actual).alias("delay"))


def airlines_in(airlines: DataFrame, country: str | None) -> DataFrame:
    """Airline rows with a name (and the given home country, when one is given)."""
    cond = F.col("name").isNotNull() & F.col("carrier_code").isNotNull()
    if country is None:
        cond = cond & F.col("country").isNotNull()
        return airlines.where(cond).select("carrier_code", "name", "country")
    return airlines.where(cond & (F.col("country") == F.lit(country))).select("carrier_code", "name")


def timed_pairs(
    flights: DataFrame,
    airlines: DataFrame,
    country: str | None = "United States",
    times: tuple[str, str] = DEPARTURE,
) -> DataFrame:
    """One (name[, country], delay) row per timed flight and airline row of its carrier code.

    Codes match exactly; an airline code listed twice pairs twice, and several
    codes sharing one name merge under that name.
    """
    timed = with_delay(flights.where(F.col("carrier_code").isNotNull()), ["carrier_code"], times)
    dims = airlines_in(airlines, country)
    cols = ["name", "delay"] if country is not None else ["country", "name", "delay"]
    return timed.join(dims, "carrier_code").select(*cols)


def late_pairs(
    flights: DataFrame,
    airlines: DataFrame,
    country: str | None = "United States",
    times: tuple[str, str] = DEPARTURE,
) -> DataFrame:
    """``timed_pairs`` restricted to flights at least one minute late."""
    return timed_pairs(flights, airlines, country, times).where(F.col("delay") > 0)


def airline_delay_stats(
    flights: DataFrame,
    airlines: DataFrame,
    country: str = "United States",
    times: tuple[str, str] = DEPARTURE,
) -> DataFrame:
    """Per airline name of one home country: count, integer average, min and max late delay."""
    stats = late_stats(timed_pairs(flights, airlines, country, times), ["name"])
    return stats.select("name", "count", "average", "min", "max")


def airline_delay_stats_by_country(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """The airline delay statistics for every home country at once."""
    stats = late_stats(timed_pairs(flights, airlines, None), ["country", "name"])
    return stats.select("country", "name", "count", "average", "min", "max")


def airline_delay_rank_within_country(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Airlines ranked inside their country by average delay (dense rank, worst first).

    The window runs over one row per (country, airline), a set bounded by
    the airline registry.
    """
    stats = late_stats(timed_pairs(flights, airlines, None), ["country", "name"])
    w = Window.partitionBy("country").orderBy(F.col("average").desc())
    return stats.select("country", "name", "average", "count", F.dense_rank().over(w).alias("rank"))


def current_flights(flights: DataFrame) -> DataFrame:
    """One row per flight_id: its latest record (see ``operators.versions``).

    Ties on ``loaded_at`` go to the greater actual departure, then actual
    arrival, then the greater row over all columns, nulls lowest.
    """
    return latest_per_key(flights, "flight_id", ["loaded_at", "actual_departure", "actual_arrival"])


def late_share_per_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline name (any country): timed departures, late ones and the late share."""
    timed = with_delay(flights.where(F.col("carrier_code").isNotNull()), ["carrier_code"])
    dims = (
        airlines.where(F.col("name").isNotNull()).select("carrier_code", "name")
    )
    return (
        timed.join(dims, "carrier_code")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("timed"), F.count(F.when(F.col("delay") > 0, 1)).alias("late"))
        .select("name", "timed", "late", (F.col("late") / F.col("timed")).alias("late_share"))
    )


def flight_delay_minutes(flights: DataFrame) -> DataFrame:
    """Per flight row: both departure times in seconds after midnight and the delay."""
    s = clock_seconds("scheduled_departure")
    a = clock_seconds("actual_departure")
    return flights.select(
        "flight_id",
        s.alias("scheduled_s"),
        a.alias("actual_s"),
        minutes_between(s, a).alias("delay_minutes"),
    )


def flight_delay_with_sentinel(flights: DataFrame) -> DataFrame:
    """Per flight row with both times present: the delay, ``-1`` when a time is empty."""
    return flights.where(
        F.col("carrier_code").isNotNull()
        & F.col("scheduled_departure").isNotNull()
        & F.col("actual_departure").isNotNull()
    ).select(
        "flight_id",
        "carrier_code",
        "scheduled_departure",
        "actual_departure",
        delay_or_sentinel("scheduled_departure", "actual_departure").alias("delay"),
    )


def monthly_carrier_delay_stats(flights: DataFrame) -> DataFrame:
    """Per carrier code and calendar month: count, integer average, min and max late delay."""
    timed = with_delay(
        flights.where(F.col("carrier_code").isNotNull() & F.col("flight_date").isNotNull()),
        ["carrier_code", F.trunc("flight_date", "month").alias("month")],
    )
    return late_stats(timed, ["carrier_code", "month"]).select(
        "carrier_code", "month", "count", "average", "min", "max"
    )


def delay_band(delay: Column) -> Column:
    """Fixed minute bands for delay distributions."""
    return (
        F.when(delay <= 0, "early_or_on_time")
        .when(delay < 15, "1_14")
        .when(delay < 60, "15_59")
        .when(delay < 180, "60_179")
        .otherwise("180_plus")
    )


def delay_histogram_per_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier code and delay band: number of timed departures."""
    timed = with_delay(flights.where(F.col("carrier_code").isNotNull()), ["carrier_code"])
    return timed.groupBy("carrier_code", delay_band(F.col("delay")).alias("band")).agg(
        F.count(F.lit(1)).alias("flights")
    )


def _punctuality(
    flights: DataFrame, keys: list[str], with_max: bool = False, times: tuple[str, str] = DEPARTURE
) -> DataFrame:
    delay = delay_minutes(*times)
    aggs = [
        F.count(F.lit(1)).alias("flights"),
        F.count("delay").alias("timed"),
        F.count(F.when(F.col("delay") > 0, 1)).alias("late"),
        F.avg("delay").alias("mean_delay"),
    ]
    if with_max:
        aggs.append(F.max("delay").alias("max_delay"))
    return flights.select(*keys, delay.alias("delay")).groupBy(*keys).agg(*aggs)


def delay_stats_per_origin_airport(flights: DataFrame) -> DataFrame:
    """Per origin: flights, timed flights, late flights, mean and maximum delay."""
    rows = flights.where(F.col("origin").isNotNull())
    return _punctuality(rows, ["origin"], with_max=True)


def arrival_stats_per_destination_airport(flights: DataFrame) -> DataFrame:
    """Per destination: flights, flights with an arrival delay, late arrivals, mean and max delay.

    The arrival counterpart of the per-origin report: the delay is actual
    minus scheduled arrival in whole minutes, truncated toward zero.
    """
    rows = flights.where(F.col("destination").isNotNull())
    return _punctuality(rows, ["destination"], with_max=True, times=ARRIVAL)


def delay_stats_per_route(flights: DataFrame) -> DataFrame:
    """Per (origin, destination): flights, late flights and mean delay."""
    rows = flights.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    return _punctuality(rows, ["origin", "destination"]).select(
        "origin", "destination", "flights", "late", "mean_delay"
    )


def distance_band(distance: Column) -> Column:
    """Flight length bands in miles."""
    return (
        F.when(distance < 500, "under_500")
        .when(distance < 1000, "500_999")
        .when(distance < 2000, "1000_1999")
        .otherwise("2000_plus")
    )


def delay_stats_per_distance_band(flights: DataFrame) -> DataFrame:
    """Per distance band: flights, timed flights, late flights and mean delay."""
    rows = flights.where(F.col("distance").isNotNull()).withColumn(
        "band", distance_band(F.col("distance"))
    )
    return _punctuality(rows, ["band"])


def delay_stats_per_aircraft_type(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Per aircraft type label: count, integer average, min and max of late delays."""
    timed = with_delay(flights.where(F.col("tail_number").isNotNull()), ["tail_number"])
    dims = (
        aircraft.where(F.col("manufacturer").isNotNull() & F.col("model").isNotNull()).select(
            "tail_number", type_label().alias("model")
        )
    )
    return late_stats(timed.join(dims, "tail_number"), ["model"]).select(
        "model", "count", "average", "min", "max"
    )


def midnight_wrap_suspects(flights: DataFrame) -> DataFrame:
    """Rows whose delay exceeds half a day either way, with the one-day correction."""
    timed = with_delay(flights, ["flight_id"])
    d = F.col("delay")
    return timed.where((d < -720) | (d > 720)).select(
        "flight_id",
        "delay",
        F.when(d < -720, d + 1440).otherwise(d - 1440).alias("corrected_delay"),
    )


def hourly_departures_per_origin(flights: DataFrame) -> DataFrame:
    """Scheduled departures per origin and scheduled hour (24 and above kept)."""
    hour = clock_hour("scheduled_departure")
    return (
        flights.where(
            F.col("origin").isNotNull()
            & (F.length("scheduled_departure") > 3)
            & clock_valid("scheduled_departure")
        )
        .select("origin", hour.alias("hour"))
        .groupBy("origin", "hour")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
