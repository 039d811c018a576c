"""Traffic volumes over airports, carriers, aircraft and time.

Counts include repeated rows unless a report says otherwise: they measure
what the flight table holds.  Per-day and per-month series are built from
partial aggregates first; windows then run over one row per carrier and
day (or month), a set bounded by the calendar, never over flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions import clock_seconds, clock_valid, delay_minutes
from flightdeck.functions.clock import minutes_between
from flightdeck.operators.ranking import top_k, top_k_per_group
from flightdeck.operators.sequence import previous_in_group
from flightdeck.plans.delays import current_flights


def busiest_origin_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` origin codes with the most flight rows, ties to the smaller code."""
    counts = (
        flights.where(F.col("origin").isNotNull())
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    return top_k(counts, k, F.col("flights").desc(), F.col("origin").asc())


def carrier_top_origin_airports(flights: DataFrame, k: int = 3) -> DataFrame:
    """Per carrier code, its ``k`` busiest origins numbered from 1."""
    counts = (
        flights.where(F.col("carrier_code").isNotNull() & F.col("origin").isNotNull())
        .groupBy("carrier_code", "origin")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    ranked = top_k_per_group(
        counts, ["carrier_code"], k, F.col("flights").desc(), F.col("origin").asc()
    )
    return ranked.select("carrier_code", F.col("rank").cast("int"), "origin", "flights")


def carrier_route_counts(flights: DataFrame) -> DataFrame:
    """Per carrier code: distinct routes, distinct origins and flight rows.

    Rows are first reduced to one per (carrier, route); the distinct counts
    then run over that bounded set instead of expanding every flight.
    """
    routes = (
        flights.where(
            F.col("carrier_code").isNotNull() & F.col("origin").isNotNull() & F.col("destination").isNotNull()
        )
        .groupBy("carrier_code", "origin", "destination")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return routes.groupBy("carrier_code").agg(
        F.count(F.lit(1)).alias("routes"),
        F.countDistinct("origin").alias("origins"),
        F.sum("n").alias("flights"),
    )


def cancellation_rate_per_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier code: rows, cancelled rows (empty actual departure) and the rate."""
    return (
        flights.where(F.col("carrier_code").isNotNull() & F.col("actual_departure").isNotNull())
        .groupBy("carrier_code")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count(F.when(F.col("actual_departure") == "", 1)).alias("cancelled"),
        )
        .select("carrier_code", "flights", "cancelled", (F.col("cancelled") / F.col("flights")).alias("rate"))
    )


def cumulative_monthly_flights_per_carrier(flights: DataFrame) -> DataFrame:
    """Flight rows per carrier and month, with the running total through the months."""
    monthly = (
        flights.where(F.col("carrier_code").isNotNull() & F.col("flight_date").isNotNull())
        .groupBy("carrier_code", F.trunc("flight_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    w = Window.partitionBy("carrier_code").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running", F.sum("flights").over(w))


def _daily_late(flights: DataFrame) -> DataFrame:
    """(carrier_code, flight_date, late) for every carrier day with any row."""
    base = flights.where(F.col("carrier_code").isNotNull() & F.col("flight_date").isNotNull())
    delay = minutes_between(clock_seconds("scheduled_departure"), clock_seconds("actual_departure"))
    return (
        base.select("carrier_code", "flight_date", delay.alias("delay"))
        .groupBy("carrier_code", "flight_date")
        .agg(F.count(F.when(F.col("delay") > 0, 1)).alias("late"))
    )


def daily_late_flights_moving_average(flights: DataFrame) -> DataFrame:
    """Per carrier and calendar day: late departures and their trailing 7-day mean.

    Every date from the carrier's first to last flight date appears (0 when
    it had no row), so a 7-row frame is exactly a 7-day frame.
    """
    daily = _daily_late(flights)
    days = (
        daily.groupBy("carrier_code")
        .agg(F.min("flight_date").alias("lo"), F.max("flight_date").alias("hi"))
        .select("carrier_code", F.explode(F.sequence("lo", "hi")).alias("flight_date"))
    )
    full = days.join(daily, ["carrier_code", "flight_date"], "left").select(
        "carrier_code", "flight_date", F.coalesce("late", F.lit(0)).cast("bigint").alias("late")
    )
    w = Window.partitionBy("carrier_code").orderBy("flight_date").rowsBetween(-6, 0)
    return full.withColumn("avg7", F.avg("late").over(w))


def carrier_on_time_streaks(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per carrier: the longest run of consecutive days with no departure ``late_minutes`` late.

    Days run from the carrier's first to its last flight date; a day without
    flights counts as clean.  Runs are found as islands: on clean days,
    the day number minus the clean-day rank is constant within a run.  The
    earliest of equally long runs is reported; a carrier with no clean day
    has a streak of 0 and null dates.  All windows run over one row per
    carrier and day, a set bounded by the calendar.
    """
    base = flights.where(F.col("carrier_code").isNotNull() & F.col("flight_date").isNotNull())
    delay = minutes_between(clock_seconds("scheduled_departure"), clock_seconds("actual_departure"))
    daily = (
        base.select("carrier_code", "flight_date", delay.alias("delay"))
        .groupBy("carrier_code", "flight_date")
        .agg(F.count(F.when(F.col("delay") >= late_minutes, 1)).alias("bad"))
    )
    days = (
        daily.groupBy("carrier_code")
        .agg(F.min("flight_date").alias("lo"), F.max("flight_date").alias("hi"))
        .select("carrier_code", "lo", F.explode(F.sequence("lo", "hi")).alias("flight_date"))
    )
    clean = (
        days.join(daily, ["carrier_code", "flight_date"], "left")
        .where(F.coalesce(F.col("bad"), F.lit(0)) == 0)
        .select("carrier_code", "flight_date", F.datediff("flight_date", "lo").alias("day"))
    )
    w = Window.partitionBy("carrier_code").orderBy("day")
    runs = (
        clean.withColumn("island", F.col("day") - F.row_number().over(w))
        .groupBy("carrier_code", "island")
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.min("flight_date").alias("streak_start"),
            F.max("flight_date").alias("streak_end"),
        )
    )
    best = runs.groupBy("carrier_code").agg(
        F.max(F.struct(F.col("length"), F.negative(F.unix_date("streak_start")).alias("_e"),
                       F.col("streak_start"), F.col("streak_end"))).alias("_b")
    )
    carriers = daily.select("carrier_code").distinct()
    return carriers.join(best, "carrier_code", "left").select(
        "carrier_code",
        F.coalesce(F.col("_b.length"), F.lit(0)).cast("bigint").alias("longest_streak"),
        F.col("_b.streak_start").alias("streak_start"),
        F.col("_b.streak_end").alias("streak_end"),
    )


def carrier_daily_late_anomalies(flights: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Carrier days whose late count exceeds the carrier's daily mean by ``sigmas`` deviations.

    Mean and population standard deviation run over the carrier's days
    with any flight row.
    """
    daily = _daily_late(flights)
    w = Window.partitionBy("carrier_code")
    scored = daily.select(
        "carrier_code",
        "flight_date",
        "late",
        F.avg("late").over(w).alias("mean"),
        F.stddev_pop("late").over(w).alias("sd"),
    )
    return scored.where((F.col("sd") > 0) & (F.col("late") > F.col("mean") + sigmas * F.col("sd")))


def tail_daily_utilisation(flights: DataFrame) -> DataFrame:
    """Distinct flight ids per aircraft and day (repeats and corrections count once)."""
    return (
        flights.where(F.col("tail_number").isNotNull() & F.col("flight_date").isNotNull())
        .groupBy("tail_number", "flight_date")
        .agg(F.countDistinct("flight_id").alias("flights"))
    )


def tail_first_last_seen(flights: DataFrame) -> DataFrame:
    """Per tail number: first and last flight date and the number of active days."""
    return (
        flights.where(F.col("tail_number").isNotNull() & F.col("flight_date").isNotNull())
        .groupBy("tail_number")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            F.countDistinct("flight_date").alias("active_days"),
        )
    )


def tail_turnaround_gaps(flights: DataFrame) -> DataFrame:
    """Scheduled ground minutes between an aircraft's arrival and its next departure that day.

    Uses the current record of each flight.  Within a (tail, day) flights are
    ordered by scheduled departure, then flight id; the gap is the next
    departure minus the previous scheduled arrival, truncated toward zero,
    and may be negative when schedules overlap.  The predecessor comes from
    ``operators.sequence.previous_in_group``, so one tail with a huge number
    of records never lands in a single task.
    """
    cur = current_flights(flights)
    dep = clock_seconds("scheduled_departure")
    arr = clock_seconds("scheduled_arrival")
    legs = (
        cur.where(
            F.col("tail_number").isNotNull()
            & (F.col("tail_number") != "")
            & F.col("flight_date").isNotNull()
        )
        .where(clock_valid("scheduled_departure") & clock_valid("scheduled_arrival"))
        .select("flight_id", "tail_number", "flight_date", dep.alias("dep_s"), arr.alias("arr_s"))
    )
    ordered = previous_in_group(
        legs, ["tail_number", "flight_date"], ["dep_s", "flight_id"], ["flight_id", "arr_s"]
    )
    return ordered.where(F.col("previous_flight_id").isNotNull()).select(
        "flight_id",
        "previous_flight_id",
        minutes_between(F.col("previous_arr_s"), F.col("dep_s")).alias("gap_minutes"),
    )



DAY_SECONDS = 86_400


def aircraft_needed_per_carrier_day(flights: DataFrame) -> DataFrame:
    """Per carrier and day, the most flights scheduled to be under way at once, and when first.

    An arrival before its departure is on a later day.  Starts and ends are
    added up per second first, so the running count of a carrier's day spans
    at most one row per second however many flights it has.
    """
    times = current_flights(flights).where(
        F.col("carrier_code").isNotNull()
        & F.col("flight_date").isNotNull()
        & clock_valid("scheduled_departure")
        & clock_valid("scheduled_arrival")
    )
    times = times.select(
        "carrier_code",
        "flight_date",
        clock_seconds("scheduled_departure").alias("start"),
        clock_seconds("scheduled_arrival").alias("end"),
    )
    days_late = F.greatest(F.lit(0), F.ceil((F.col("start") - F.col("end")) / DAY_SECONDS))
    flown = times.withColumn("end", F.col("end") + days_late * DAY_SECONDS).where("end > start")
    touched = F.sequence(F.floor(F.col("start") / DAY_SECONDS), F.floor((F.col("end") - 1) / DAY_SECONDS))
    within = lambda second: F.least(F.lit(DAY_SECONDS), F.greatest(F.lit(0), F.col(second) - F.col("later") * DAY_SECONDS))
    steps = (
        flown.withColumn("later", F.explode(touched))
        .select(
            "carrier_code",
            F.date_add("flight_date", F.col("later").cast("int")).alias("day"),
            F.inline(
                F.array(
                    F.struct(within("start").alias("second"), F.lit(1).alias("step")),
                    F.struct(within("end").alias("second"), F.lit(-1).alias("step")),
                )
            ),
        )
        .groupBy("carrier_code", "day", "second")
        .agg(F.sum("step").alias("step"))
    )
    so_far = Window.partitionBy("carrier_code", "day").orderBy("second")
    counts = steps.withColumn("aircraft", F.sum("step").over(so_far))
    peak = F.max(F.struct("aircraft", (-F.col("second")).alias("before"))).alias("peak")
    return counts.groupBy("carrier_code", "day").agg(peak).select(
        "carrier_code", "day", "peak.aircraft", (-F.col("peak.before")).cast("int").alias("peak_second")
    )


def knock_on_delays_per_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier, late departures and how much of their delay the aircraft's previous flight handed on.

    The previous flight is the one before on the same day with the same tail
    number, whoever operated it.  It hands on the smaller of its arrival
    delay and the departure delay that follows.
    """
    legs = current_flights(flights).where(
        F.col("carrier_code").isNotNull()
        & F.col("flight_date").isNotNull()
        & (F.col("tail_number") != "")
        & clock_valid("scheduled_departure")
        & clock_valid("scheduled_arrival")
        & clock_valid("actual_departure")
        & clock_valid("actual_arrival")
    )
    legs = legs.select(
        "flight_id",
        "carrier_code",
        "tail_number",
        "flight_date",
        clock_seconds("scheduled_departure").alias("at"),
        delay_minutes("scheduled_departure", "actual_departure").alias("delay"),
        delay_minutes("scheduled_arrival", "actual_arrival").alias("arrival_delay"),
    )
    ordered = previous_in_group(legs, ["tail_number", "flight_date"], ["at", "flight_id"], ["arrival_delay"])
    handed_on = F.when(F.col("previous_arrival_delay") > 0, F.least("delay", "previous_arrival_delay"))
    return (
        ordered.where(F.col("delay") > 0)
        .groupBy("carrier_code")
        .agg(
            F.count(F.lit(1)).alias("late_flights"),
            F.sum("delay").alias("late_minutes"),
            F.count(handed_on).alias("knock_on_flights"),
            F.coalesce(F.sum(handed_on), F.lit(0)).alias("knock_on_minutes"),
        )
    )
