"""What the flight schedule allows and where it contradicts itself.

Times are whole seconds.  An arrival below its departure is on a later day.
Every report uses the current record of each flight, cancelled ones too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions import clock_seconds, clock_valid
from flightdeck.operators.sequence import running
from flightdeck.plans.delays import current_flights
from flightdeck.plans.network import busiest_origin
from flightdeck.session import checkpointed

DAY = 86_400


def filled(*columns: str) -> Column:
    """True where every one of ``columns`` is neither null nor empty."""
    found = F.lit(True)
    for column in columns:
        found &= F.col(column).isNotNull() & (F.col(column) != "")
    return found


def arrival_after(departs: Column, arrives: Column) -> Column:
    """``arrives``, with as many whole days added as it takes to be no earlier than ``departs``."""
    return arrives + DAY * F.greatest(F.lit(0), F.ceil((departs - arrives) / DAY))


def since_epoch(date: str | Column, seconds: Column) -> Column:
    """Seconds from the start of 1970 to ``seconds`` after the start of ``date``."""
    return F.unix_date(date).cast("bigint") * DAY + seconds


def scheduled_flights(flights: DataFrame, *required: str) -> DataFrame:
    """Current records with a date, both scheduled times and the ``required`` texts.

    Adds ``departs`` and ``arrives``, in seconds after the start of ``flight_date``.
    """
    kept = current_flights(flights).where(
        F.col("flight_date").isNotNull()
        & filled(*required)
        & clock_valid("scheduled_departure")
        & clock_valid("scheduled_arrival")
    )
    departs, arrives = clock_seconds("scheduled_departure"), clock_seconds("scheduled_arrival")
    return kept.withColumns({"departs": departs, "arrives": arrival_after(departs, arrives)})


def earliest_arrivals_from_hub(flights: DataFrame, change_minutes: int = 45) -> DataFrame:
    """Per day, the earliest second at which each airport can be reached from the busiest origin.

    A journey uses flights of one date and leaves an airport at least
    ``change_minutes`` after it landed there.  Every pass follows the flights
    that leave from airports reached earlier than known before, until no
    arrival improves: about as many passes as the longest journey has flights.
    The table that is passed on has a row per day and airport.
    """
    legs = scheduled_flights(flights, "origin", "destination")
    legs = legs.select("flight_date", "origin", "destination", "departs", "arrives").transform(checkpointed)
    hub = busiest_origin(legs)
    legs = legs.where(F.col("destination") != F.lit(hub))
    key = ["flight_date", "airport"]
    reached = legs.where(F.col("origin") == F.lit(hub)).select("flight_date", F.col("destination").alias("airport"), "arrives")
    best = reached.groupBy(*key).agg(F.min("arrives").alias("arrival_second")).withColumn("improved", F.lit(True))
    # Of flights that leave for the same place at the same time, only the first to arrive matters.
    onward = legs.groupBy("flight_date", F.col("origin").alias("airport"), "destination", "departs").agg(F.min("arrives").alias("arrives"))
    onward, best = onward.repartition(*key).transform(checkpointed), best.transform(checkpointed)
    while not best.where("improved").isEmpty():
        further = onward.join(best.where("improved"), key).where(F.col("departs") >= F.col("arrival_second") + 60 * change_minutes)
        further = further.select("flight_date", F.col("destination").alias("airport"), F.col("arrives").alias("arrival_second"), F.lit(None).cast("bigint").alias("known"))
        known = best.select(*key, "arrival_second", F.col("arrival_second").alias("known"))
        both = further.unionByName(known).groupBy(*key).agg(F.min("arrival_second").alias("arrival_second"), F.min("known").alias("known"))
        improved = F.col("known").isNull() | (F.col("arrival_second") < F.col("known"))
        best = both.select(*key, "arrival_second", improved.alias("improved")).transform(checkpointed)
    return best.drop("improved")


def aircraft_needed_with_continuity(flights: DataFrame) -> DataFrame:
    """Per carrier, the fewest aircraft that fly its whole schedule without moving empty.

    Any aircraft that has landed at an airport can take any later departure
    there, so an airport must start with as many aircraft as departures ever
    exceed earlier arrivals.  Departures less arrivals are added up within each
    day first, and days are then put together, so that a busy airport spans
    one row per day in a window, not one per flight.
    """
    legs = scheduled_flights(flights, "origin", "destination").where(F.col("carrier_code").isNotNull())
    moves = F.array(
        F.struct(F.col("origin").alias("airport"), since_epoch("flight_date", F.col("departs")).alias("second"), F.lit(1).alias("step")),
        # An aircraft can leave from the second after it landed.
        F.struct(F.col("destination").alias("airport"), since_epoch("flight_date", F.col("arrives") + 1).alias("second"), F.lit(-1).alias("step")),
    )
    place = ["carrier_code", "airport"]
    steps = legs.select("carrier_code", F.inline(moves)).groupBy(*place, "second")
    steps = steps.agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("flights"))
    steps = steps.withColumn("day", F.floor(F.col("second") / DAY))
    within = Window.partitionBy(*place, "day").orderBy("second")
    days = (
        steps.withColumn("missing", F.sum("step").over(within))
        .groupBy(*place, "day")
        .agg(F.max("missing").alias("peak"), F.sum("step").alias("change"), F.sum("flights").alias("flights"))
    )
    before = F.sum("change").over(Window.partitionBy(*place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    needed = days.withColumn("missing", F.coalesce(before, F.lit(0)) + F.col("peak")).groupBy(*place)
    needed = needed.agg(F.greatest(F.lit(0), F.max("missing")).alias("aircraft"), F.sum("flights").alias("flights"))
    return needed.groupBy("carrier_code").agg(F.sum("flights").alias("flights"), F.sum("aircraft").alias("aircraft"))


def overlapping_aircraft_schedules(flights: DataFrame) -> DataFrame:
    """Flights scheduled while their aircraft is due to be on another one: how many others, and an example.

    The flights that overlap one are those that start before it ends, less
    those that end before it starts.  Both are running counts over an
    aircraft's starts and ends, so pairs are never formed, even where a
    placeholder tail number carries a large share of all flights.
    """
    legs = scheduled_flights(flights, "tail_number").select("tail_number", "flight_id", "flight_date", "departs", "arrives")
    # Stored, since dealing moments to ranges reads them twice, and the filter would read every clock time again.
    legs = legs.transform(checkpointed).where("arrives > departs").select(
        "tail_number",
        "flight_id",
        since_epoch("flight_date", F.col("departs")).alias("start"),
        since_epoch("flight_date", F.col("arrives")).alias("end"),
    )
    # At the same second ends go first: those flights don't meet.
    moments = F.array(F.struct(F.col("end").alias("second"), F.lit(False).alias("starts")), F.struct(F.col("start").alias("second"), F.lit(True).alias("starts")))
    moments = legs.select("*", F.inline(moments))
    starts = F.col("starts")
    counted = running(
        moments,
        ["tail_number"],
        ["second", "starts", "flight_id"],
        sums={"started": starts.cast("bigint"), "ended": (~starts).cast("bigint")},
        maxima={
            "longest": F.when(starts, F.struct("end", "flight_id")),
            "latest": F.when(starts, F.struct("start", "flight_id")),
        },
        own_row=False,
    )
    found = counted.groupBy("flight_id", "tail_number").agg(
        F.sum(F.when(starts, -F.col("ended")).otherwise(F.col("started") - 1)).alias("others"),
        F.max(F.when(starts, F.col("longest.flight_id"))).alias("earlier"),
        F.max(F.when(~starts, F.col("latest.flight_id"))).alias("later"),
    )
    # Unless another flight starts during this one, the flight that ends last of those before it overlaps.
    example = F.when(F.col("later") != F.col("flight_id"), F.col("later")).otherwise(F.col("earlier"))
    return found.where("others > 0").select("flight_id", "tail_number", "others", example.alias("example_flight_id"))


def missed_connections_per_airport(
    flights: DataFrame, shortest: int = 45, longest: int = 240
) -> DataFrame:
    """Per carrier and airport, scheduled connections of ``shortest`` to ``longest`` minutes, and those that broke.

    A connection breaks if the actual times leave under ``shortest`` minutes.
    Arrivals and departures of equal times are counted first.  They then meet
    in periods of ``longest`` minutes, so a window touches two periods at most.
    """
    timed = scheduled_flights(flights, "origin", "destination").where(
        F.col("carrier_code").isNotNull() & clock_valid("actual_departure") & clock_valid("actual_arrival")
    )
    # An actual time is taken to lie within half a day of its scheduled one.
    late = lambda actual, due: F.pmod(clock_seconds(actual) - F.col(due) + DAY // 2 - 1, F.lit(DAY)) - (DAY // 2 - 1)
    absolute = lambda second: since_epoch("flight_date", F.col(second))
    landed = timed.groupBy(
        "carrier_code",
        F.col("destination").alias("airport"),
        F.col("origin").alias("origin_before"),
        absolute("arrives").alias("arrives"),
        late("actual_arrival", "arrives").alias("arrival_late"),
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    leaving = timed.groupBy(
        "carrier_code",
        F.col("origin").alias("airport"),
        "destination",
        absolute("departs").alias("departs"),
        late("actual_departure", "departs").alias("departure_late"),
    ).agg(F.count(F.lit(1)).alias("departures"))
    span = 60 * longest
    period = lambda second: F.floor(second / span)
    landed = landed.withColumn(
        "period", F.explode(F.sequence(period(F.col("arrives") + 60 * shortest), period(F.col("arrives") + span)))
    )
    ground = F.col("departs") - F.col("arrives")
    pairs = landed.join(leaving.withColumn("period", period(F.col("departs"))), ["carrier_code", "airport", "period"])
    pairs = pairs.where(ground.between(60 * shortest, span) & (F.col("destination") != F.col("origin_before")))
    count = F.col("arrivals") * F.col("departures")
    broken = ground + F.col("departure_late") - F.col("arrival_late") < 60 * shortest
    return pairs.groupBy("carrier_code", "airport").agg(
        F.sum(count).alias("connections"), F.sum(F.when(broken, count).otherwise(0)).alias("missed")
    )
