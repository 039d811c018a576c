"""What an aircraft's flights, one after the other, tell about delays and routes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import clock_seconds, clock_valid, delay_minutes
from flightdeck.operators.sequence import running
from flightdeck.plans.delays import current_flights
from flightdeck.plans.schedules import arrival_after, filled
from flightdeck.session import checkpointed

ORDER = ["flight_date", "departs", "flight_id"]


def root_delay_attribution(flights: DataFrame) -> DataFrame:
    """For every late departure, the flight with which its aircraft's unbroken chain of delays began.

    A flight continues a chain if it left late and the aircraft's flight
    before it arrived late.  The root is thus the last flight up to this one
    that continues none, which is carried forward along the aircraft's flights,
    however long the chain.
    """
    times = ["scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival"]
    legs = current_flights(flights).where(F.col("flight_date").isNotNull() & filled("tail_number"))
    legs = legs.where(reduce(lambda a, b: a & b, map(clock_valid, times))).select(
        "tail_number",
        "flight_id",
        "flight_date",
        clock_seconds("scheduled_departure").alias("departs"),
        (delay_minutes("scheduled_departure", "actual_departure") > 0).alias("left_late"),
        (delay_minutes("scheduled_arrival", "actual_arrival") > 0).alias("arrived_late"),
    )
    ordered = running(
        legs, ["tail_number"], ORDER, sums={"place": F.lit(1)}, maxima={"before": F.struct(*ORDER, "arrived_late")}, own_row=False
    )
    continues = F.col("left_late") & F.coalesce("before.arrived_late", F.lit(False))
    chains = running(ordered, ["tail_number"], ORDER, maxima={"root": F.when(~continues, F.struct(*ORDER, "place"))})
    return chains.where("left_late").select(
        "flight_id", F.col("root.flight_id").alias("root_flight_id"), (F.col("place") - F.col("root.place")).alias("steps")
    )


def delay_known_at_departure(flights: DataFrame) -> DataFrame:
    """For each flight, its aircraft's latest arrival delay that was loaded when it was due to leave.

    A delay is known once the flight was due to arrive and its record had
    loaded.  Known delays and departures are put in one order of time for each
    aircraft, and the latest arrival so far is carried forward to the departures.
    """
    micros = lambda seconds: F.unix_micros(F.col("flight_date").cast("timestamp")) + seconds * 1_000_000
    usable = flights.where(F.col("flight_date").isNotNull() & filled("tail_number") & clock_valid("scheduled_departure"))
    departs = clock_seconds("scheduled_departure")
    arrival = micros(arrival_after(departs, clock_seconds("scheduled_arrival")))
    delays = usable.where(clock_valid("scheduled_arrival") & clock_valid("actual_arrival")).select(
        "tail_number",
        F.greatest(arrival, F.unix_micros("loaded_at")).alias("at"),
        F.struct(
            arrival.alias("arrival"),
            "loaded_at",
            "flight_id",
            delay_minutes("scheduled_arrival", "actual_arrival").alias("delay"),
        ).alias("known"),
    )
    asked = current_flights(flights).where(F.col("flight_date").isNotNull() & filled("tail_number") & clock_valid("scheduled_departure"))
    asked = asked.select("tail_number", micros(departs).alias("at"), "flight_id")
    # What becomes known at the very moment of departure comes too late for it.
    both = asked.withColumn("late", F.lit(0)).unionByName(delays.withColumn("late", F.lit(1)), allowMissingColumns=True)
    order = ["at", "late", "flight_id", "known"]
    found = running(both, ["tail_number"], order, maxima={"last": F.col("known")})
    return found.where("late = 0").select(
        "flight_id", F.col("last.flight_id").alias("known_flight_id"), F.col("last.delay").alias("known_delay")
    )


def frequent_aircraft_rotations(flights: DataFrame, aircraft: int = 5, days: int = 5) -> DataFrame:
    """Airport sequences of three or more stops flown by many aircraft, starting on many days.

    The beginning of a frequent sequence is itself frequent, so each pass
    extends only the runs of sequences found in the last one, by the flight
    that follows each run.
    """
    legs = current_flights(flights).where(
        F.col("flight_date").isNotNull()
        & filled("origin", "destination", "tail_number", "actual_departure")
        & clock_valid("scheduled_departure")
    )
    stops = ["origin", "destination"]
    legs = legs.select("tail_number", "flight_id", "flight_date", clock_seconds("scheduled_departure").alias("departs"), *stops)
    ordered = running(legs, ["tail_number"], ORDER, maxima={"before": F.struct(*ORDER, *stops)}, own_row=False)
    ordered = ordered.where("before.destination = origin").transform(checkpointed)
    following = ordered.select(F.col("before.flight_id").alias("last"), F.col("flight_id").alias("next"), F.col("destination").alias("stop"))
    runs = ordered.select(
        F.array("before.origin", "origin", "destination").alias("airports"),
        "tail_number",
        F.col("before.flight_date").alias("day"),
        F.col("flight_id").alias("last"),
    )
    found = []
    while True:
        counts = runs.groupBy("airports").agg(
            F.countDistinct("tail_number").alias("aircraft"), F.countDistinct("day").alias("days"), F.count("day").alias("runs")
        )
        frequent = counts.where((F.col("aircraft") >= aircraft) & (F.col("days") >= days)).transform(checkpointed)
        found.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        runs = runs.join(frequent.select("airports"), "airports", "left_semi").join(following, "last")
        runs = runs.select(F.concat("airports", F.array("stop")).alias("airports"), "tail_number", "day", F.col("next").alias("last"))
        runs = runs.transform(checkpointed)
