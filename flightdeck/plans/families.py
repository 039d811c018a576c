"""Flights per aircraft model family.

The family of an aircraft is its capitalised maker plus the first three
characters of its model: ``CESSNA 172S`` and ``CESSNA 172M`` are both
``Cessna 172``.  Flights are matched to aircraft by tail number; every pair
of a flight row and an aircraft row counts, so a tail registered twice
counts its flights twice, and cancelled flights count because the aircraft
was still scheduled.

Plan shape: the filtered aircraft dimension is broadcast, so the flight
table is never shuffled; the only shuffle carries partial counts per family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions import family_label, integer_text
from flightdeck.operators.ranking import sort_within_partitions, top_k, top_k_per_group


def qualifying_aircraft(
    aircraft: DataFrame, manufacturer: str | None = "CESSNA", require_year: bool = True
) -> DataFrame:
    """Aircraft rows eligible for family counts: (tail_number, manufacturer, family).

    ``manufacturer`` is matched exactly (case and spaces count); ``None``
    keeps every non-null maker.  With ``require_year`` the build year must be
    an optional ``-`` followed by digits, so ``None``, ``''`` and padded years
    drop out.
    """
    cond = F.col("model").isNotNull() & F.col("manufacturer").isNotNull()
    if manufacturer is not None:
        cond = cond & (F.col("manufacturer") == F.lit(manufacturer))
    if require_year:
        cond = cond & integer_text("year")
    return aircraft.where(cond).select(
        "tail_number", "manufacturer", family_label("manufacturer", "model").alias("family")
    )


def flights_with_family(
    flights: DataFrame, aircraft: DataFrame, manufacturer: str | None = "CESSNA", require_year: bool = True
) -> DataFrame:
    """One (manufacturer, family) row per pair of a flight and a qualifying aircraft row."""
    dims = qualifying_aircraft(aircraft, manufacturer, require_year)
    return (
        flights.where(F.col("tail_number").isNotNull())
        .select("tail_number")
        .join(dims, "tail_number")
        .select("manufacturer", "family")
    )


def family_flight_counts(
    flights: DataFrame, aircraft: DataFrame, manufacturer: str = "CESSNA", require_year: bool = True
) -> DataFrame:
    """Flights per model family of one maker: (model, flights)."""
    return (
        flights_with_family(flights, aircraft, manufacturer, require_year)
        .groupBy(F.col("family").alias("model"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def top_families(
    flights: DataFrame,
    aircraft: DataFrame,
    manufacturer: str = "CESSNA",
    k: int = 3,
    require_year: bool = True,
) -> DataFrame:
    """The ``k`` most-flown families of one maker, most flights first, ties by label."""
    counts = family_flight_counts(flights, aircraft, manufacturer, require_year)
    return top_k(counts, k, F.col("flights").desc(), F.col("model").asc())


def families_sorted_per_partition(
    flights: DataFrame, aircraft: DataFrame, manufacturer: str = "CESSNA", require_year: bool = True
) -> DataFrame:
    """Family counts sorted by count, descending, inside each partition only.

    This is the partial order a parallel "sort, then take the first rows"
    sees before its final merge; ``top_families`` is the true global top-k.
    """
    counts = family_flight_counts(flights, aircraft, manufacturer, require_year)
    return sort_within_partitions(counts, F.col("flights").desc(), F.col("model").asc())


def top_families_per_manufacturer(flights: DataFrame, aircraft: DataFrame, k: int = 3) -> DataFrame:
    """For every maker (exact spelling), its ``k`` most-flown families."""
    counts = (
        flights_with_family(flights, aircraft, manufacturer=None, require_year=True)
        .groupBy("manufacturer", "family")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    ranked = top_k_per_group(
        counts, ["manufacturer"], k, F.col("flights").desc(), F.col("family").asc()
    )
    return ranked.select("manufacturer", "family", "flights")


def _type_pairs(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    dims = (
        aircraft.where(F.col("manufacturer").isNotNull()).select("tail_number", "manufacturer", "model")
    )
    return (
        flights.where(F.col("tail_number").isNotNull())
        .select("tail_number")
        .join(dims, "tail_number")
    )


def manufacturer_flight_share(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights per maker (exact spelling) and their share of all matched flights.

    The share divides by a total over the per-maker rows, whose number is
    bounded by the aircraft registry, not by the flight volume.
    """
    counts = _type_pairs(flights, aircraft).groupBy("manufacturer").agg(
        F.count(F.lit(1)).alias("flights")
    )
    total = F.sum("flights").over(Window.partitionBy())
    return counts.select("manufacturer", "flights", (F.col("flights") / total).alias("share"))


def model_flight_rollup(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights per (maker, model) with maker subtotals and a grand total.

    Counting happens once per (maker, model) over the flight pairs; the
    rollup then runs over those few counts instead of expanding every flight.
    """
    counts = (
        _type_pairs(flights, aircraft)
        .where(F.col("model").isNotNull())
        .groupBy("manufacturer", "model")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rolled = counts.rollup("manufacturer", "model").agg(
        F.sum("n").alias("flights"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "model").when(F.col("_gid") == 1, "manufacturer").otherwise("total")
    )
    return rolled.select(level.alias("level"), "manufacturer", "model", F.col("flights").cast("bigint"))
