"""Which aircraft types each airline flies, out of the airports of one country.

A flight counts for an airport country when its origin equals an airport
code listed under that country; for an aircraft type through its tail
number; and for an airline name through its carrier code.  All matches are
exact, and every combination of matching rows counts once, so a dimension
key listed twice doubles its flights.  Cancelled flights count: the
aircraft was still assigned.

Plan shape: the three dimensions are filtered and projected first, checked
for size and broadcast, so the star join runs inside the scan stage of the
flight table.  The only shuffle carries partial counts per (airline, type);
ranking and list building run on those counts, never on flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import cessna_family_label, type_label
from flightdeck.operators.ranking import attach_group_lists, ranked_lists


def flights_from_airports(
    flights: DataFrame, airports: DataFrame, country: str | None = "USA"
) -> DataFrame:
    """(carrier_code, origin, tail_number[, country]) per flight and matching airport row.

    With ``country=None`` every airport row with a country matches and the
    country is kept, so a code listed under two countries counts in both.
    """
    cond = F.col("country").isNotNull()
    if country is not None:
        cond = cond & (F.col("country") == F.lit(country))
    cols = [F.col("airport_code").alias("origin")]
    if country is None:
        cols.append("country")
    ports = airports.where(cond).select(*cols)
    rows = flights.where(
        F.col("carrier_code").isNotNull() & F.col("origin").isNotNull() & F.col("tail_number").isNotNull()
    ).select("carrier_code", "origin", "tail_number")
    return rows.join(ports, "origin").select(
        "carrier_code", "origin", "tail_number", *(["country"] if country is None else [])
    )


def aircraft_labels(aircraft: DataFrame, cessna_families: bool = False) -> DataFrame:
    """(tail_number, model label) per aircraft row with a maker and a model.

    The label is ``<maker> <model>``; with ``cessna_families`` only maker
    ``CESSNA`` counts and the label is its model family (``Cessna 172``).
    """
    cond = F.col("manufacturer").isNotNull() & F.col("model").isNotNull()
    if cessna_families:
        cond = cond & (F.col("manufacturer") == F.lit("CESSNA"))
        label = cessna_family_label("model")
    else:
        label = type_label("manufacturer", "model")
    return aircraft.where(cond).select("tail_number", label.alias("model"))


def airline_type_rows(
    flights: DataFrame,
    airports: DataFrame,
    aircraft: DataFrame,
    airlines: DataFrame,
    country: str | None = "USA",
    cessna_families: bool = False,
) -> DataFrame:
    """The star join: one ([country,] airline, model) row per matching combination."""
    base = flights_from_airports(flights, airports, country)
    types = aircraft_labels(aircraft, cessna_families)
    names = (
        airlines.where(F.col("name").isNotNull()).select("carrier_code", F.col("name").alias("airline"))
    )
    keep = (["country"] if country is None else []) + ["airline", "model"]
    return base.join(types, "tail_number").join(names, "carrier_code").select(*keep)


def airline_type_counts(
    flights: DataFrame,
    airports: DataFrame,
    aircraft: DataFrame,
    airlines: DataFrame,
    country: str | None = "USA",
    cessna_families: bool = False,
) -> DataFrame:
    """Flights per ([country,] airline, model)."""
    rows = airline_type_rows(flights, airports, aircraft, airlines, country, cessna_families)
    keys = [c for c in rows.columns]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"))


def airline_top_types(
    flights: DataFrame,
    airports: DataFrame,
    aircraft: DataFrame,
    airlines: DataFrame,
    country: str | None = "USA",
    k: int = 5,
    cessna_families: bool = False,
) -> DataFrame:
    """Per airline (and per country when ``country`` is None): its ``k`` most-flown types.

    Types are ordered by flights descending, then label ascending; the
    list holds at most ``k`` labels and ties never extend it.
    """
    counts = airline_type_counts(flights, airports, aircraft, airlines, country, cessna_families)
    group = (["country"] if country is None else []) + ["airline"]
    return ranked_lists(counts, group, "model", k, F.col("flights").desc(), F.col("model").asc())


def airline_type_rows_with_list(
    flights: DataFrame,
    airports: DataFrame,
    aircraft: DataFrame,
    airlines: DataFrame,
    country: str = "USA",
    k: int = 5,
) -> DataFrame:
    """Every (airline, type) count, each carrying its airline's ranked type list."""
    counts = airline_type_counts(flights, airports, aircraft, airlines, country)
    lists = ranked_lists(counts, ["airline"], "model", k, F.col("flights").desc(), F.col("model").asc())
    return attach_group_lists(counts, lists, ["airline"]).select("airline", "model", "flights", "models")


def one_list_row_per_airline(rows_with_list: DataFrame) -> DataFrame:
    """Collapse list-carrying rows to one row per airline.

    Every row of an airline carries the same list, so keeping any one of
    them is deterministic.
    """
    return rows_with_list.dropDuplicates(["airline"]).select("airline", "models")


def flights_per_origin_country(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flight rows per country of the origin airport (unknown origins are absent)."""
    ports = (
        airports.where(F.col("country").isNotNull()).select(
            F.col("airport_code").alias("origin"), "country"
        )
    )
    return (
        flights.where(F.col("origin").isNotNull())
        .select("origin")
        .join(ports, "origin")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def fleet_age_per_carrier(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Per carrier code: distinct aircraft flown and their mean build year.

    Only four-digit years count.  The mean runs over distinct (tail, year)
    pairs, so a tail registered with two years counts twice.
    """
    used = (
        flights.where(F.col("carrier_code").isNotNull() & F.col("tail_number").isNotNull())
        .select("carrier_code", "tail_number")
        .distinct()
    )
    years = (
        aircraft.where(F.col("year").rlike(r"^[0-9]{4}\z"))
        .select("tail_number", F.col("year").cast("int").alias("year"))
        .distinct()
    )
    return (
        used.join(years, "tail_number")
        .groupBy("carrier_code")
        .agg(F.countDistinct("tail_number").alias("tails"), F.avg("year").alias("mean_year"))
    )
