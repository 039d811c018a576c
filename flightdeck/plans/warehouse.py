"""Tables built to be queried by others: record history and the flight fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions import delay_minutes
from flightdeck.operators.versions import latest_per_key
from flightdeck.plans.delays import current_flights
from flightdeck.schemas import FLIGHT_FILE_FIELDS


def flight_record_history(flights: DataFrame) -> DataFrame:
    """Every version of each flight record with the period it was current.

    Rows of one id and load time count once (the one a current-record report
    would choose), and a row that changes nothing starts no version.  The
    last version has no ``valid_to``.  Repeats are gone before the windows,
    which then hold one row per load that carried the flight.
    """
    loads = latest_per_key(flights, ["flight_id", "loaded_at"], ["actual_departure", "actual_arrival"], flights.columns)
    content = [c for c in FLIGHT_FILE_FIELDS if c != "flight_id"]
    in_order = Window.partitionBy("flight_id").orderBy("loaded_at")
    before = F.lag(F.struct(*content)).over(in_order)
    changed = loads.withColumn("_new", before.isNull() | ~before.eqNullSafe(F.struct(*content))).where("_new")
    return changed.select(
        "flight_id",
        F.row_number().over(in_order).alias("version"),
        *content,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"),
    )


def flight_fact_table(flights: DataFrame, airlines: DataFrame, airports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """One row per flight id: its current record with airline, countries, aircraft type and delays.

    A key registered several times takes its greatest row over all columns,
    so no join multiplies a flight; unknown keys leave nulls.
    """
    names = latest_per_key(airlines, "carrier_code", [])
    ports = latest_per_key(airports, "airport_code", []).select("airport_code", "country")
    tails = latest_per_key(aircraft, "tail_number", [])
    return (
        current_flights(flights)
        .join(names.select("carrier_code", F.col("name").alias("airline"), F.col("country").alias("airline_country")), "carrier_code", "left")
        .join(ports.toDF("origin", "origin_country"), "origin", "left")
        .join(ports.toDF("destination", "destination_country"), "destination", "left")
        .join(tails.select("tail_number", F.concat("manufacturer", F.lit(" "), "model").alias("aircraft_type")), "tail_number", "left")
        .select(
            "flight_id",
            "flight_date",
            "carrier_code",
            "airline",
            "airline_country",
            "origin",
            "origin_country",
            "destination",
            "destination_country",
            "tail_number",
            "aircraft_type",
            delay_minutes("scheduled_departure", "actual_departure").alias("departure_delay"),
            delay_minutes("scheduled_arrival", "actual_arrival").alias("arrival_delay"),
        )
    )
