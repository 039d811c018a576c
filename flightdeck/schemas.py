"""Fixed schemas of the input tables.

Readers always pass these schemas, so nothing is inferred from the data and a
column that is missing from a file reads as null instead of failing.
"""

from pyspark.sql import types as T

FLIGHTS = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("carrier_code", T.StringType()),
        T.StructField("flight_number", T.IntegerType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("tail_number", T.StringType()),
        T.StructField("scheduled_departure", T.StringType()),
        T.StructField("scheduled_arrival", T.StringType()),
        T.StructField("actual_departure", T.StringType()),
        T.StructField("actual_arrival", T.StringType()),
        T.StructField("distance", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The twelve fields of a delivered flight file line, in file order.
FLIGHT_FILE_FIELDS = [f.name for f in FLIGHTS.fields if f.name != "loaded_at"]

FLIGHT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

AIRCRAFT = T.StructType(
    [
        T.StructField("tail_number", T.StringType()),
        T.StructField("owner_type", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("issue_date", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("aircraft_type", T.StringType()),
        T.StructField("engine_type", T.StringType()),
        T.StructField("year", T.StringType()),
    ]
)

AIRLINES = T.StructType(
    [
        T.StructField("carrier_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

AIRPORTS = T.StructType(
    [
        T.StructField("airport_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

TABLES = {
    "flights": FLIGHTS,
    "flight_lines": FLIGHT_LINES,
    "aircraft": AIRCRAFT,
    "airlines": AIRLINES,
    "airports": AIRPORTS,
}
