"""Column names and types of every table the package reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of a flight record, in the order of the yearly CSV header.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("Year", T.LongType()),
    ("Month", T.LongType()),
    ("DayofMonth", T.LongType()),
    ("DayOfWeek", T.LongType()),
    ("DepTime", T.DoubleType()),
    ("CRSDepTime", T.LongType()),
    ("ArrTime", T.DoubleType()),
    ("CRSArrTime", T.LongType()),
    ("UniqueCarrier", T.StringType()),
    ("FlightNum", T.LongType()),
    ("TailNum", T.StringType()),
    ("ActualElapsedTime", T.DoubleType()),
    ("CRSElapsedTime", T.DoubleType()),
    ("AirTime", T.DoubleType()),
    ("ArrDelay", T.DoubleType()),
    ("DepDelay", T.DoubleType()),
    ("Origin", T.StringType()),
    ("Dest", T.StringType()),
    ("Distance", T.LongType()),
    ("TaxiIn", T.DoubleType()),
    ("TaxiOut", T.DoubleType()),
    ("Cancelled", T.LongType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.LongType()),
    ("CarrierDelay", T.DoubleType()),
    ("WeatherDelay", T.DoubleType()),
    ("NASDelay", T.DoubleType()),
    ("SecurityDelay", T.DoubleType()),
    ("LateAircraftDelay", T.DoubleType()),
]

FLIGHT_COLUMNS: list[str] = [name for name, _ in FLIGHT_FIELDS]
FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])

# The five arrival-delay cause columns, in record order.
CAUSE_COLUMNS: list[str] = [
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

AIRPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("iata", T.StringType()),
    ("airport", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("country", T.StringType()),
    ("lat", T.DoubleType()),
    ("long", T.DoubleType()),
]

CARRIER_FIELDS: list[tuple[str, T.DataType]] = [
    ("Code", T.StringType()),
    ("Description", T.StringType()),
]

PLANE_FIELDS: list[tuple[str, T.DataType]] = [
    ("tailnum", T.StringType()),
    ("type", T.StringType()),
    ("manufacturer", T.StringType()),
    ("issue_date", T.StringType()),
    ("model", T.StringType()),
    ("status", T.StringType()),
    ("aircraft_type", T.StringType()),
    ("engine_type", T.StringType()),
    ("year", T.LongType()),
]

# Lookup tables: declared columns and the key each flight column joins on.
LOOKUP_FIELDS = {
    "airports": AIRPORT_FIELDS,
    "carriers": CARRIER_FIELDS,
    "plane_data": PLANE_FIELDS,
}
LOOKUP_KEYS = {"airports": "iata", "carriers": "Code", "plane_data": "tailnum"}

# Raw lines of delivered flight files, one row per line.
LANDED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Staging adds the flight date and three labels to the 29 flight columns.
STAGED_EXTRA_COLUMNS: list[str] = [
    "Date",
    "diversion_status",
    "cancellation_status",
    "cancellation_code_description",
]
STAGED_COLUMNS: list[str] = FLIGHT_COLUMNS + STAGED_EXTRA_COLUMNS

# The 39 columns of the wide flight fact, in order.
FACT_COLUMNS: list[str] = [
    "date",
    "deptime_filled",
    "CRSDepTime",
    "arrtime_filled",
    "CRSArrTime",
    "UniqueCarrier",
    "carrier_description",
    "FlightNum",
    "TailNum",
    "plane_type",
    "plane_manufacturer",
    "plane_engine_type",
    "plane_aircraft_type",
    "ActualElapsedTime",
    "CRSElapsedTime",
    "AirTime",
    "arrdelay_filled",
    "depdelay_filled",
    "Distance",
    "Origin",
    "origin_airport_name",
    "origin_airport_latitude",
    "origin_airport_longitude",
    "origin_airport_city",
    "Dest",
    "dest_airport_name",
    "dest_airport_longitude",
    "dest_airport_latitude",
    "dest_airport_city",
    "diversion_status",
    "Diverted",
    "cancellation_status",
    "Cancelled",
    "cancellation_code_description",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

# Physical partition column of the stored fact (first day of the flight month).
FACT_PARTITION_COLUMN = "flight_month"
