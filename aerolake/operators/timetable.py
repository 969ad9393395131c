"""The carriers' timetable, rebuilt from flight records.

Schedules are published by weekday and period ("daily except Saturday, until
March").  Records only say what was scheduled on each day, so the periods are
the unbroken weekly runs of a service's dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.columns import safe_flight_date

SERVICE = ["UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime", "CRSArrTime", "weekday"]


def timetable(flights: DataFrame) -> DataFrame:
    """One row per service and period in which it was scheduled every week.

    A service is a carrier's flight number between two airports at the same
    scheduled times on one weekday (1 is Monday).  Cancelled and diverted
    flights were scheduled too; ``days_cancelled`` counts dates on which the
    service never flew.  Repeated rows change nothing.
    """
    dated = flights.withColumn("date", safe_flight_date()).where("UniqueCarrier is not null and date is not null")
    days = (
        dated.withColumn("weekday", (F.weekday("date") + 1).cast("int"))
        .groupBy(*SERVICE, "date")
        .agg(F.min(F.coalesce(F.col("Cancelled") == 1, F.lit(False))).alias("cancelled"))
    )
    # Dates a week apart keep the same distance from 7 days for each date before them.
    number = F.row_number().over(Window.partitionBy(*SERVICE).orderBy("date"))
    return (
        days.withColumn("run", F.date_sub("date", 7 * number))
        .groupBy(*SERVICE, "run")
        .agg(
            F.min("date").alias("valid_from"),
            F.max("date").alias("valid_to"),
            F.count("*").alias("days_scheduled"),
            F.count_if("cancelled").alias("days_cancelled"),
        )
        .drop("run")
    )
