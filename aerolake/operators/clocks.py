"""One common clock for all airports, worked out from the schedules.

Schedules give local clocks at both ends and the time between, and so how far
one airport's clock is ahead of the other's.  No table holds time zones.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import clock_minutes, not_cancelled, safe_flight_date
from aerolake.plans.workspace import cut_lineage
from aerolake.schemas import FLIGHT_COLUMNS

DAY = 1440


def _within_half_day(minutes: Column) -> Column:
    """``minutes`` moved by whole days into the range above -720 up to 720."""
    return minutes - DAY * F.ceil((minutes - DAY // 2) / DAY)


def clock_offsets(flights: DataFrame, hub: str | None) -> DataFrame:
    """Minutes that each airport's clock is ahead of the hub's: (airport, hops, offset_minutes).

    Spreads from the hub one leg at a time.  Every flight between a new airport
    and one reached a step before proposes an offset; the most frequent wins,
    the smallest on a tie.  Airports without a path to the hub have no row, and
    without a hub there are none.  Flights are first reduced to counts per
    route and clock difference, so the steps never read them again.
    """
    spark = flights.sparkSession
    reached = spark.createDataFrame([(hub, 0, 0.0)] if hub else [], "airport string, hops bigint, offset_minutes double")
    shift = clock_minutes("CRSArrTime") - clock_minutes("CRSDepTime") - F.col("CRSElapsedTime")
    routes = (
        flights.select("Origin", "Dest", _within_half_day(shift).cast("double").alias("shift")).dropna()
        .groupBy("Origin", "Dest", "shift").agg(F.count(F.lit(1)).alias("n"))
    )
    back = routes.select(F.col("Dest").alias("Origin"), F.col("Origin").alias("Dest"), (-F.col("shift")).alias("shift"), "n")
    links = cut_lineage(routes.unionByName(back))
    frontier = reached
    for hops in count(1):
        offset = _within_half_day(F.col("offset_minutes") + F.col("shift"))
        proposed = (
            links.join(frontier.withColumnRenamed("airport", "Origin"), "Origin")
            .groupBy(F.col("Dest").alias("airport"), offset.alias("offset_minutes")).agg(F.sum("n").alias("n"))
            .join(reached, "airport", "left_anti")
        )
        frontier = cut_lineage(
            proposed.groupBy("airport")
            .agg(F.min_by("offset_minutes", F.struct(-F.col("n"), "offset_minutes")).alias("offset_minutes"))
            .select("airport", F.lit(hops).cast("bigint").alias("hops"), "offset_minutes")
        )
        if frontier.isEmpty():
            return reached
        reached = cut_lineage(reached.unionByName(frontier))


def airborne_by_hour(flights: DataFrame, offsets: DataFrame) -> DataFrame:
    """Flights under way at each full hour of the hub's clock: (date, hour, flights).

    Exact repeats count once.  A flight counts from gate to gate, at every full
    hour from its departure up to, not including, its arrival.
    """
    flown = (
        flights.where(not_cancelled() & F.col("DepDelay").isNotNull() & F.col("ActualElapsedTime").isNotNull())
        .select(*FLIGHT_COLUMNS).distinct()
        .join(offsets.select(F.col("airport").alias("Origin"), "offset_minutes"), "Origin")
    )
    departure = F.unix_date(safe_flight_date()) * DAY + clock_minutes("CRSDepTime") + F.col("DepDelay") - F.col("offset_minutes")
    hours = (
        flown.select(departure.alias("departure"), "ActualElapsedTime")
        .select(
            F.ceil(F.col("departure") / 60).alias("first"),
            (F.ceil((F.col("departure") + F.col("ActualElapsedTime")) / 60) - 1).alias("last"),
        )
        .where("first <= last")
        .select(F.explode(F.sequence("first", "last")).alias("at"))
    )
    return hours.groupBy("at").agg(F.count(F.lit(1)).alias("flights")).select(
        F.date_from_unix_date(F.floor(F.col("at") / 24).cast("int")).alias("date"),
        F.pmod("at", F.lit(24)).cast("int").alias("hour"),
        "flights",
    )
