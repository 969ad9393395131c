"""Delay and cancellation reports: grouped measures over flights or the fact.

All reports share one set of measures (see ``delay_measures``): flights,
cancelled, diverted and delayed counts, the cancellation and delay rates, and
mean departure and arrival delays.  Each is one ``groupBy`` whose partial
aggregation runs before the shuffle, so a hot key (the hub airport holds a
tenth of all rows) costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.columns import (
    DELAY_THRESHOLD_MINUTES,
    cancellation_reason,
    dep_hour,
    fill_delay,
    is_delayed,
    month_start,
    not_cancelled,
)
from aerolake.operators.joins import left_lookup_join
from aerolake.schemas import CAUSE_COLUMNS

MEASURE_COLUMNS = [
    "flights",
    "cancelled",
    "diverted",
    "delayed",
    "cancellation_rate",
    "delay_rate",
    "avg_dep_delay",
    "avg_arr_delay",
]


def _partial_measures(dep: Column, arr: Column, threshold: float) -> list[Column]:
    nc = not_cancelled("Cancelled")
    arrived = nc & ~F.coalesce(F.col("Diverted") == 1, F.lit(False))
    return [
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("diverted"),
        F.count_if(is_delayed(dep, arr, "Cancelled", threshold)).alias("delayed"),
        F.sum(F.when(nc, fill_delay(dep))).alias("__dep_sum"),
        F.count_if(nc).alias("__dep_n"),
        F.sum(F.when(arrived, fill_delay(arr))).alias("__arr_sum"),
        F.count_if(arrived).alias("__arr_n"),
    ]


def _final_measures() -> list[Column]:
    return [
        F.col("flights"),
        F.col("cancelled"),
        F.col("diverted"),
        F.col("delayed"),
        F.try_divide(F.col("cancelled"), F.col("flights")).cast("double").alias("cancellation_rate"),
        F.try_divide(F.col("delayed"), F.col("flights") - F.col("cancelled"))
        .cast("double")
        .alias("delay_rate"),
        F.try_divide(F.col("__dep_sum"), F.col("__dep_n")).cast("double").alias("avg_dep_delay"),
        F.try_divide(F.col("__arr_sum"), F.col("__arr_n")).cast("double").alias("avg_arr_delay"),
    ]


def delay_report(
    df: DataFrame,
    keys: list[str | Column],
    dep: str = "DepDelay",
    arr: str = "ArrDelay",
    threshold: float = DELAY_THRESHOLD_MINUTES,
) -> DataFrame:
    """One row per group of ``keys`` with the shared delay measures.

    ``dep``/``arr`` name the delay columns; missing delays count as 0.  A
    flight is delayed when not cancelled and either delay is at least
    ``threshold``; means skip cancelled (and, for arrivals, diverted) rows;
    a zero denominator gives NULL.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    agg = df.groupBy(*key_cols).agg(*_partial_measures(F.col(dep), F.col(arr), threshold))
    return agg.select(*agg.columns[: len(keys)], *_final_measures())


def fact_delay_report(fact: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Delay report over fact rows, from the filled delay columns."""
    return delay_report(fact, keys, dep="depdelay_filled", arr="arrdelay_filled")


# --- reports over the flight fact -------------------------------------------------


def flight_delay_flags(fact: DataFrame, threshold: float = DELAY_THRESHOLD_MINUTES) -> DataFrame:
    """Each fact row with its is_delayed flag (never NULL)."""
    return fact.select(
        "date", "Origin", "Dest", "UniqueCarrier", "FlightNum", "TailNum", "Cancelled",
        "depdelay_filled", "arrdelay_filled",
        is_delayed("depdelay_filled", "arrdelay_filled", "Cancelled", threshold).alias("is_delayed"),
    )


def monthly_delay_report(fact: DataFrame) -> DataFrame:
    """One row per flight month (first day of the month; NULL dates together)."""
    return fact_delay_report(fact, [F.trunc("date", "month").alias("flight_month")])


def origin_airport_delay_report(fact: DataFrame) -> DataFrame:
    """One row per origin airport row, with name and coordinates for mapping."""
    return fact_delay_report(
        fact,
        ["Origin", "origin_airport_name", "origin_airport_latitude", "origin_airport_longitude"],
    )


def origin_city_delay_report(fact: DataFrame) -> DataFrame:
    """One row per origin city; unknown airports and missing cities form NULL."""
    return fact_delay_report(fact, ["origin_airport_city"])


def city_pair_delay_report(fact: DataFrame) -> DataFrame:
    return fact_delay_report(fact, ["origin_airport_city", "dest_airport_city"])


def aircraft_type_delay_report(fact: DataFrame) -> DataFrame:
    return fact_delay_report(fact, ["plane_manufacturer", "plane_engine_type"])


# --- reports over the flights table ----------------------------------------------


def dest_airport_delay_report(flights: DataFrame) -> DataFrame:
    return delay_report(flights, ["Dest"])


def carrier_monthly_performance(flights: DataFrame) -> DataFrame:
    return delay_report(flights, ["UniqueCarrier", month_start().alias("flight_month")])


def route_delay_report(flights: DataFrame) -> DataFrame:
    """Per directed route, with the mean of recorded distances."""
    nc = not_cancelled("Cancelled")
    arrived = nc & ~F.coalesce(F.col("Diverted") == 1, F.lit(False))
    dep, arr = F.col("DepDelay"), F.col("ArrDelay")
    agg = flights.groupBy("Origin", "Dest").agg(
        F.avg("Distance").alias("avg_distance"),
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("diverted"),
        F.count_if(is_delayed(dep, arr)).alias("delayed"),
        F.sum(F.when(nc, fill_delay(dep))).alias("__dep_sum"),
        F.count_if(nc).alias("__dep_n"),
        F.sum(F.when(arrived, fill_delay(arr))).alias("__arr_sum"),
        F.count_if(arrived).alias("__arr_n"),
    )
    return agg.select("Origin", "Dest", F.col("avg_distance").cast("double"), *_final_measures())


def departure_hour_delay_profile(flights: DataFrame) -> DataFrame:
    return delay_report(flights, [dep_hour("CRSDepTime").cast("bigint").alias("dep_hour")])


def day_of_week_delay_profile(flights: DataFrame) -> DataFrame:
    return delay_report(flights, ["DayOfWeek"])


def distance_band_delay_report(flights: DataFrame, band_miles: int = 250) -> DataFrame:
    band = (F.floor(F.col("Distance") / band_miles) * band_miles).cast("bigint")
    return delay_report(flights, [band.alias("distance_band")])


def state_delay_report(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per origin state and year; a code listed k times counts k times."""
    states = airports.select(F.col("iata").alias("__iata"), F.col("state"))
    joined = left_lookup_join(flights, states, "Origin", "__iata")
    return delay_report(joined, ["state", "Year"])


def plane_age_delay_report(flights: DataFrame, planes: DataFrame, band_years: int = 5) -> DataFrame:
    """Per aircraft-age band (flight Year minus build year, in 5-year bands)."""
    built = planes.select(F.col("tailnum").alias("__tail"), F.col("year").alias("__built"))
    joined = left_lookup_join(flights, built, "TailNum", "__tail")
    age = F.col("Year") - F.col("__built")
    band = F.when(
        F.col("__built").isNotNull() & (F.col("__built") != 0) & (age >= 0),
        F.floor(age / band_years) * band_years,
    ).cast("bigint")
    return delay_report(joined, [band.alias("age_band")])


def taxi_out_congestion_by_airport_hour(flights: DataFrame) -> DataFrame:
    return (
        flights.where(F.col("TaxiOut").isNotNull())
        .groupBy("Origin", dep_hour("CRSDepTime").cast("bigint").alias("dep_hour"))
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.avg("TaxiOut").alias("avg_taxi_out"),
            F.max("TaxiOut").alias("max_taxi_out"),
        )
    )


def arrival_delay_histogram(flights: DataFrame, bin_minutes: int = 15) -> DataFrame:
    bin_start = (F.floor(F.col("ArrDelay") / bin_minutes) * bin_minutes).cast("bigint")
    return (
        flights.where(F.col("ArrDelay").isNotNull())
        .groupBy("Year", bin_start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("legs"))
    )


def monthly_report_rollup(flights: DataFrame) -> DataFrame:
    """Carrier-month rows with month, year and grand-total subtotals.

    Flights are counted per carrier and month first, so ``rollup`` copies only
    those few rows for its four levels; ``grouping_id`` tells a real NULL
    carrier apart from a subtotal row.
    """
    keys = ["Year", "Month", "UniqueCarrier"]
    counts = flights.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(is_delayed("DepDelay", "ArrDelay")).alias("delayed"),
    )
    agg = counts.rollup(*keys).agg(
        F.grouping_id(*keys).alias("__gid"),
        *[F.sum(c).alias(c) for c in ("flights", "cancelled", "delayed")],
    )
    level = (
        F.when(F.col("__gid") == 0, "carrier_month")
        .when(F.col("__gid") == 1, "month")
        .when(F.col("__gid") == 3, "year")
        .otherwise("total")
    )
    return agg.select(
        level.alias("level"), "Year", "Month", "UniqueCarrier", "flights", "cancelled", "delayed"
    )


def cancellation_reason_pivot(flights: DataFrame) -> DataFrame:
    """One row per year, cancellations per reason as columns (0 when none)."""
    code = F.col("CancellationCode")
    cancelled = flights.where(F.col("Cancelled") == 1)
    agg = cancelled.groupBy("Year").agg(
        F.count_if(code == "A").alias("carrier"),
        F.count_if(code == "B").alias("weather"),
        F.count_if(code == "C").alias("nas"),
        F.count_if(code == "D").alias("security"),
        F.count(F.lit(1)).alias("total"),
    )
    unknown = F.col("total") - F.col("carrier") - F.col("weather") - F.col("nas") - F.col("security")
    return agg.select(
        "Year", "carrier", "weather", "nas", "security", unknown.alias("unknown"), "total"
    )


def cancellation_reasons_by_month(flights: DataFrame) -> DataFrame:
    """Cancellations per month and reason, with the reason's share of the month."""
    counts = (
        flights.where(F.col("Cancelled") == 1)
        .groupBy(month_start().alias("flight_month"), cancellation_reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("cancellations"))
    )
    # At most five reasons per month: the window partition is tiny.
    month_total = F.sum("cancellations").over(Window.partitionBy("flight_month"))
    return counts.select(
        "flight_month", "reason", "cancellations",
        (F.col("cancellations") / month_total).alias("share"),
    )


def carrier_market_share_by_airport(flights: DataFrame) -> DataFrame:
    counts = flights.groupBy("Origin", "Year", "UniqueCarrier").agg(
        F.count(F.lit(1)).alias("departures")
    )
    total = F.sum("departures").over(Window.partitionBy("Origin", "Year"))
    return counts.select(
        "Origin", "Year", "UniqueCarrier", "departures",
        (F.col("departures") / total).alias("share"),
    )


def competing_carriers_per_route(flights: DataFrame) -> DataFrame:
    return (
        flights.where(not_cancelled())
        .groupBy("Origin", "Dest", "Year")
        .agg(
            F.count_distinct("UniqueCarrier").alias("carriers"),
            F.count(F.lit(1)).alias("legs"),
        )
    )


def fleet_utilization_by_tail_month(flights: DataFrame) -> DataFrame:
    return (
        flights.where(not_cancelled() & F.col("TailNum").isNotNull())
        .groupBy("TailNum", month_start().alias("flight_month"))
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.sum("CRSElapsedTime").alias("block_minutes"),
            F.count_distinct("UniqueCarrier").alias("carriers"),
        )
    )


def diversion_report_by_airport(flights: DataFrame) -> DataFrame:
    nc = not_cancelled()
    agg = flights.groupBy("Origin", "Year").agg(
        F.count_if(nc).alias("operated"),
        F.count_if(nc & (F.col("Diverted") == 1)).alias("diverted"),
    )
    return agg.select(
        "Origin", "Year", "operated", "diverted",
        F.try_divide(F.col("diverted"), F.col("operated")).cast("double").alias("diversion_rate"),
    )


def delay_cause_minutes_by_month(flights: DataFrame) -> DataFrame:
    any_cause = F.greatest(*[F.col(c).isNotNull() for c in CAUSE_COLUMNS])
    names = ["carrier_minutes", "weather_minutes", "nas_minutes", "security_minutes",
             "late_aircraft_minutes"]
    agg = (
        flights.where(any_cause)
        .groupBy(month_start().alias("flight_month"))
        .agg(
            F.count(F.lit(1)).alias("flights_with_causes"),
            *[F.sum(c).alias(n) for c, n in zip(CAUSE_COLUMNS, names)],
        )
    )
    total = None
    for n in names:
        term = F.coalesce(F.col(n), F.lit(0.0))
        total = term if total is None else total + term
    return agg.select("flight_month", "flights_with_causes", *names, total.alias("total_minutes"))


def delay_cause_share_by_carrier(flights: DataFrame) -> DataFrame:
    any_cause = F.greatest(*[F.col(c).isNotNull() for c in CAUSE_COLUMNS])
    names = ["carrier_share", "weather_share", "nas_share", "security_share",
             "late_aircraft_share"]
    row_total = None
    for c in CAUSE_COLUMNS:
        term = F.coalesce(F.col(c), F.lit(0.0))
        row_total = term if row_total is None else row_total + term
    agg = (
        flights.where(any_cause)
        .groupBy("UniqueCarrier")
        .agg(
            F.sum(row_total).alias("total_minutes"),
            *[F.sum(c).alias(f"__{c}") for c in CAUSE_COLUMNS],
        )
    )
    shares = [
        F.when(F.col("total_minutes") != 0, F.col(f"__{c}") / F.col("total_minutes")).alias(n)
        for c, n in zip(CAUSE_COLUMNS, names)
    ]
    return agg.select("UniqueCarrier", "total_minutes", *shares)


def schedule_padding_by_route(flights: DataFrame) -> DataFrame:
    """Scheduled against actual block time per directed route and year.

    Over flights that operated and arrived with both durations recorded:
    mean scheduled and actual elapsed minutes, their mean difference (the
    padding airlines build into schedules) and the share arriving early.
    """
    arrived = flights.where(
        not_cancelled()
        & ~F.coalesce(F.col("Diverted") == 1, F.lit(False))
        & F.col("CRSElapsedTime").isNotNull()
        & F.col("ActualElapsedTime").isNotNull()
    )
    return arrived.groupBy("Origin", "Dest", "Year").agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg("CRSElapsedTime").alias("avg_scheduled_minutes"),
        F.avg("ActualElapsedTime").alias("avg_actual_minutes"),
        F.avg(F.col("CRSElapsedTime") - F.col("ActualElapsedTime")).alias("avg_padding_minutes"),
        (F.count_if(F.col("ArrDelay") < 0) / F.count(F.lit(1))).alias("early_share"),
    )


def carrier_route_share_shift(flights: DataFrame) -> DataFrame:
    """Each carrier's share of a directed route's flown legs, against the year before.

    Over legs not cancelled; a NULL carrier is its own group.  prior_share
    is NULL when the carrier did not fly the route the year before, and
    change is NULL then as well.
    """
    legs = (
        flights.where(not_cancelled())
        .groupBy("Origin", "Dest", "Year", "UniqueCarrier")
        .agg(F.count(F.lit(1)).alias("legs"))
    )
    # One window partition per route-year holds one row per carrier.
    route_total = F.sum("legs").over(Window.partitionBy("Origin", "Dest", "Year"))
    shares = legs.select("Origin", "Dest", "Year", "UniqueCarrier", "legs",
                         (F.col("legs") / route_total).alias("share"))
    prior = shares.select(
        F.col("Origin").alias("p_origin"),
        F.col("Dest").alias("p_dest"),
        (F.col("Year") + 1).alias("p_year"),
        F.col("UniqueCarrier").alias("p_carrier"),
        F.col("share").alias("prior_share"),
    )
    keys = (
        F.col("Origin").eqNullSafe(F.col("p_origin"))
        & F.col("Dest").eqNullSafe(F.col("p_dest"))
        & (F.col("Year") == F.col("p_year"))
        & F.col("UniqueCarrier").eqNullSafe(F.col("p_carrier"))
    )
    joined = shares.join(prior, keys, "left")
    return joined.select(
        "Origin", "Dest", "Year", "UniqueCarrier", "legs", "share", "prior_share",
        (F.col("share") - F.col("prior_share")).alias("change"),
    )
