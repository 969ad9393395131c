"""Jobs around the flight fact: staging, the fact build and its reports.

Each job takes the session and the folder holding the tables, and returns a
DataFrame.  Jobs that store a table write it under a fresh folder of the
shared checkpoint root and return the stored rows read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import reports
from aerolake.operators.fact import build_fact
from aerolake.operators.staging import register_staging_view, stage_flights, staged_sample
from aerolake.plans.fact_store import read_fact, read_month_range, store_fact
from aerolake.plans.workspace import new_run_dir
from aerolake.sources.tables import read_airports, read_carriers, read_flights, read_planes


def fact_plan(spark: SparkSession, tables_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """The fact as a lazy plan over the stored flights and lookups."""
    flights = read_flights(spark, tables_dir) if flights is None else flights
    return build_fact(
        stage_flights(flights),
        read_airports(spark, tables_dir),
        read_carriers(spark, tables_dir),
        read_planes(spark, tables_dir),
    )


def fact_plan_from_catalog(spark: SparkSession, database: str) -> DataFrame:
    """The fact as a lazy plan over catalog tables flights, airports, carriers, plane_data."""
    from aerolake.sources.tables import typed_flights

    return build_fact(
        stage_flights(typed_flights(spark.table(f"{database}.flights"))),
        spark.table(f"{database}.airports"),
        spark.table(f"{database}.carriers"),
        spark.table(f"{database}.plane_data"),
    )


def staged_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view over the flights table."""
    return register_staging_view(read_flights(spark, tables_dir))


def staged_flights_test_sample(
    spark: SparkSession, tables_dir: str, is_test_run: bool = True
) -> DataFrame:
    """Staging in test-run mode: any 100 rows, before any join."""
    return staged_sample(stage_flights(read_flights(spark, tables_dir)), is_test_run)


def _stored_fact(spark: SparkSession, tables_dir: str) -> str:
    """Where the fact over the stored flights and lookups now lies."""
    path = new_run_dir(spark, "flight_fact")
    lookups = read_airports(spark, tables_dir), read_carriers(spark, tables_dir), read_planes(spark, tables_dir)
    store_fact(stage_flights(read_flights(spark, tables_dir)), *lookups, path)
    return path


def build_flight_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact, store it partitioned by month, and return the stored rows."""
    return read_fact(spark, _stored_fact(spark, tables_dir))


def flight_delay_flags(spark: SparkSession, tables_dir: str, threshold: float = 15) -> DataFrame:
    """Each fact row with its delayed flag (not cancelled, 15+ minutes late)."""
    return reports.flight_delay_flags(fact_plan(spark, tables_dir), threshold)


def monthly_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly flights, cancellations, diversions, delays and mean delays over the fact."""
    return reports.monthly_delay_report(fact_plan(spark, tables_dir))


def origin_airport_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay report per origin airport with name and coordinates, over the fact."""
    return reports.origin_airport_delay_report(fact_plan(spark, tables_dir))


def origin_city_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay report per origin city, the dashboard's spatial grain."""
    return reports.origin_city_delay_report(fact_plan(spark, tables_dir))


def city_pair_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay report per origin and destination city pair, over the fact."""
    return reports.city_pair_delay_report(fact_plan(spark, tables_dir))


def aircraft_type_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay report per aircraft manufacturer and engine type, over the fact."""
    return reports.aircraft_type_delay_report(fact_plan(spark, tables_dir))


def busiest_origin_city(spark: SparkSession, tables_dir: str) -> str | None:
    """City of the origin airport with the most departures (ties: smallest code)."""
    flights = read_flights(spark, tables_dir)
    top = (
        flights.groupBy("Origin").count()
        .orderBy(F.desc("count"), F.asc("Origin")).limit(1)
        .join(read_airports(spark, tables_dir), F.col("Origin") == F.col("iata"))
        .where(F.col("city").isNotNull())
        .select("city").orderBy("city").limit(1).collect()
    )
    return top[0]["city"] if top else None


def fact_month_range_slice(
    spark: SparkSession,
    tables_dir: str,
    city: str | None = None,
    first_month: dt.date = dt.date(2000, 1, 1),
    last_month: dt.date = dt.date(2004, 12, 1),
) -> DataFrame:
    """Dashboard slice: fact rows of one origin city over a range of months.

    The fact is stored partitioned by month, and the slice filters on the
    partition column, so only the requested months are read.  Without a
    city, the busiest origin airport's city is used.
    """
    if city is None:
        city = busiest_origin_city(spark, tables_dir)
    return read_month_range(spark, _stored_fact(spark, tables_dir), city, first_month, last_month)
