"""Rebuild only the fact months that reloaded years cover.

A flight's month lies in its own Year, so the months of the reloaded years
hold only rows of those years and can be replaced wholesale; every other
month partition is left untouched.  Months that received rows are replaced
with dynamic partition overwrite.  Months of those years that have no rows
any more are emptied through the catalog with a static-partition
``INSERT OVERWRITE`` of no rows, so Spark's table semantics clear them.
Rows with no date share one NULL-month partition across all years; it is
rebuilt from every dateless row of the reloaded lake, or emptied when none
is left.  Running it twice gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.staging import stage_flights
from aerolake.plans.fact_store import FACT_SCHEMA, read_fact, store_fact
from aerolake.plans.partitions import empty_partitions
from aerolake.schemas import FACT_PARTITION_COLUMN


def flights_to_refresh(lake: DataFrame, first_year: int, last_year: int) -> tuple[DataFrame, DataFrame]:
    """Flights of the reloaded years, and flights of any year that lack a part of their date.

    The first read only the folders of their years.  Of the other folders, only
    row groups are read that hold a NULL month or day.
    """
    no_year = lake.where(F.col("Year").isNull())
    no_day = lake.where(F.col("Year").isNotNull() & (F.col("Month").isNull() | F.col("DayofMonth").isNull()))
    return lake.where(F.col("Year").between(first_year, last_year)), no_year.union(no_day)


def refresh_fact_years(
    spark: SparkSession,
    lake: DataFrame,
    fact_path: str,
    airports: DataFrame,
    carriers: DataFrame,
    planes: DataFrame,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Replace the fact months of years first_year..last_year from the lake."""
    reloaded, dateless = flights_to_refresh(lake, first_year, last_year)
    reloaded, dateless = stage_flights(reloaded), stage_flights(dateless)
    in_range = F.coalesce(F.col("Year").between(first_year, last_year), F.lit(False))
    touched = reloaded.union(dateless.where(~in_range))
    store_fact(touched, airports, carriers, planes, fact_path, replace_months_only=True)
    filled = {r[0] for r in reloaded.select(F.trunc("Date", "month")).distinct().collect()}
    every = [dt.date(y, m, 1) for y in range(first_year, last_year + 1) for m in range(1, 13)]
    vanished: list[dt.date | None] = [m for m in every if m not in filled]
    if dateless.isEmpty():
        # No dateless row is left anywhere: the shared NULL month must be empty too.
        vanished.append(None)
    empty_partitions(spark, fact_path, FACT_SCHEMA, FACT_PARTITION_COLUMN, vanished)
    return read_fact(spark, fact_path)
