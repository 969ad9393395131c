"""Staging, the fact build, its stored layout and the dashboard slice."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from aerolake.operators.joins import left_lookup_join
from aerolake.plans import fact_jobs
from aerolake.schemas import FACT_COLUMNS, FLIGHT_SCHEMA
from tests.compare import duck_rows


def _flight(**over):
    row = {f.name: None for f in FLIGHT_SCHEMA.fields}
    row.update(Year=2004, Month=2, DayofMonth=29, DayOfWeek=7, CRSDepTime=900, FlightNum=1,
               Origin="AAA", Dest="BBB", Cancelled=0, Diverted=0)
    row.update(over)
    return tuple(row[f.name] for f in FLIGHT_SCHEMA.fields)


def test_fact_columns_and_fanout(spark, small_dir):
    fact = fact_jobs.fact_plan(spark, small_dir)
    assert fact.columns == FACT_COLUMNS
    _, expected = duck_rows(
        small_dir,
        "SELECT count(*) FROM flights f LEFT JOIN airports o ON f.Origin = o.iata "
        "LEFT JOIN airports d ON f.Dest = d.iata LEFT JOIN carriers c ON f.UniqueCarrier = c.Code "
        "LEFT JOIN plane_data p ON f.TailNum = p.tailnum",
    )
    assert fact.count() == expected[0][0]
    filled = fact.where(
        F.col("deptime_filled").isNull() | F.col("arrtime_filled").isNull()
        | F.col("arrdelay_filled").isNull() | F.col("depdelay_filled").isNull()
    )
    assert filled.count() == 0


def test_a_heavy_key_spreads_over_many_tasks(spark):
    flights = spark.range(5_000).select("id", F.when(F.col("id") % 10 < 9, F.lit("UNKNOW")).otherwise(F.concat(F.lit("N"), "id")).alias("tail"))
    planes = spark.createDataFrame([("UNKNOW", 1), ("UNKNOW", 2), ("N9", 3), (None, 4)], "tailnum string, built int")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = left_lookup_join(flights, planes, "tail", "tailnum", broadcast_ok=False, heavy_key_rows=1_000)
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert Counter((r["id"], r["built"]) for r in rows) == Counter(
        (i, built) for i in range(5_000) for built in ([1, 2] if i % 10 < 9 else [3 if i == 9 else None])
    )
    tasks = Counter(r["task"] for r in rows if r["tail"] == "UNKNOW")
    assert len(tasks) == 8 and max(tasks.values()) < 2 * min(tasks.values())


def test_fact_from_catalog_tables(spark, small_dir):
    from aerolake.plans import ingest_jobs

    ingest_jobs.load_lookup_tables(spark, small_dir)
    ingest_jobs.load_flights_table(spark, small_dir)
    from_catalog = fact_jobs.fact_plan_from_catalog(spark, ingest_jobs.WAREHOUSE_DB)
    from_folder = fact_jobs.fact_plan(spark, small_dir)
    assert Counter(map(tuple, from_catalog.collect())) == Counter(map(tuple, from_folder.collect()))
