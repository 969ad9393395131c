"""Approximate summaries stay within their error bounds; sampling is reproducible."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from aerolake.operators import sketches
from aerolake.operators.sequences import arrived
from aerolake.sources.tables import read_flights


def test_distinct_tails_within_five_percent(spark, medium_dir):
    flights = read_flights(spark, medium_dir)
    exact = (
        flights.where(F.col("UniqueCarrier").isNotNull() & F.col("TailNum").isNotNull())
        .groupBy("UniqueCarrier", "Year")
        .agg(F.count_distinct("TailNum").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    got = sketches.approx_distinct_tails(flights).join(exact, ["UniqueCarrier", "Year"]).collect()
    assert got
    for r in got:
        assert r["legs"] == r["n"]
        assert abs(r["tails_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantile_rank_error(spark, small_dir):
    flights = read_flights(spark, small_dir)
    values = {}
    for r in arrived(flights).select("Origin", "ArrDelay").collect():
        values.setdefault(r["Origin"], []).append(r["ArrDelay"])
    for r in sketches.nearest_delay_quantiles(flights).collect():
        xs = values[r["Origin"]]
        assert r["legs"] == len(xs)
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            off = {x: abs(sum(1 for y in xs if y <= x) - q * len(xs)) for x in set(xs)}
            # whenever some delay is within 1% of the rank asked for, the result is
            assert off[v] <= min(off.values()) + 1e-9


def test_sample_does_not_depend_on_splits(spark, small_dir):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for split in (size, "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            found.append(sorted(map(str, sketches.stored_row_sample(read_flights(spark, small_dir), 0.1).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found[0] and found[0] == found[1]


def test_sample_is_reproducible_and_bounded(spark, medium_dir):
    flights = read_flights(spark, medium_dir)
    a = sketches.stored_row_sample(flights, 0.01, seed=5)
    b = sketches.stored_row_sample(flights, 0.01, seed=5)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    kept = {(r["Year"], r["UniqueCarrier"]): r["count"] for r in a.groupBy("Year", "UniqueCarrier").count().collect()}
    for r in flights.groupBy("Year", "UniqueCarrier").count().collect():
        n = r["count"]
        k = kept.get((r["Year"], r["UniqueCarrier"]), 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
