"""Approximate and exact distribution summaries, and reproducible sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.sequences import arrived


def approx_distinct_tails(flights: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact legs and a HyperLogLog++ estimate of distinct tails per carrier-year.

    With a 1% relative standard deviation the estimate stays well within 5%
    of the exact count; the sketch merges map-side, so a huge carrier costs
    one small sketch per task.
    """
    return (
        flights.where(F.col("UniqueCarrier").isNotNull() & F.col("TailNum").isNotNull())
        .groupBy("UniqueCarrier", "Year")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.approx_count_distinct("TailNum", relative_sd).cast("double").alias("tails_estimate"),
        )
    )


def nearest_delay_quantiles(flights: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per origin.

    For each q, the delay whose number of rows at or below it is nearest to
    q * legs; of two equally near ones the smaller.  Rows are counted per delay
    first, so an airport costs one row per distinct delay and not per flight.
    """
    counts = arrived(flights).groupBy("Origin", "ArrDelay").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("Origin").orderBy("ArrDelay").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select("Origin", "ArrDelay", "n", F.sum("n").over(running).alias("cum"))
    cum = cum.withColumn("legs", F.sum("n").over(Window.partitionBy("Origin")))
    picks = [
        F.min_by("ArrDelay", F.struct(F.abs(F.col("cum") - q * F.col("legs")), "ArrDelay")).alias(f"p{round(q * 100)}")
        for q in quantiles
    ]
    return cum.groupBy("Origin").agg(F.max("legs").alias("legs"), *picks)


def exact_delay_quantiles(flights: DataFrame, quantiles=(0.5, 0.9)) -> DataFrame:
    """Nearest-rank quantiles of arrival delay per carrier and year.

    For each q, the smallest delay v with at least q * legs rows at or below
    v.  Rows are first counted per distinct delay value (delays are whole
    minutes, so this is small per group), then a running total over the
    sorted values finds each quantile.
    """
    keys = ["UniqueCarrier", "Year"]
    counts = (
        arrived(flights)
        .where(F.col("UniqueCarrier").isNotNull())
        .groupBy(*keys, "ArrDelay")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    group = Window.partitionBy(*keys)
    running = Window.partitionBy(*keys).orderBy("ArrDelay").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(
        *keys, "ArrDelay",
        F.sum("n").over(running).alias("cum"),
        F.sum("n").over(group).alias("legs"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    picks = [
        F.min(F.when(F.col("cum") >= F.lit(q) * F.col("legs"), F.col("ArrDelay"))).alias(name)
        for q, name in zip(quantiles, names)
    ]
    return cum.groupBy(*keys).agg(F.max("legs").cast("bigint").alias("legs"), *picks)


def stored_row_sample(flights: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each stored row (each repeat on its own) with probability ``fraction``.

    The draw is a hash of the seed and of the row's file and place in it, so
    the same files and seed give the same rows however the scan is split.
    Every stratum (here year and carrier) gets its share up to binomial noise.
    ``flights`` must come straight from files.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return flights.where(F.shiftrightunsigned(draw, 11) / 2.0**53 < fraction)
