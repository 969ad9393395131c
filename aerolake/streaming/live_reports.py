"""Live aggregates over a stream of flight rows.

Counts are kept in the streaming state store (checkpointed), so a restart
resumes from the last committed batch without counting any row twice.  No
watermark is set: late rows are never dropped, and the state is bounded by
the calendar (months, or airport-days), not by the number of flights.  Each
batch emits the groups it changed; the current report is the newest row of
each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.columns import is_delayed, month_start, safe_flight_date
from aerolake.schemas import FLIGHT_SCHEMA
from aerolake.streaming.sinks import latest_rows, write_batch


def flight_stream(spark: SparkSession, flights_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(FLIGHT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(flights_dir)
    )


def monthly_counts(flights: DataFrame) -> DataFrame:
    return flights.groupBy(month_start().alias("flight_month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(is_delayed("DepDelay", "ArrDelay")).alias("delayed"),
    )


def daily_airport_counts(flights: DataFrame) -> DataFrame:
    dated = flights.withColumn("date", safe_flight_date()).where(F.col("date").isNotNull())
    return dated.groupBy("Origin", "date").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.sum("DepDelay").alias("dep_delay_sum"),
        F.count("DepDelay").alias("dep_delay_n"),
    )


def _run_updates(agg: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, bid, f"{output_dir}/updates"))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_monthly_report(
    spark: SparkSession, flights_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> None:
    _run_updates(monthly_counts(flight_stream(spark, flights_dir, files_per_batch)), output_dir, checkpoint_dir)


def monthly_report(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_rows(spark, f"{output_dir}/updates", ["flight_month"]).select(
        "flight_month", "flights", "cancelled", "delayed"
    )


def run_daily_airport_counts(
    spark: SparkSession, flights_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> None:
    _run_updates(daily_airport_counts(flight_stream(spark, flights_dir, files_per_batch)), output_dir, checkpoint_dir)


def daily_airport_report(spark: SparkSession, output_dir: str) -> DataFrame:
    latest = latest_rows(spark, f"{output_dir}/updates", ["Origin", "date"])
    return latest.select(
        "Origin",
        "date",
        "departures",
        "cancelled",
        F.try_divide(F.col("dep_delay_sum"), F.col("dep_delay_n")).cast("double").alias("avg_dep_delay"),
    )
