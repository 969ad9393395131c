"""Every state that the monthly figures have had, as revised files came in.

A delivery adds its rows to their months and takes away those of the delivery
that it replaces.  So each file is counted once per delivery and month, and
the figures at any time are running totals of these few changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.columns import is_delayed, month_start

COUNTS = ["flights", "cancelled", "delayed"]


def monthly_report_history(parsed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per month and time at which a delivery changed or confirmed its figures.

    ``deliveries`` lists all deliveries of all files (file_name, delivered_at),
    and ``parsed`` holds their stored outcomes.  ``revised`` tells whether one of
    the deliveries of that time replaced an earlier one.  Rows that the lake
    would reject, or without a real month, are left out.
    """
    rows = parsed.where("reason is null").withColumn("flight_month", month_start())
    counted = rows.groupBy("file_name", "delivered_at", "flight_month").agg(
        F.count("*").alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(is_delayed("DepDelay", "ArrDelay")).alias("delayed"),
    )
    order = Window.partitionBy("file_name").orderBy("delivered_at")
    deliveries = deliveries.select(
        "file_name", "delivered_at", F.lag("delivered_at").over(order).alias("replaces"), F.lead("delivered_at").over(order).alias("replaced_at")
    )
    # Each count comes in with its delivery and leaves with the next one.
    comes = F.struct(F.col("delivered_at").alias("as_of"), F.lit(1).alias("sign"), F.col("replaces").isNotNull().alias("revised"))
    leaves = F.struct(F.col("replaced_at").alias("as_of"), F.lit(-1).alias("sign"), F.lit(True).alias("revised"))
    changes = (
        counted.where("flight_month is not null")
        .join(deliveries, ["file_name", "delivered_at"])
        .select("flight_month", *COUNTS, F.inline(F.array(comes, leaves)))
        .where("as_of is not null")
        .groupBy("flight_month", "as_of")
        .agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in COUNTS], F.max("revised").alias("revised"))
    )
    so_far = Window.partitionBy("flight_month").orderBy("as_of")
    totals = changes.select("flight_month", "as_of", *[F.sum(c).over(so_far).alias(c) for c in COUNTS], "revised")
    flown = F.col("flights") - F.col("cancelled")
    return totals.select("flight_month", "as_of", *COUNTS, F.when(flown != 0, F.col("delayed") / flown).alias("delay_rate"), "revised")
