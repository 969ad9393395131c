"""What explains delays: carriers against their surroundings, and factors of time and place.

Each report groups the flights once, with partial sums before the shuffle, and
works on the small result from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.columns import dep_hour, is_delayed, not_cancelled


def carrier_delay_vs_expected(flights: DataFrame) -> DataFrame:
    """Per carrier, delayed flights beside what its airports and months lead one to expect.

    A flight's expected value is the share of delayed flights, of any carrier,
    that left the same airport in the same month.  A ratio above 1 means later
    than the others there.
    """
    place = ["Origin", "Year", "Month"]
    counts = (
        flights.where(not_cancelled())
        .groupBy(*place, "UniqueCarrier")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_delayed("DepDelay", "ArrDelay")).alias("d"))
    )
    # One window partition per airport-month holds one row per carrier.
    around = Window.partitionBy(*place)
    expected = F.col("n") * F.sum("d").over(around) / F.sum("n").over(around)
    return (
        counts.withColumn("e", expected)
        .groupBy("UniqueCarrier")
        .agg(F.sum("n").alias("operated"), F.sum("d").alias("delayed"), F.sum("e").alias("expected_delayed"))
        .withColumn("ratio", F.try_divide(F.col("delayed").cast("double"), F.col("expected_delayed")))
    )


def delay_factor_strength(flights: DataFrame) -> DataFrame:
    """How much of the variance of 'cancelled' and 'delayed' each factor explains.

    ``explained`` is adjusted for the number of groups, so a factor without
    effect is near 0 however many values it has.  A NULL value is a group.
    """
    factors = {
        "year": F.col("Year"), "month": F.col("Month"), "day_of_week": F.col("DayOfWeek"),
        "dep_hour": dep_hour(), "origin": F.col("Origin"), "dest": F.col("Dest"),
    }
    rows = flights.select(
        *[value.alias(name) for name, value in factors.items()],
        F.coalesce(F.col("Cancelled") == 1, F.lit(False)).alias("is_cancelled"),
        is_delayed("DepDelay", "ArrDelay").alias("is_late"),
    )
    chosen = F.lit(None)
    for name in factors:
        chosen = F.when(F.grouping(name) == 0, name).otherwise(chosen)
    groups = rows.groupingSets([[F.col(name)] for name in factors], *factors).agg(
        chosen.alias("factor"),
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_cancelled").alias("cancelled"),
        F.count_if("is_late").alias("late"),
    )
    outcomes = F.array(
        F.struct(F.lit("cancelled").alias("outcome"), F.col("n"), F.col("cancelled").alias("hits")),
        F.struct(F.lit("delayed").alias("outcome"), (F.col("n") - F.col("cancelled")).alias("n"), F.col("late").alias("hits")),
    )
    sums = (
        groups.select("factor", F.inline(outcomes)).where("n > 0")
        .groupBy("outcome", "factor")
        .agg(
            F.sum("n").alias("legs"),
            F.count(F.lit(1)).alias("groups"),
            F.sum("hits").alias("hits"),
            F.sum(F.col("hits") * (F.col("n") - F.col("hits")) / F.col("n")).alias("within"),
        )
    )
    # For values of 0 and 1, the squared differences from the mean sum to hits * misses / rows.
    total = F.col("hits") * (F.col("legs") - F.col("hits")) / F.col("legs")
    unexplained = F.try_divide(F.col("within"), F.col("legs") - F.col("groups")) / F.nullif(total, F.lit(0.0))
    return sums.select("outcome", "factor", "legs", "groups", (1 - unexplained * (F.col("legs") - 1)).alias("explained"))
