"""Checks over delivered flight files before (or instead of) loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.joins import fits_broadcast
from aerolake.schemas import FLIGHT_COLUMNS
from aerolake.sources import landing

_KEY = ["file_name", "delivered_at"]


def header_check(lines: DataFrame) -> DataFrame:
    """One row per delivery: header validity, column order and malformed lines."""
    headers = landing.header_table(lines)
    expected = [c.lower() for c in FLIGHT_COLUMNS]
    names = F.col("header_names")
    header_ok = (
        (F.size(names) == len(expected))
        & (F.size(F.array_distinct(names)) == len(expected))
        & F.forall(F.array(*[F.array_contains(names, c) for c in expected]), lambda x: x)
    )
    standard = header_ok & (names == F.array(*[F.lit(c) for c in expected]))
    flags = headers.select(
        *_KEY, "header_width", header_ok.alias("header_ok"), standard.alias("standard_order")
    )
    small = F.broadcast(flags) if fits_broadcast(flags) else flags
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    widths = data.join(small.select(*_KEY, "header_width"), _KEY, "left").select(
        *_KEY,
        (F.size(landing.split_fields(F.col("line"))) != F.col("header_width")).alias("bad"),
    )
    counts = widths.groupBy(*_KEY).agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(F.col("bad")).alias("bad_width_lines")
    )
    deliveries = lines.select(*_KEY).distinct()
    later = F.max("delivered_at").over(Window.partitionBy("file_name"))
    out = (
        deliveries.join(flags, _KEY, "left")
        .join(counts, _KEY, "left")
        .select(
            *_KEY,
            F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
            F.coalesce(F.col("standard_order"), F.lit(False)).alias("standard_order"),
            F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
            F.coalesce(F.col("bad_width_lines"), F.lit(0)).cast("bigint").alias("bad_width_lines"),
            (later > F.col("delivered_at")).alias("superseded"),
        )
    )
    return out


def late_rows_by_file(lines: DataFrame) -> DataFrame:
    """Rows of each file's latest delivery that belong to another year."""
    parsed = landing.parse_flight_lines(landing.latest_deliveries(lines))
    fy = landing.file_year(F.col("file_name"))
    # Counted inside the aggregation rather than filtered first: a filter on
    # the outcome would be pushed into the parse and repeat it per column.
    late = (
        (F.col("reason").isNull() | (F.col("reason") == "other_year"))
        & F.col("Year").isNotNull()
        & ~F.coalesce(F.col("Year") == fy, F.lit(False))
    )
    return (
        parsed.groupBy("file_name", fy.alias("file_year"), F.col("Year").alias("row_year"))
        .agg(F.count_if(late).alias("rows"))
        .where(F.col("rows") > 0)
    )


def redelivery_diff(lines: DataFrame) -> DataFrame:
    """Lines added and removed by each redelivery, compared as multisets of text."""
    deliveries = lines.select(*_KEY).distinct()
    order = Window.partitionBy("file_name").orderBy("delivered_at")
    pairs = deliveries.select(
        *_KEY, F.lag("delivered_at").over(order).alias("previous_delivered_at")
    ).where(F.col("previous_delivered_at").isNotNull())
    counts = (
        lines.where(F.col("line_no") > 1)
        .groupBy(*_KEY, "line")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    small_pairs = F.broadcast(pairs) if fits_broadcast(pairs) else pairs
    new = counts.join(small_pairs, _KEY, "inner").select(
        "file_name", "delivered_at", "previous_delivered_at", "line", F.col("n").alias("n_new")
    )
    prev = counts.join(
        small_pairs.withColumnRenamed("delivered_at", "__d").withColumnRenamed(
            "previous_delivered_at", "delivered_at"
        ),
        _KEY,
        "inner",
    ).select(
        "file_name",
        F.col("__d").alias("delivered_at"),
        F.col("delivered_at").alias("previous_delivered_at"),
        "line",
        F.col("n").alias("n_prev"),
    )
    both = new.join(prev, ["file_name", "delivered_at", "previous_delivered_at", "line"], "full")
    n_new = F.coalesce(F.col("n_new"), F.lit(0))
    n_prev = F.coalesce(F.col("n_prev"), F.lit(0))
    diff = both.groupBy("file_name", "delivered_at", "previous_delivered_at").agg(
        F.sum(F.greatest(n_new - n_prev, F.lit(0))).cast("bigint").alias("added"),
        F.sum(F.greatest(n_prev - n_new, F.lit(0))).cast("bigint").alias("removed"),
    )
    # Redeliveries with no data lines at all still get a row.
    return (
        pairs.join(diff, ["file_name", "delivered_at", "previous_delivered_at"], "left")
        .select(
            "file_name", "delivered_at", "previous_delivered_at",
            F.coalesce(F.col("added"), F.lit(0)).cast("bigint").alias("added"),
            F.coalesce(F.col("removed"), F.lit(0)).cast("bigint").alias("removed"),
        )
    )
