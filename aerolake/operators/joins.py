"""Left lookup joins that broadcast only lookups of a checked size.

Lookups (airports, carriers, aircraft) are tiny next to the flights, so the
normal plan broadcasts them and joins inside the scan stage with no shuffle of
flight rows.  The aircraft registry grows with the fleet, so its row count is
checked before broadcasting; beyond the bound the join falls back to a shuffle
join that spreads NULL keys and heavy keys (junk such as ``UNKNOW`` can hold a
tenth of all flights) over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.plans.workspace import cut_lineage

# Largest lookup, in rows, that is broadcast to every executor.  Lookups are
# projected to a few narrow columns first, so this is a few tens of MB at most.
MAX_BROADCAST_ROWS = 200_000

# Buckets over which rows with a NULL or heavy join key are spread when the
# lookup is too large to broadcast.
SALT_BUCKETS = 512

# A key of this many rows is heavy: few keys can be, however large the table.
HEAVY_KEY_ROWS = 1_000_000


def fits_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when the lookup has at most ``max_rows`` rows (one cheap count)."""
    return lookup.limit(max_rows + 1).count() <= max_rows


def fit_broadcast_all(lookups: list[DataFrame], max_rows: int = MAX_BROADCAST_ROWS) -> list[bool]:
    """``fits_broadcast`` for several lookups at once, in one small job."""
    parts = [df.limit(max_rows + 1).select(F.lit(i).alias("lookup")) for i, df in enumerate(lookups)]
    counts = {r["lookup"]: r["count"] for r in reduce(DataFrame.union, parts).groupBy("lookup").count().collect()}
    return [counts.get(i, 0) <= max_rows for i in range(len(lookups))]


def left_lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    salt_columns: list[str] | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    broadcast_ok: bool | None = None,
    heavy_key_rows: int = HEAVY_KEY_ROWS,
) -> DataFrame:
    """``left`` left-joined to ``lookup`` on exact equality of one string key.

    Unmatched and NULL keys keep the left row with NULL lookup columns; a key
    present k times in the lookup yields k rows.  ``lookup`` must not share
    column names with ``left``: rename before calling.
    """
    if broadcast_ok is None:
        broadcast_ok = fits_broadcast(lookup, max_broadcast_rows)
    if broadcast_ok:
        cond = F.col(left_key) == F.col(right_key)
        return left.join(F.broadcast(lookup), cond, "left")
    # Shuffle join.  Rows with a NULL key match nothing and go to any task.  Those of a
    # heavy key are spread over all buckets, each of which gets a copy of its lookup rows.
    heavy = cut_lineage(heavy_keys(left, left_key, heavy_key_rows))
    row: list[Column] = [F.col(c) for c in (salt_columns or left.columns)]
    any_bucket = F.pmod(F.xxhash64(*row), F.lit(SALT_BUCKETS))
    every_bucket = F.sequence(F.lit(0).cast("bigint"), F.lit(SALT_BUCKETS - 1).cast("bigint"))
    spread, one = F.col("__heavy").isNotNull(), F.lit(0).cast("bigint")
    salted = left.join(F.broadcast(heavy), F.col(left_key) == F.col("__heavy"), "left").withColumn(
        "__left_salt", F.when(F.col(left_key).isNull() | spread, any_bucket).otherwise(one)
    )
    copies = (
        lookup.where(F.col(right_key).isNotNull())
        .join(F.broadcast(heavy), F.col(right_key) == F.col("__heavy"), "left")
        .withColumn("__right_salt", F.explode(F.when(spread, every_bucket).otherwise(F.array(one))))
        .drop("__heavy")
    )
    cond = (F.col(left_key) == F.col(right_key)) & (F.col("__left_salt") == F.col("__right_salt"))
    return salted.drop("__heavy").join(copies, cond, "left").drop("__left_salt", "__right_salt")


def heavy_keys(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The keys that at least ``rows`` rows of ``df`` have, as ``__heavy``; at most one in ``rows`` rows."""
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__heavy")).count()
    return counts.where(F.col("count") >= rows).select("__heavy")
