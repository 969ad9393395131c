"""Exact repeats of flight rows, found without moving the rows that occur once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.joins import fits_broadcast
from aerolake.plans.workspace import cut_lineage
from aerolake.schemas import FLIGHT_COLUMNS, FLIGHT_FIELDS

# Most hashes of repeated rows that are sent to every executor: 16 MB of keys.
BROADCAST_HASHES = 2_000_000


def distinct_with_copies(flights: DataFrame, max_hashes: int = BROADCAST_HASHES) -> DataFrame:
    """One row per distinct flight row (NULL equal to NULL), with its copy count.

    Equal rows have equal hashes, so a row whose hash occurs once is distinct
    as it is.  Only the others are compared in full.  If too many rows repeat
    to send their hashes to every executor, all rows are grouped.
    """
    row_hash = F.xxhash64(*FLIGHT_COLUMNS)
    hashes = flights.groupBy(row_hash.alias("__hash")).count().where("count > 1").select("__hash")
    repeated = cut_lineage(hashes)
    grouped = lambda rows: rows.groupBy(*FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    if not fits_broadcast(repeated, max_hashes):
        return grouped(flights)
    again = row_hash == F.col("__hash")
    # Grouping turns -0.0 into 0.0, so rows that are not grouped get the same.
    values = [f"if({c} = 0, 0D, {c}) as {c}" if kind.simpleString() == "double" else c for c, kind in FLIGHT_FIELDS]
    once = flights.join(F.broadcast(repeated), again, "left_anti").selectExpr(*values, "1L as copies")
    return once.union(grouped(flights.join(F.broadcast(repeated), again, "left_semi")))
