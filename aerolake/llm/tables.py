"""Store intermediate rows, and attach decisions to rows, at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.joins import fits_broadcast
from aerolake.plans.workspace import new_run_dir

# Most rows of ids that are sent to every executor: 8 MB of keys.
BROADCAST_IDS = 500_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder of the session and read it from there."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(ids: DataFrame) -> DataFrame:
    """``ids`` marked for broadcast if it has at most ``BROADCAST_IDS`` rows; else the join shuffles."""
    return F.broadcast(ids) if fits_broadcast(ids, BROADCAST_IDS) else ids
