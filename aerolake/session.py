"""A Spark session configured for these jobs at cluster scale.

Adaptive query execution re-plans at run time: it coalesces small shuffle
partitions, splits skewed join partitions (a hub airport or a junk tail
number can hold a large share of rows), and turns a join into a broadcast
when a side proves small once measured.  Shuffle partitions are sized for
roughly 128 MB each; the default here suits about 2.5 TB of shuffle and AQE
coalesces it for smaller inputs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "aerolake", extra: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``SCALE_CONF`` plus ``extra`` settings."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**SCALE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
