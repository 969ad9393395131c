"""Empty single partitions of a folder of Parquet files."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def empty_partitions(
    spark: SparkSession, path: str, schema: T.StructType, column: str, values: list[int | dt.date | None]
) -> None:
    """Empty the partitions of ``path`` where ``column`` has one of ``values`` (None: the NULL partition).

    Done through the catalog with a static-partition ``INSERT OVERWRITE`` of no
    rows, so Spark clears just these partitions and no other file is touched.
    """
    if not values:
        return
    name = f"emptied_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({column}) LOCATION '{path}'")
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields if f.name != column)
    try:
        spark.catalog.recoverPartitions(name)
        for value in values:
            literal = "NULL" if value is None else f"DATE'{value.isoformat()}'" if isinstance(value, dt.date) else str(value)
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({column} = {literal}) SELECT {nothing} WHERE false")
    finally:
        # An external table: dropping it removes only the catalog entry.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
