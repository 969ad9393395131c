"""Warehouse tables in the session catalog, stored as external Parquet tables.

The catalog database lives under a folder of the shared checkpoint root, and
every table is written with an explicit path, so loads never depend on a
machine-local warehouse folder.  Loading a table replaces it completely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.schemas import FLIGHT_COLUMNS, FLIGHT_SCHEMA, LOOKUP_KEYS
from aerolake.sources.delivered_files import LOOKUP_CSV, read_lookup_text, typed_lookup


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def register_external_table(
    spark: SparkSession, name: str, path: str, source: str = "parquet"
) -> DataFrame:
    """Expose the files under ``path`` as a table, with the schema detected from them.

    A partitioned folder (such as the lake's ``Year=...`` folders) is
    registered with its partitions recovered, so the table sees every file.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=source)
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace table ``name`` with the rows of ``df``, stored at ``path``."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def load_lookup_files(spark: SparkSession, files: dict[str, str], folder: str) -> dict[str, DataFrame]:
    """Load delivered lookup CSV files, given by table name, under ``folder``.

    Each file becomes a Parquet table of its own, typed, with every row kept.
    Beside it, ``raw/<name>`` keeps the values as delivered, so a load can be
    audited or repeated.  Both are replaced, never added to.
    """
    tables = {}
    for name, path in files.items():
        text = read_lookup_text(spark, path)
        text.write.mode("overwrite").options(**LOOKUP_CSV | {"nullValue": "", "quoteAll": "true"}).csv(f"{folder}/raw/{name}")
        typed = typed_lookup(text, name)
        typed.write.mode("overwrite").parquet(f"{folder}/{name}")
        tables[name] = spark.read.schema(typed.schema).parquet(f"{folder}/{name}")
    return tables


def load_flights_clustered(flights: DataFrame, name: str, path: str) -> DataFrame:
    """Load every flight row into ``name``, rows ordered by Year within each file.

    Range partitioning on Year plus finer date and airport columns keeps each
    file to a narrow span of years while splitting a large year over many
    tasks; the local sort on Year gives each file its clustering.
    """
    laid_out = (
        flights.select(*FLIGHT_COLUMNS)
        .repartitionByRange("Year", "Month", "DayofMonth", "Origin")
        .sortWithinPartitions("Year")
    )
    laid_out.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return flights.sparkSession.table(name).select(
        *[F.col(f.name).cast(f.dataType) for f in FLIGHT_SCHEMA.fields]
    )


def lookup_summary(table_name: str, df: DataFrame) -> DataFrame:
    """row_count, distinct_keys, null_keys and repeated_keys of one lookup."""
    key = LOOKUP_KEYS[table_name]
    per_key = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.sum("n").cast("bigint").alias("row_count"),
        F.count_if(F.col("k").isNotNull()).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_keys"),
    )
