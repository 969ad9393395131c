"""Read the warehouse tables from a folder of Parquet files.

Each table is stored as ``<tables_dir>/<name>.parquet``.  Flights are
re-selected in record order with their declared types, so every job sees the
same 29 typed columns whatever wrote the files.  Lookups keep any extra
columns they carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.schemas import FLIGHT_FIELDS, LOOKUP_FIELDS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any table of the folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def typed_flights(df: DataFrame) -> DataFrame:
    """The 29 flight columns in record order, cast to their declared types."""
    return df.selectExpr(*[f"cast({n} as {t.simpleString()}) as {n}" for n, t in FLIGHT_FIELDS])


def read_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flights table: one row per scheduled leg, repeats kept."""
    return typed_flights(read_table(spark, tables_dir, "flights"))


def read_lookup(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A lookup table with its declared columns typed and extra columns kept."""
    df = read_table(spark, tables_dir, name)
    declared = dict(LOOKUP_FIELDS[name])
    return df.select(
        [
            F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c)
            for c in df.columns
        ]
    )


def read_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lookup(spark, tables_dir, "airports")


def read_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lookup(spark, tables_dir, "carriers")


def read_planes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lookup(spark, tables_dir, "plane_data")
