"""Data-quality jobs over the stored flights and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import quality
from aerolake.plans.workspace import new_run_dir
from aerolake.schemas import FLIGHT_COLUMNS
from aerolake.sources.tables import read_airports, read_carriers, read_flights, read_lookup, read_planes


def flight_duplicate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse exact repeats to one row with a copy count; store the result."""
    path = new_run_dir(spark, "flights_deduplicated")
    quality.distinct_with_copies(read_flights(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path).select(*FLIGHT_COLUMNS, "copies")


def conflicting_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight identities recorded with two or more different rows."""
    return quality.conflicting_records(read_flights(spark, tables_dir))


def flights_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per year and column."""
    return quality.null_profile(read_flights(spark, tables_dir))


def flights_validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every row; store valid rows as the clean table, others in quarantine."""
    run = new_run_dir(spark, "validation")
    checked = quality.rule_checks(read_flights(spark, tables_dir))
    # One pass: the clean table is the partition valid=true, quarantine is valid=false.
    checked.write.partitionBy("valid").parquet(run)
    return spark.read.schema(checked.schema).parquet(run).select(checked.columns)


def orphan_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes used by flights that their lookup lacks, with flight counts."""
    return quality.orphan_codes(
        read_flights(spark, tables_dir),
        read_airports(spark, tables_dir),
        read_carriers(spark, tables_dir),
        read_planes(spark, tables_dir),
    )


def lookup_duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys present in several rows, which would multiply fact rows."""
    return quality.duplicate_lookup_keys(
        {n: read_lookup(spark, tables_dir, n) for n in ["airports", "carriers", "plane_data"]}
    )


def route_distance_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes whose recorded distance differs between flights."""
    return quality.route_distance_conflicts(read_flights(spark, tables_dir))


def distance_vs_coordinates_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded route distances against great-circle distances of the airports."""
    return quality.distance_vs_coordinates(read_flights(spark, tables_dir), read_airports(spark, tables_dir))


def flights_before_plane_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft flown before the issue date of their registry row."""
    return quality.flights_before_registration(read_flights(spark, tables_dir), read_planes(spark, tables_dir))


def delay_cause_sum_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose five cause minutes do not add up to the arrival delay."""
    return quality.cause_sum_mismatch(read_flights(spark, tables_dir))


def manufacturer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manufacturer names spelled several ways (case or outer spaces)."""
    return quality.manufacturer_variants(read_planes(spark, tables_dir))
