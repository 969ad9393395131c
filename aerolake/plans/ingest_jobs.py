"""Ingestion jobs: landing zone to lake, lake and lookups to warehouse tables.

Each job takes the session and the folder holding the tables; output goes to
a fresh folder under the shared checkpoint root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import landing_checks, report_history, reports
from aerolake.operators.staging import stage_flights
from aerolake.plans import lake, raw_zone, warehouse
from aerolake.plans.fact_store import read_fact, store_fact
from aerolake.plans.landed_release import load_release
from aerolake.plans.workspace import cut_lineage, new_run_dir
from aerolake.sources import landing, manifest
from aerolake.sources.tables import (
    read_airports,
    read_carriers,
    read_flights,
    read_lookup,
    read_planes,
    read_table,
    table_path,
)

# Neutral default for the download address prefix of manifest files.
DEFAULT_BASE_URL = "https://data.example.org/api/access/datafile/"

WAREHOUSE_DB = "aerolake_warehouse"


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.read_landed_lines(spark, table_path(tables_dir, "landed_lines"))


def ingest_flight_year_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the delivered yearly files into the typed lake; quarantine rejects."""
    run = new_run_dir(spark, "ingest")
    return lake.ingest_deliveries(_landed(spark, tables_dir), f"{run}/lake", f"{run}/quarantine")


def recover_misfiled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the lake, then add flights that were delivered in another year's file."""
    run = new_run_dir(spark, "recovery")
    lines = _landed(spark, tables_dir)
    parsed = lake.parse_once(lines, f"{run}/parsed", lake.latest_headers(lines))
    lake.write_flight_lake(landing.accepted_rows(parsed), f"{run}/lake")
    return lake.recover_misfiled(parsed, f"{run}/lake")


def monthly_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly figures after each delivery that touched them."""
    lines = _landed(spark, tables_dir)
    deliveries = cut_lineage(landing.header_table(lines))
    parsed = lake.parse_once(lines, f"{new_run_dir(spark, 'history')}/parsed", deliveries)
    return report_history.monthly_report_history(parsed, deliveries)


def raw_csv_zone_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the untyped field values beside the lake, as bzip2 CSV per year."""
    run = new_run_dir(spark, "raw_zone")
    raw_zone.write_raw_zone(raw_zone.raw_rows(_landed(spark, tables_dir)), f"{run}/csv")
    return raw_zone.read_raw_zone(spark, f"{run}/csv")


def load_landed_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed files into raw zone, lake and quarantine; where each file's lines went."""
    return load_release(_landed(spark, tables_dir), new_run_dir(spark, "release"))


def landing_file_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: header validity, column order, data lines and malformed lines."""
    return landing_checks.header_check(_landed(spark, tables_dir))


def late_rows_by_landing_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in each delivered yearly file that belong to another year."""
    return landing_checks.late_rows_by_file(_landed(spark, tables_dir))


def redelivery_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines a redelivery added or removed compared with the delivery before."""
    return landing_checks.redelivery_diff(_landed(spark, tables_dir))


def manifest_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file entry of every manifest version with position and identifiers."""
    return manifest.file_index(read_table(spark, tables_dir, "dataset_versions"))


def resolve_year_file_sources(
    spark: SparkSession,
    tables_dir: str,
    first_year: int = 1987,
    last_year: int = 2008,
    version_id: int | None = None,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Resolve each requested yearly and lookup file to its manifest entry and names."""
    versions = read_table(spark, tables_dir, "dataset_versions")
    return manifest.resolve_sources(spark, versions, base_url, first_year, last_year, version_id)


def manifest_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years in the latest released manifest against years present in flights."""
    return manifest.load_reconciliation(
        read_table(spark, tables_dir, "dataset_versions"), read_flights(spark, tables_dir)
    )


def load_lookup_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the three lookups as warehouse tables, unchanged; summarise each."""
    run = new_run_dir(spark, "warehouse")
    warehouse.ensure_database(spark, WAREHOUSE_DB, run)
    summaries = []
    for name in ["airports", "carriers", "plane_data"]:
        table = warehouse.replace_table(
            read_lookup(spark, tables_dir, name), f"{WAREHOUSE_DB}.{name}", f"{run}/{name}"
        )
        summaries.append(warehouse.lookup_summary(name, table))
    return reduce(DataFrame.unionByName, summaries)


def load_flights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the flight lake as an external table, then load it clustered on Year."""
    run = new_run_dir(spark, "warehouse")
    warehouse.ensure_database(spark, WAREHOUSE_DB, run)
    external = warehouse.register_external_table(
        spark, f"{WAREHOUSE_DB}.flights_external_table", table_path(tables_dir, "flights")
    )
    return warehouse.load_flights_clustered(external, f"{WAREHOUSE_DB}.flights", f"{run}/flights")


def landing_to_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: landed files to lake, stage, fact with lookups, monthly report."""
    run = new_run_dir(spark, "end_to_end")
    flights = lake.ingest_deliveries(_landed(spark, tables_dir), f"{run}/lake", f"{run}/quarantine")
    lookups = read_airports(spark, tables_dir), read_carriers(spark, tables_dir), read_planes(spark, tables_dir)
    store_fact(stage_flights(flights), *lookups, f"{run}/fact")
    report = reports.monthly_delay_report(read_fact(spark, f"{run}/fact"))
    report.write.mode("overwrite").parquet(f"{run}/monthly_report")
    return spark.read.parquet(f"{run}/monthly_report")
