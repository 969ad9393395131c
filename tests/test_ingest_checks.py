"""Landing-zone checks, raw zone round trip, manifest and warehouse loads."""

from __future__ import annotations

import csv
import os
from collections import Counter

from pyspark.sql import functions as F
from aerolake.plans import ingest_jobs
from aerolake.sources import manifest
from aerolake.sources.tables import read_table


def _width(line):
    return len(next(csv.reader([line]))) if line else 1


def test_manifest_index_and_resolution(spark, odd_dir):
    versions = read_table(spark, odd_dir, "dataset_versions")
    total = versions.select(F.sum(F.size("files"))).collect()[0][0]
    index = manifest.file_index(versions)
    assert index.count() == total
    resolved = {r["label"]: r for r in manifest.resolve_sources(spark, versions, "https://x/", 1990, 1992).collect()}
    assert set(resolved) == {"1990.csv.bz2", "1991.csv.bz2", "1992.csv.bz2", "airports.csv", "carriers.csv", "plane-data.csv"}
    assert resolved["plane-data.csv"]["output_name"] == "plane-data"
    assert resolved["plane-data.csv"]["parquet_name"] == "plane-data.parquet"
    assert resolved["1991.csv.bz2"]["output_name"] == "flight_data_1991"
    assert resolved["1991.csv.bz2"]["parquet_name"] == "1991.parquet"
    for r in resolved.values():
        assert (r["url"] is None) == (r["persistent_id"] is None)


def test_lookup_tables_load_unchanged(spark, odd_dir):
    summary = {r["table_name"]: r for r in ingest_jobs.load_lookup_tables(spark, odd_dir).collect()}
    for name in ["airports", "carriers", "plane_data"]:
        stored = spark.table(f"{ingest_jobs.WAREHOUSE_DB}.{name}")
        source = read_table(spark, odd_dir, name)
        assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, source.collect()))
        assert summary[name]["row_count"] == source.count()


def test_flights_table_load_replaces(spark, small_dir):
    first = ingest_jobs.load_flights_table(spark, small_dir).count()
    again = ingest_jobs.load_flights_table(spark, small_dir)
    assert first == again.count() == read_table(spark, small_dir, "flights").count()
