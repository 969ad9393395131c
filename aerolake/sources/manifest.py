"""The dataset manifest: versions of a nested list of delivered files.

Each version row holds ``files``, an array of entries with a label (such as
``1999.csv.bz2`` or ``airports.csv``) and a ``data_file`` struct with the
file's identifiers.  These functions flatten it and resolve the files a load
needs, all as DataFrame operations over the (small) manifest table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup files named in the manifest next to the yearly flight files.
LOOKUP_LABELS = ["airports.csv", "carriers.csv", "plane-data.csv"]

# Manifest labels of yearly flight files: four digits, then .csv.bz2.
YEAR_LABEL_PATTERN = r"^[0-9]{4}\.csv\.bz2$"


def file_index(versions: DataFrame) -> DataFrame:
    """One row per file entry of every version, with its 0-based position."""
    entries = versions.select(
        "version_id", "version_state", F.posexplode("files").alias("position", "entry")
    )
    return entries.select(
        "version_id",
        "version_state",
        F.col("position").cast("int").alias("position"),
        F.col("entry.label").alias("label"),
        F.col("entry.data_file.persistent_id").alias("persistent_id"),
        F.col("entry.data_file.filename").alias("filename"),
        F.col("entry.data_file.filesize").cast("bigint").alias("filesize"),
        F.col("entry.data_file.md5").alias("md5"),
    )


def latest_released_version(versions: DataFrame) -> DataFrame:
    """The RELEASED version with the greatest release_time (one row, or none)."""
    return (
        versions.where(F.col("version_state") == "RELEASED")
        .orderBy(F.desc("release_time"), F.desc("version_id"))
        .limit(1)
    )


def output_name(label, year) -> F.Column:
    """flight_data_<year> for yearly files, the label without .csv for lookups."""
    return F.when(year.isNotNull(), F.format_string("flight_data_%d", year)).otherwise(
        F.regexp_replace(label, r"\.csv$", "")
    )


def parquet_name(label) -> F.Column:
    """The label with a trailing .csv.bz2 or .csv replaced by .parquet."""
    return F.regexp_replace(label, r"\.csv(\.bz2)?$", ".parquet")


def resolve_sources(
    spark: SparkSession,
    versions: DataFrame,
    base_url: str,
    first_year: int = 1987,
    last_year: int = 2008,
    version_id: int | None = None,
) -> DataFrame:
    """Resolve each requested label to the first manifest entry with that exact label.

    Requested: '<year>.csv.bz2' for each year in range plus the three lookup
    files.  A label with no entry keeps NULL persistent_id and url.
    """
    if version_id is None:
        chosen = latest_released_version(versions).select("version_id")
    else:
        chosen = versions.select("version_id").where(F.col("version_id") == version_id)
    entries = file_index(versions.join(chosen, "version_id", "left_semi"))
    first_match = entries.groupBy("label").agg(
        F.min_by("persistent_id", "position").alias("persistent_id")
    )
    years = spark.range(first_year, last_year + 1).select(
        F.format_string("%d.csv.bz2", F.col("id")).alias("label"), F.col("id").cast("int").alias("year")
    )
    lookups = spark.createDataFrame([(x,) for x in LOOKUP_LABELS], "label string").select(
        "label", F.lit(None).cast("int").alias("year")
    )
    wanted = years.unionByName(lookups)
    resolved = wanted.join(first_match, "label", "left")
    return resolved.select(
        "label",
        "year",
        "persistent_id",
        F.concat(F.lit(base_url), F.col("persistent_id")).alias("url"),
        output_name(F.col("label"), F.col("year")).alias("output_name"),
        parquet_name(F.col("label")).alias("parquet_name"),
    )


def load_reconciliation(versions: DataFrame, flights: DataFrame) -> DataFrame:
    """Years listed in the latest released manifest against years present in flights."""
    latest = versions.join(latest_released_version(versions).select("version_id"), "version_id", "left_semi")
    listed = (
        file_index(latest)
        .where(F.col("label").rlike(YEAR_LABEL_PATTERN))
        .groupBy(F.substring("label", 1, 4).cast("bigint").alias("year"))
        .agg(F.count(F.lit(1)).alias("manifest_entries"))
    )
    present = flights.groupBy(F.col("Year").alias("year")).agg(F.count(F.lit(1)).alias("flight_rows"))
    both = listed.join(present, "year", "full")
    in_manifest = F.col("manifest_entries").isNotNull()
    rows = F.coalesce(F.col("flight_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(in_manifest & (rows > 0), "ok")
        .when(in_manifest, "missing_rows")
        .otherwise("not_in_manifest")
    )
    return both.where(F.col("year").isNotNull()).select(
        "year",
        in_manifest.alias("in_manifest"),
        F.coalesce(F.col("manifest_entries"), F.lit(0)).cast("bigint").alias("manifest_entries"),
        rows.alias("flight_rows"),
        status.alias("status"),
    )
