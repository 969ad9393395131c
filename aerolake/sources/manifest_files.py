"""Import the dataset manifest from its nested JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.plans.workspace import new_run_dir

_DOCUMENT = """datasetVersion struct<
    id: bigint, versionState: string, releaseTime: string,
    files: array<struct<label: string, description: string, restricted: boolean, dataFile: struct<
        id: bigint, persistentId: string, filename: string, contentType: string, filesize: bigint, md5: string>>>,
    metadataBlocks: struct<citation: struct<fields: array<struct<typeName: string, value: string>>>>>"""
_FILES = """array<struct<label: string, description: string, restricted: boolean, data_file: struct<
    id: bigint, persistent_id: string, filename: string, content_type: string, filesize: bigint, md5: string>>>"""


def import_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Store the JSON documents under ``path``, one each file, as a manifest table and return it.

    Absent fields become NULL and unknown ones are ignored.  ``files`` keeps
    its order and repeats.  A file that is not JSON fails the import.
    """
    documents = spark.read.schema(_DOCUMENT).options(multiLine=True, mode="FAILFAST", recursiveFileLookup=True).json(path)
    version = documents.select("datasetVersion.*")
    title = F.filter("metadataBlocks.citation.fields", lambda field: field["typeName"] == "title")
    table = version.select(
        F.col("id").alias("version_id"),
        F.col("versionState").alias("version_state"),
        F.col("releaseTime").cast("timestamp").alias("release_time"),
        F.get(title, F.lit(0))["value"].alias("title"),
        F.col("files").cast(_FILES).alias("files"),  # the same fields in the same order, under the table's names
    )
    stored = new_run_dir(spark, "manifest")
    table.write.parquet(stored)
    return spark.read.schema(table.schema).parquet(stored)
