"""The raw CSV zone: untyped field values of each delivered flight file.

Kept beside the typed lake so any load can be audited or replayed from the
values as delivered.  Values are bound to columns by header name, quotes are
removed, and nothing else changes: missing tokens stay as written and numbers
keep their spelling.  Stored as bzip2 CSV with a header, one folder per year
of the delivered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.plans.workspace import cut_lineage
from aerolake.schemas import FLIGHT_COLUMNS
from aerolake.sources import landing

RAW_COLUMNS = ["file_name", "line_no", *FLIGHT_COLUMNS]
RAW_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in FLIGHT_COLUMNS]
    + [T.StructField("file_year", T.LongType())]
)

# CSV dialect of the raw zone: RFC 4180 quoting (a quote inside a value is
# doubled) and no trimming, so values keep their surrounding spaces.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def raw_rows(lines: DataFrame) -> DataFrame:
    """Well-formed data lines of each file's latest delivery, as text fields."""
    headers = cut_lineage(landing.header_table(lines)).where("latest")
    return landing.text_fields(lines, headers).select(*RAW_COLUMNS)


def raw_from_parsed(parsed: DataFrame) -> DataFrame:
    """The same rows from parsed lines that kept their texts."""
    texts = [F.get("texts", F.lit(i)).alias(c) for i, c in enumerate(FLIGHT_COLUMNS)]
    return parsed.where(F.col("texts").isNotNull()).select("file_name", "line_no", *texts)


def write_raw_zone(raw: DataFrame, path: str) -> None:
    (
        raw.withColumn("file_year", landing.file_year(F.col("file_name")))
        .hint("rebalance", F.col("file_year"))
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("compression", "bzip2")
        .partitionBy("file_year")
        .csv(path)
    )


def read_raw_zone(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(RAW_SCHEMA).options(**_CSV_OPTIONS).option("emptyValue", "").csv(path)
    return df.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in FLIGHT_COLUMNS else F.col(c)
          for c in RAW_COLUMNS]
    )
