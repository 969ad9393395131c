"""Read delivered CSV files themselves: yearly flight files and lookup files.

Yearly flight files are Latin-1 text with a header row, usually bzip2
compressed (Spark picks the codec from the extension and splits bzip2 files
across tasks).  ``land_flight_files`` stores the lines of all of them, with
their numbers, as the landed lines that every load starts from.  So any number
of files takes one scan, and each is still bound by its own header.

Lookup files are small and may hold line breaks inside quotes.  Their fields
are read as text and typed once missing values are known.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.operators.joins import fits_broadcast
from aerolake.plans.workspace import cut_lineage, new_run_dir
from aerolake.schemas import LOOKUP_FIELDS
from aerolake.sources.landing import MISSING_TOKENS, NAMED_FILES, NUMBER_PATTERN, check_headers, header_table, parse_flight_lines

# RFC 4180 quoting; values keep their spaces, and none is missing to the reader itself.
LOOKUP_CSV = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def land_flight_files(spark: SparkSession, paths: list[str], path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Store the lines of delivered files under ``path``, replacing what it holds.

    Returns file_name, delivered_at (when the file was written), line_no (from
    1) and line.  Raises ValueError naming files that hold no line at all.
    """
    place = {"file_name": F.col("_metadata.file_path"), "delivered_at": F.col("_metadata.file_modification_time")}
    block = {"block": F.col("_metadata.file_block_start"), "row": F.monotonically_increasing_id()}
    text = F.decode(F.col("value").cast("binary"), encoding)
    files = spark.read.text(paths)
    lines = files.select(*[c.alias(n) for n, c in (place | block).items()], text.alias("line"))
    lines.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(lines.schema).parquet(path)

    # A task numbers its rows in order, but a file may be read in blocks by several tasks.
    blocks = stored.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("file_name").orderBy("block")) - F.col("rows")
    starts = blocks.select("file_name", "block", (F.col("first") - before - 1).alias("start"))
    _check_not_empty(files.inputFiles(), blocks)
    return stored.join(F.broadcast(starts) if fits_broadcast(starts) else starts, ["file_name", "block"]).select(
        "file_name", "delivered_at", (F.col("row") - F.col("start")).alias("line_no"), "line"
    )


def _check_not_empty(files: list[str], blocks: DataFrame) -> None:
    """Raise if one of the files that the caller named has no block of lines."""
    filled = {r["file_name"] for r in blocks.select("file_name").distinct().collect()}
    empty = sorted({re.sub("^file:/+", "file:/", f) for f in files} - filled)
    if empty:
        raise ValueError(f"{len(empty)} empty flight file(s): {', '.join(empty[:NAMED_FILES])}")


def read_flight_files(
    spark: SparkSession, paths: list[str], encoding: str = "ISO-8859-1", missing_tokens: list[str] | None = None
) -> DataFrame:
    """Every data line of delivered yearly files, typed, with its outcome as ``parse_flight_lines`` gives it."""
    lines = land_flight_files(spark, paths, new_run_dir(spark, "landed_files"), encoding)
    headers = cut_lineage(header_table(lines))
    check_headers(lines, headers)
    return parse_flight_lines(lines, missing_tokens, headers)


def read_lookup_text(spark: SparkSession, path: str) -> DataFrame:
    """A lookup CSV with every field as delivered: all rows, all columns, all text."""
    return spark.read.options(**LOOKUP_CSV).csv(path)


def typed_lookup(text: DataFrame, name: str, missing_tokens: list[str] | None = None) -> DataFrame:
    """Lookup rows with missing values as NULL and the declared types of ``name``.

    A value that is no number where one is declared becomes NULL; a whole
    number may be written as ``1991.0``.  Undeclared columns stay text.
    """
    tokens = MISSING_TOKENS if missing_tokens is None else list(missing_tokens)
    declared = {column.lower(): (column, kind) for column, kind in LOOKUP_FIELDS[name]}

    def typed(column: str) -> Column:
        value = F.when(~F.col(f"`{column}`").isin(tokens), F.col(f"`{column}`"))
        alias, kind = declared.get(column.lower(), (column, T.StringType()))
        if not isinstance(kind, T.StringType):
            number = F.when(F.regexp_like(value, F.lit(NUMBER_PATTERN)), value).try_cast("double")
            whole = F.coalesce(value.try_cast("bigint"), F.when(number % 1 == 0, number).try_cast("bigint"))
            value = whole if isinstance(kind, T.LongType) else number
        return value.alias(alias)

    return text.select(*map(typed, text.columns))


def read_lookup_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A lookup CSV (airports, carriers or plane_data) as typed rows; see ``typed_lookup``."""
    return typed_lookup(read_lookup_text(spark, path), name)
