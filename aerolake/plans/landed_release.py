"""Load all landed flight files in one run, and account for every line.

The raw zone keeps values as delivered, the lake holds typed flights, and
quarantine holds what the lake rejects.  All three come from one parse of the
lines, so they can't disagree, and a count for each file shows where its lines
went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.plans import lake, raw_zone
from aerolake.plans.workspace import cut_lineage
from aerolake.sources import landing


def line_account(headers: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per file: how many of its lines each output holds; zeros for a file with a header only."""
    counts = parsed.groupBy("file_name", "delivered_at").agg(
        F.count("*").alias("data_lines"),
        F.count("texts").alias("raw_rows"),
        F.count_if(F.col("reason").isNull()).alias("lake_rows"),
        F.count("reason").alias("rejected_rows"),
    )
    numbers = ["data_lines", "raw_rows", "lake_rows", "rejected_rows"]
    return headers.join(counts, ["file_name", "delivered_at"], "left").select(
        "file_name",
        landing.file_year(F.col("file_name")).alias("file_year"),
        "delivered_at",
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers],
    )


def load_release(lines: DataFrame, folder: str) -> DataFrame:
    """Load each file's latest delivery into ``raw_zone``, ``lake`` and ``quarantine`` under ``folder``.

    Each output is replaced, so a second run over the same lines changes
    nothing.  Fails before writing if a file has no complete header, and after
    it if the stored lake and quarantine don't hold every line.  Returns
    ``line_account``.
    """
    headers = lake.latest_headers(lines)
    parsed = lake.parse_once(lines, f"{folder}/parsed", headers, keep_text=True)
    account = cut_lineage(line_account(headers, parsed))
    raw_zone.write_raw_zone(raw_zone.raw_from_parsed(parsed), f"{folder}/raw_zone")
    lake.write_quarantine(landing.rejected_lines(parsed), f"{folder}/quarantine")
    lake.write_flight_lake(landing.accepted_rows(parsed), f"{folder}/lake")

    expected = account.agg(F.sum("lake_rows"), F.sum("rejected_rows")).first()
    read = lines.sparkSession.read
    stored = [read.schema(schema).parquet(f"{folder}/{name}").count() for name, schema in (("lake", "Year long"), ("quarantine", "file_year long"))]
    if stored != [n or 0 for n in expected]:
        raise RuntimeError(f"{folder} holds {stored} accepted and rejected lines instead of {list(expected)}")
    return account
