"""Turn raw documents into packed training sequences.

Bad texts go first, then repeated lines, then near copies; what is left is
mixed to the source weights and packed.  ``STAGES`` lists the steps.  Each
takes ``(spark, docs, tables_dir)``, and all but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.line_dedup import remove_repeated_lines
from aerolake.llm.mixing import mix_sources
from aerolake.llm.near_duplicates import near_duplicate_groups
from aerolake.llm.packing import pack_documents
from aerolake.llm.quality import THRESHOLD, quality_scores, train_quality_model
from aerolake.llm.tables import small_side, stored
from aerolake.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``."""
    return docs.join(small_side(stored(ids, "pipeline")), "doc_id", "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels in ``tables_dir``."""
    weights = train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, quality_scores(docs, weights).where(F.col("score") < THRESHOLD).select("doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated lines; one that has nothing else goes."""
    found = remove_repeated_lines(docs).where("lines_removed = 0 or text rlike '[^\\\\s]'")
    changed = {"n_chars": F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))}
    return found.withColumns({c: v for c, v in changed.items() if c in docs.columns}).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of those that repeat its id and text.

    Rows without a doc_id stay as they are.
    """
    rows = near_duplicate_groups(docs).where("doc_id is not null").groupBy(F.col("doc_id").alias("__doc"), F.col("version").alias("__version"))
    found = stored(rows.agg(F.first("kept").alias("__kept"), F.count("*").alias("__times")).where("not __kept or __times > 1"), "pipeline")
    same = (F.col("doc_id") == F.col("__doc")) & (F.xxhash64(F.col("text").cast("string")) == F.col("__version"))
    repeated = docs.join(small_side(found.where("__kept")), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(small_side(found), same, "left_anti").unionByName(repeated)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix reads it, to the nearest whole number of times.

    A document that gives all words the mix takes from its source stays at
    least once, so that no source with a target is lost.
    """
    nearest = F.round(F.sum("taken") / F.sum("size")).cast("int")
    all_of_source = F.sum("taken") >= F.min(F.when(F.col("taken") > 0, F.round("target")))
    times = (
        mix_sources(docs).where("size > 0").groupBy(F.col("doc_id").alias("__doc"))
        .agg(F.when(all_of_source, F.greatest(nearest, F.lit(1))).otherwise(nearest).alias("__times"))
        .where("__times != 1")
    )
    return (
        docs.join(small_side(stored(times, "pipeline")), F.col("doc_id") == F.col("__doc"), "left")
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("__times", F.lit(1)))))
        .select(docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all training sequences, with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``, storing what each returns."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return docs
