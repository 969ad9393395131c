"""The operators applied to the tables of a folder, each over all rows.

Every query takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.filter_audit import audit_filters
from aerolake.llm.language_model import score_texts
from aerolake.llm.licenses import scan_licenses
from aerolake.llm.line_dedup import remove_repeated_lines
from aerolake.llm.mixing import mix_sources
from aerolake.llm.near_duplicates import near_duplicate_groups
from aerolake.llm.packing import pack_documents
from aerolake.llm.permutation_search import nearest_vectors
from aerolake.llm.quality import THRESHOLD, quality_scores, train_quality_model
from aerolake.llm.secrets import scan_secrets
from aerolake.llm.url_filter import judge_urls
from aerolake.llm.vector_duplicates import near_duplicate_vectors
from aerolake.llm.whitening import whiten_vectors
from aerolake.sources.tables import read_table


def id_fold(column: str) -> F.Column:
    """A number from 0 to 4 that depends on an id alone; sets rows aside for testing."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with weights of 5, 2 and 1 takes from each document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier one."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality by a model that has not seen the rows marked held_out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(id_fold("doc_id") != 0)
    return quality_scores(documents, train_quality_model(documents, labels)).select(
        "doc_id",
        (id_fold("doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences, with a checksum of every piece."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), nearest=20)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so, if any."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is by a language model that has not seen the rows marked held_out."""
    scores = score_texts(read_table(spark, tables_dir, "documents"), trains=id_fold("doc_id") != 1)
    return scores.select(
        "doc_id", (id_fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's group of near copies within its label, and whether it is the one to keep."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document, and how many of them look live; each source is an owner."""
    return scan_secrets(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest components of each embedding, uncorrelated and of equal variance.

    A deviation too large for 64 bits is NULL; ``exact_deviation`` always holds it.
    """
    white = whiten_vectors(read_table(spark, tables_dir, "embeddings"))
    return white.withColumn("exact_deviation", F.col("deviation")).withColumn("deviation", F.col("deviation").try_cast("long"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document filter removes at each step, in every order, for each language."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
