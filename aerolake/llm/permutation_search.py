"""Find the vectors with the largest inner products by a permutation index.

A vector is represented by its nearest pivots in order of nearness.  Vectors
that point the same way see the pivots in a similar order, so the index posts
each vector under its pivots with their ranks, and a query reads the lists of
its own pivots.  Candidates are ranked by footrule distance, the sum of the
differences in rank, and the best ``1 / CANDIDATES`` of them are compared
exactly.

The index is cut into shards of vectors of similar length, each with pivots
drawn from its own vectors; within a shard the largest inner product is then
nearly the smallest angle.  Every block of queries reads every shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.tables import stored
from aerolake.llm.vector_blocks import in_blocks, matrix, search_every_pair, usable

PIVOTS = 256
NEAREST_PIVOTS = 64
CANDIDATES = 5
LEAST_CANDIDATES = 1000
SHARD_ROWS = 20_000
QUERY_ROWS = 4096


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector by angle, nearest first."""
    near = vectors @ pivots.T
    count = min(NEAREST_PIVOTS, len(pivots))
    top = np.argpartition(-near, count - 1, axis=1)[:, :count]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard: its ids, vectors, pivots and the inverted file of each pivot."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, vectors = matrix(batch.column("rows")[row], "vector")
            pivots = vectors[:PIVOTS] / np.abs(vectors[:PIVOTS]).max(axis=1, keepdims=True)
            pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
            order = pivot_order(vectors, pivots)
            by_pivot = np.argsort(order.ravel(), kind="stable")
            begins = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
            parts = (ids, vectors, pivots, by_pivot.astype(np.int32), begins)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(row, 1) for c in ("size", "length", "shard")), *(pa.array([np.ascontiguousarray(p).tobytes()]) for p in parts)],
                ["size", "length", "shard", "ids", "vectors", "pivots", "posted", "begins"],
            )


def _searched(batches: Iterator[pa.RecordBatch], nearest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            size = batch.column("size")[row].as_py()
            read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
            ids, vectors, pivots = read("ids", np.int64), read("vectors", np.float64).reshape(-1, size), read("pivots", np.float64).reshape(-1, size)
            posted, begins = read("posted", np.int32), read("begins", np.int64)
            queries, wanted = matrix(batch.column("rows")[row], "vector")
            order = pivot_order(wanted, pivots)
            depth = order.shape[1]
            vector_at, rank_at = posted // depth, posted % depth
            count = min(len(ids), max(LEAST_CANDIDATES, len(ids) // CANDIDATES))
            found = []
            for number, own in enumerate(order):
                # A pivot that only one of the two has near counts as ranked last by the other.
                saved = np.zeros(len(ids), np.int32)
                for rank, pivot in enumerate(own):
                    entries = slice(begins[pivot], begins[pivot + 1])
                    saved[vector_at[entries]] += 2 * depth - rank - rank_at[entries] - np.abs(rank - rank_at[entries])
                best = np.argpartition(-saved, count - 1)[:count]
                best = np.union1d(best, np.flatnonzero(saved == saved[best].min())) if len(best) < len(ids) else best
                best = best[ids[best] != queries[number]]
                scores = vectors[best] @ wanted[number]
                top = np.lexsort((ids[best], -scores))[:nearest]
                found.append((np.full(len(top), queries[number]), ids[best][top], scores[top]))
            columns = [np.concatenate(c) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 20) -> DataFrame:
    """Return each query's ``nearest`` vectors: (query_id, rank, vec_id, score).

    Both inputs have ``vec_id`` and ``embedding``.  ``score`` is the inner
    product in double precision; ties go to the smaller vec_id.  A query is
    never its own result, but another vector with equal components is.
    Vectors without an id, NULL or zero ones and those with a NULL or
    non-finite component take no part, and vectors are only compared with
    others of their size.  Repeated ids count once.
    """
    sized = lambda rows: (
        rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        .select(F.size("embedding").alias("size"), F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        .dropDuplicates(["vec_id"])
    )
    # Squares of very large or small components leave the range of doubles, so the largest one is taken out first.
    scaled = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (x / F.col("largest")) * (x / F.col("largest")))
    lengths = (
        sized(vectors).withColumn("largest", F.array_max(F.transform("vector", F.abs)))
        .withColumn("length", F.round(F.log2("largest") + F.log2(scaled) / 2).cast("int"))
        .drop("largest")
    )
    shards = in_blocks(lengths, ["size", "length"], SHARD_ROWS, "shard")
    parts = "ids binary, vectors binary, pivots binary, posted binary, begins binary"
    index = stored(shards.repartition("size", "length", "shard").mapInArrow(_indexed, f"size int, length int, shard long, {parts}"), "permutation_index")
    index = index.withColumn("shard", F.struct("length", "shard"))
    blocks = stored(in_blocks(sized(queries), ["size"], QUERY_ROWS, "block"), "permutation_index")
    found = search_every_pair(index, blocks, ["size"], lambda b: _searched(b, nearest), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
