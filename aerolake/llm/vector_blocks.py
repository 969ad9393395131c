"""Vectors in blocks of bounded size, and pairs of blocks as units of work."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import small_side


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def in_blocks(vectors: DataFrame, keys: list[str], rows: int, name: str) -> DataFrame:
    """Deal (keys, vec_id, vector, ...) into blocks of about ``rows`` rows with equal keys.

    Returns one row per block: keys, ``name`` (its number) and ``rows``, an
    array with the other columns.  Blocks depend on ids alone.
    """
    counts = vectors.groupBy(keys).agg(F.ceil(F.count("*") / rows).alias("__blocks"))
    content = F.struct(*[c for c in vectors.columns if c not in keys])
    return (
        vectors.join(F.broadcast(counts) if not keys else counts, keys)
        .groupBy(*keys, F.pmod(F.xxhash64("vec_id"), F.col("__blocks")).alias(name))
        .agg(F.collect_list(content).alias("rows"))
    )


def search_every_pair(
    shards: DataFrame, blocks: DataFrame, keys: list[str], search: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """What ``search`` finds for each shard beside each block with the same keys.

    ``search`` gets one pair as a batch of one row, so a task holds one shard
    and one block at a time, however many pairs it is dealt.
    """

    def one_pair(shard: pa.Table, block: pa.Table) -> pa.Table:
        columns = {c: t[c].combine_chunks() for t in (block, shard) for c in t.column_names}
        return pa.Table.from_batches(search(iter([pa.RecordBatch.from_pydict(columns)])))

    pair = [*keys, "shard", "block"]
    # New aliases keep the columns of the two sides apart.
    to_blocks = shards.join(small_side(blocks.select(*keys, F.col("block").alias("block"))), keys)
    to_shards = blocks.join(small_side(shards.select(*keys, F.col("shard").alias("shard"))), keys)
    return to_blocks.groupBy(pair).cogroup(to_shards.groupBy(pair)).applyInArrow(one_pair, schema)


def matrix(rows: pa.ListScalar, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one block, in an order that depends on ids alone."""
    ids = rows.values.field("vec_id").to_numpy(zero_copy_only=False)
    values = rows.values.field(column).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    order = np.argsort(ids * np.int64(-7046029254386353131), kind="stable")
    return ids[order], values[order]
