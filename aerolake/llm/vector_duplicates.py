"""Link vectors of one label that point almost the same way, by small-world graphs.

Equal vectors are compared once, whatever their number.  The others are dealt
into shards by label, each with a navigable graph of its own, and every vector
searches every shard of its label.  A search keeps the best nodes of its walk,
its beam.  Beams widen while they hold nothing but links, since more may lie
beyond, and while an audit of some queries against the whole shard finds links
that the walk missed.  A beam that would hold a good part of the shard gives
way to a look at all of it.  Every link is confirmed in double precision.

Each task reports how many links a vector has and a spanning tree of the links
it found, so dense groups do not multiply rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import component_ids
from aerolake.llm.small_world import BATCH, LINKS, build_graph, search_graph
from aerolake.llm.tables import stored
from aerolake.llm.vector_blocks import in_blocks, matrix, search_every_pair, usable

LEAST_COSINE = 0.98
SHARD_ROWS = 20_000
QUERY_ROWS = 2048
FIRST_BEAM = 64
WIDER = 4
WHOLE_SHARD = 8
AUDITED = 32
LEAST_RECALL = 0.99


def _units(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / largest) / np.linalg.norm(vectors / largest, axis=1, keepdims=True)


def _graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, vectors = matrix(batch.column("rows")[row], "vector")
            copies = dict(zip(*(batch.column("rows")[row].values.field(c).to_pylist() for c in ("vec_id", "copies"))))
            layers = build_graph(_units(vectors).astype(np.float32))
            parts = (ids, vectors, np.array([copies[i] for i in ids.tolist()]), np.concatenate(layers).astype(np.int32), np.array([len(x) for x in layers]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(row, 1) for c in ("label", "size", "shard")), *(pa.array([np.ascontiguousarray(p).tobytes()]) for p in parts)],
                ["label", "size", "shard", "ids", "vectors", "copies", "links", "layers"],
            )


def _linked(units: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query row, shard row) at ``LEAST_COSINE`` or more."""
    small = units.astype(np.float32)

    def whole(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, other = np.nonzero(queries[rows] @ units.T >= LEAST_COSINE)
        return rows[at], other

    def walked(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Links of queries whose beam also holds other nodes, and the queries that need a wider one."""
        ids, near = search_graph(small, layers, queries[rows].astype(np.float32), beam)
        full = near[:, -1] >= LEAST_COSINE - 1e-5
        cosine = np.einsum("qd,qkd->qk", queries[rows], units[ids])
        at, place = np.nonzero((ids >= 0) & (cosine >= LEAST_COSINE) & ~full[:, None])
        return rows[at], ids[at, place], rows[full]

    sample = np.arange(0, len(queries), max(1, len(queries) // AUDITED))
    beam = FIRST_BEAM
    while beam * WHOLE_SHARD < len(units):
        found, _, full = walked(sample)
        if len(found) >= LEAST_RECALL * len(whole(np.setdiff1d(sample, full))[0]):
            break
        beam *= WIDER
    pairs, rows = [(sample[:0], sample[:0])], np.arange(len(queries))
    while len(rows):
        wider = [rows[:0]]
        for lo in range(0, len(rows), BATCH):
            part = rows[lo : lo + BATCH]
            if beam * WHOLE_SHARD < len(units):
                *links, full = walked(part)
                wider.append(full)
            else:
                links = whole(part)
            pairs.append(links)
        rows, beam = np.concatenate(wider), beam * WIDER
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id in links (a, b) beside the smallest id it is connected to by them."""
    ids, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    root = np.arange(len(ids))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return ids, ids[root]
        root = new


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, links): rows without b have the number of a's links in one shard; the others connect a to b."""
    for batch in batches:
        for row in range(batch.num_rows):
            read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
            ids, copies = read("ids", np.int64), read("copies", np.int64)
            units = _units(read("vectors", np.float64).reshape(len(ids), -1))
            layers = np.split(read("links", np.int32).reshape(-1, LINKS), np.cumsum(read("layers", np.int64))[:-1])
            queries, vectors = matrix(batch.column("rows")[row], "vector")
            at, other = _linked(units, layers, _units(vectors))
            apart = queries[at] != ids[other]
            at, other = at[apart], other[apart]
            links = np.bincount(at, weights=copies[other], minlength=len(queries)).astype(np.int64)
            nodes, roots = _roots(queries[at], ids[other])
            tree = nodes != roots
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([queries, nodes[tree]])),
                    pa.array(np.concatenate([np.zeros(len(queries), np.int64), roots[tree]]), mask=np.arange(len(queries) + tree.sum()) < len(queries)),
                    pa.array(np.concatenate([links, np.zeros(tree.sum(), np.int64)])),
                ],
                ["a", "b", "links"],
            )


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Reads ``vec_id``, ``embedding`` and ``label``.  Vectors are linked if their
    labels are equal and their cosine is at least ``LEAST_COSINE``.  ``n_links``
    counts the other vectors linked to a row, ``component_id`` is the smallest
    vec_id reachable through links, and ``kept`` marks that vector.  Vectors
    without a label, NULL or zero ones, those with a NULL or non-finite
    component and those of another size link with nothing.  Rows that repeat an
    id with equal vectors count as copies of each other; rows without an id are
    kept.
    """
    rows = stored(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
        .withColumn("size", F.size("vector"))
        .withColumn("takes_part", usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
        .withColumn("key_a", F.xxhash64("vector"))
        .withColumn("key_b", F.xxhash64(F.lit(1), "vector")),
        "vector_duplicates",
    )
    same = ["label", "size", "key_a", "key_b"]
    classes = stored(
        rows.where("takes_part").groupBy(same).agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "vector_duplicates",
    )
    members = classes.select("label", "size", F.col("class_id").alias("vec_id"), "copies", "vector")
    columns = "ids binary, vectors binary, copies binary, links binary, layers binary"
    shards = in_blocks(members, ["label", "size"], SHARD_ROWS, "shard").repartition("label", "size", "shard")
    graphs = stored(shards.mapInArrow(_graphs, f"label string, size int, shard long, {columns}"), "vector_duplicates")
    blocks = stored(in_blocks(members.drop("copies"), ["label", "size"], QUERY_ROWS, "block"), "vector_duplicates")
    found = stored(search_every_pair(graphs, blocks, ["label", "size"], _searched, "a long, b long, links long"), "vector_duplicates")

    links = found.where("b is null").groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    roots = component_ids(found.where("b is not null").select("a", "b")).withColumnRenamed("id", "class_id")
    placed = classes.join(links, "class_id").join(roots, "class_id", "left").select(
        *same, (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "class_id").alias("component")
    )
    return (
        rows.join(placed.withColumn("takes_part", F.lit(True)), [*same, "takes_part"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)))
    )
