"""Group documents whose texts are nearly the same, by SuperMinHash signatures.

1. Documents with the same set of shingles form a class; only the class's
   smallest id goes on, so copies cost one row each, however many there are.
2. Each class gets a SuperMinHash signature.  Every shingle visits all slots in
   an order of its own, and a slot keeps the earliest visit.  One shingle thus
   fills different slots at different ranks, which estimates similarity with
   less variance than independent minima, and a document stops as soon as all
   of its slots are filled: after two or three visits for usual texts.
3. Slots are cut into bands.  Classes that agree on a whole band meet there,
   and the smallest id of a band leads it.  Each class is compared, on full
   shingle sets, with the one leader that it shares most bands with.  That joins
   even a very large group of near copies at one comparison for each.
4. Pairs that share a band and are still in different groups are compared too,
   unless their sizes or parities rule them out.  The parity of a set holds, for
   each of ``PARITY_BITS`` bins, whether the number of its shingles there is odd.
   Two parities differ in at most as many bins as the sets differ in shingles,
   so no link is lost.
5. Confirmed links are joined into components.

With 42 bands of 5 slots, a pair at similarity 0.75 shares no band once in
90,000 pairs, and rarer above.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import component_ids
from aerolake.llm.tables import small_side, stored
from aerolake.llm.word_hashing import mix, shingle_sets, small_batches

WORDS = 5
PERCENT = 75
BANDS = 42
ROWS = 5
SLOTS = 211  # prime, so that every step size visits all slots; BANDS * ROWS of them are used
EMPTY = np.uint64(2**64 - 1)
PARITY_BITS = 512


def superminhash(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of ``SLOTS`` values for each set; sets without shingles stay ``EMPTY``."""
    n = len(begins) - 1
    sets = np.repeat(np.arange(n), np.diff(begins))
    start = mix(shingles + np.uint64(1)) % np.uint64(SLOTS)
    step = mix(shingles + np.uint64(2)) % np.uint64(SLOTS - 1) + np.uint64(1)
    slots = np.full(n * SLOTS, EMPTY)
    for visit in range(SLOTS):
        at = sets * SLOTS + ((start + np.uint64(visit) * step) % np.uint64(SLOTS)).astype(np.int64)
        free = slots[at] >= np.uint64(visit << 48)
        value = np.uint64(visit << 48) | mix(shingles[free] + np.uint64(visit + 3)) >> np.uint64(16)
        np.minimum.at(slots, at[free], value)
        open_sets = (slots.reshape(n, SLOTS) == EMPTY).any(axis=1)[sets]
        if not open_sets.any():
            break
        if not open_sets.all():
            shingles, sets, start, step = (x[open_sets] for x in (shingles, sets, start, step))
    return slots.reshape(n, SLOTS)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set and band."""
    parts = signatures[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)[None, :]
    for row in range(ROWS):
        key = mix(key * np.uint64(31) + parts[:, :, row])
    return key


def set_parities(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each set, ``PARITY_BITS`` bits: whether an odd number of its shingles falls into a bin."""
    n = len(begins) - 1
    bins = np.repeat(np.arange(n), np.diff(begins)) * PARITY_BITS + (mix(shingles + np.uint64(3_000)) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = (np.bincount(bins, minlength=n * PARITY_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(n, PARITY_BITS // 64)


def _rows_of_longs(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        shingles, begins = shingle_sets(batch.column("text"), WORDS)
        sums = [np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(k)))) for k in (1_000, 2_000)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("version"),
                pa.array(np.diff(begins)),
                *[pa.array((s[begins[1:]] - s[begins[:-1]]).view(np.int64)) for s in sums],
                _rows_of_longs(band_keys(superminhash(shingles, begins)).view(np.int64)),
                _rows_of_longs(set_parities(shingles, begins)),
            ],
            ["doc_id", "version", "n_shingles", "set_a", "set_b", "bands", "parity"],
        )


def may_link(n: Column, parity: Column, other_n: Column, other_parity: Column) -> Column:
    """False only where sizes or parities prove that two sets are less than ``PERCENT`` similar."""
    apart = reduce(add, [F.bit_count(parity[k].bitwiseXOR(other_parity[k])) for k in range(PARITY_BITS // 64)])
    sizes = 100 * F.least(n, other_n) >= PERCENT * F.greatest(n, other_n)
    return sizes & ((100 + PERCENT) * apart <= (100 - PERCENT) * (n + other_n))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose texts are similar; pairs of one text come together and share its set."""
    last, left = None, None
    for batch in small_batches(small_batches(batches, "text_b"), "text_a"):
        right, begins = shingle_sets(batch.column("text_b"), WORDS)
        linked = []
        for row, doc in enumerate(batch.column("a").to_pylist()):
            if doc != last or left is None:
                last, left = doc, shingle_sets(batch.column("text_a").slice(row, 1), WORDS)[0]
            other = right[begins[row] : begins[row + 1]]
            both = len(np.intersect1d(left, other, assume_unique=True))
            linked.append(100 * both >= PERCENT * (len(left) + len(other) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) that are similar on full sets."""
    pairs = stored(pairs, "near_duplicates")
    nodes = stored(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), "near_duplicates")
    needed = texts.join(small_side(nodes), "node", "left_semi").dropDuplicates(["node"])
    needed = stored(needed, "near_duplicates")
    side = lambda name: needed.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    compared = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
    return stored(compared.mapInArrow(_compared, pairs.select("a", "b").schema), "near_duplicates")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept, version) for every row of ``documents``.

    Reads ``doc_id`` and ``text``; other columns are ignored.  ``component_id``
    is the smallest doc_id reachable through links, and ``kept`` marks that
    document.  NULL and empty texts, and texts of white space, have no shingles
    and link with nothing.  Rows without a doc_id are returned with a NULL
    component and are kept.  Repeated rows are repeated in the result.  Rows
    that share a doc_id but not a text are compared each with its own text;
    ``version``, the xxhash64 of the text, tells them apart.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    signed = stored(
        docs.mapInArrow(_signed, "doc_id long, version long, n_shingles long, set_a long, set_b long, bands array<long>, parity array<long>"),
        "near_duplicates",
    )
    node = F.struct("doc_id", "version")
    same_set = ["set_a", "set_b", "n_shingles"]
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = stored(
        filled.groupBy(same_set).agg(F.min(node).alias("node"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("parity").alias("parity")),
        "near_duplicates",
    )

    members = classes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("met")).where("met > 1").drop("met")
    met = stored(members.join(shared, "band"), "near_duplicates")
    texts = docs.where("doc_id is not null").select(node.alias("node"), "text")
    closest = (
        met.where("node != leader").groupBy("node", "leader").count()
        .groupBy(F.col("node").alias("b")).agg(F.max_by("leader", F.struct("count", "leader")).alias("a"))
    )
    links = _linked(closest.select("a", "b"), texts)
    roots = component_ids(links).withColumnRenamed("id", "node")

    placed = met.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    several = placed.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most").select("band")
    placed = stored(
        placed.join(several, "band").join(classes.select("node", F.col("n_shingles").alias("n"), "parity"), "node"), "near_duplicates"
    )
    others = placed.select("band", *[F.col(c).alias(f"other_{c}") for c in ("node", "root", "n", "parity")])
    rest = (
        placed.join(others, "band")
        .where("root != other_root and node < other_node")
        .where(may_link(F.col("n"), F.col("parity"), F.col("other_n"), F.col("other_parity")))
        .select(F.col("node").alias("a"), F.col("other_node").alias("b"))
        .distinct()
    )
    roots = component_ids(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(_linked(rest, texts)))

    found = (
        classes.join(roots.withColumnRenamed("id", "node"), "node", "left")
        .where("copies > 1 or root is not null")
        .select(*same_set, F.coalesce("root", "node")["doc_id"].alias("component"))
    )
    return (
        signed.select("doc_id", "version", *same_set).join(found, same_set, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"), "version")
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"), "version")
    )
