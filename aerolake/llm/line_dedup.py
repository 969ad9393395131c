"""Remove lines that repeat an earlier line, word for word or with few words edited.

An edit replaces, adds or leaves out one word.  Two lines are near when one
edit for every ``WORDS_AN_EDIT`` words of the shorter one, and one at least,
turns one into the other.

Lines one edit apart are found through their deletion neighbourhoods, the
sequences left when one word is taken out:

* lines that leave the same rest when the same place is taken out differ in
  that word only;
* a line that equals the rest of another one lacks one of its words.

Both are equalities of hashed keys, so every key needs only its earliest line
and never a list of its lines, however many share it.

A line of n words has n rests.  To keep them few, a line takes part only if
another line has the same first half or the same second half: one edit leaves
one of the halves as it was, so this loses nothing.

Only lines of up to ``HALVED_WORDS`` words need this.

Lines that may differ by k > 1 edits are found through runs of ``RUN`` words.
k edits change at most k * ``RUN`` runs of a line.  So if all runs are put in
one order, near lines share one of their first k * ``RUN`` + 1.  Any order
does; runs that are common in a sample come last, so that few lines meet
without being near.  Each line is compared with the earliest line of each of
its runs first, and with all earlier ones only if none of those is near.  An
edit changes at most two words' counts, so lines whose counts are odd in too
many places are never compared.  64 such parities go with every run.

Lines that are alike but not near, such as pages of one template, share runs and
most parities.  Before they meet each other, each gets a tally: how often it holds
words of each of ``GROUPS`` groups, written so that one more word of a group
changes one bit.  Lines whose tallies differ in too many bits are not near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.tables import small_side, stored
from aerolake.llm.word_hashing import mix, sequence_hashes, small_batches, word_hashes

# Shorter lines are never removed: single words repeat in any clean text.
MIN_WORDS = 4
# Shorter lines go only when repeated word for word; one edit changes too much of them.
NEAR_WORDS = 10
WORDS_AN_EDIT = 20
# Lines of more words may all differ by two edits, so they meet by their runs alone.
HALVED_WORDS = 2 * WORDS_AN_EDIT
RUN = 3
# Groups of words that a tally counts, and how many words more or less of one it can tell.
GROUPS, GROUP_BITS = 256, 4
TALLY_NUMBERS = GROUPS * GROUP_BITS // 64
# The common runs are the most frequent ones of every so many documents; they decide only the order of runs.
SAMPLED = 32
COMMON_RUNS = 200_000
# Text that is hashed at once: a task holds some twenty numbers for each word of it.
BATCH_BYTES = 1 << 19
EDITED, LONGER, WHOLE = 0, 1, 2

_weights = mix(np.arange(1, 1 << 16, dtype=np.uint64)) | np.uint64(1)


def _weight(places: np.ndarray) -> np.ndarray:
    if places.max(initial=0) < len(_weights):
        return _weights[places]
    return _weights[places % len(_weights)] * (places // len(_weights) * 2 + 1).astype(np.uint64)


def _sums(values: np.ndarray) -> np.ndarray:
    """Running sums; the difference of two entries is the sum of the values between them."""
    return np.append(np.uint64(0), np.cumsum(values))


def _counted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        runs, times = np.unique(sequence_hashes(word_hashes(batch.column("text"))[0], RUN), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(times)], ["run", "times"])


def _common_runs(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the common runs in order, and the magnitude of each one's count."""
    sample = docs.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % SAMPLED == 0).select("text")
    counted = sample.mapInArrow(_counted_runs, "run long, times long").groupBy("run").agg(F.sum("times").alias("times"))
    rows = np.array([tuple(r) for r in counted.where("times > 2").orderBy(F.desc("times")).limit(COMMON_RUNS).collect()], np.int64).reshape(-1, 2)
    runs = rows[:, 0].copy().view(np.uint64)
    order = np.argsort(runs)
    return runs[order], np.log2(rows[order, 1]).astype(np.uint64)


def _in_order(runs: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A key of 48 bits for each run; common runs have larger ones."""
    known, magnitude = common
    keys = runs >> np.uint64(22)
    if len(known):
        at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
        keys |= np.where(known[at] == runs, magnitude[at], np.uint64(0)) << np.uint64(42)
    return keys


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(values.view(np.int64)))


def _first_runs(words: np.ndarray, begins: np.ndarray, sizes: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first distinct runs of each line, as many as near lines need to share one, and how many those are."""
    edits = sizes // WORDS_AN_EDIT
    runs = np.where(edits > 1, sizes - RUN + 1, 0)
    hashes, firsts, counts = sequence_hashes(words, RUN), [words[:0]], [sizes[:0]]
    for lo in range(0, len(sizes), 1 << 16):  # a line's number and a key fit one integer, which sorts fast
        own, most = runs[lo : lo + (1 << 16)], edits[lo : lo + (1 << 16)] * RUN + 1
        at = np.arange(own.sum()) + np.repeat(begins[lo : lo + (1 << 16)] - np.cumsum(own) + own, own)
        keys = np.repeat(np.arange(len(own), dtype=np.uint64) << np.uint64(48), own) | _in_order(hashes[at], common)
        keys.sort()
        keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
        found = np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(own))
        rank = np.arange(len(keys)) - np.repeat(np.cumsum(found) - found, found)
        firsts.append(keys[rank < np.repeat(most, found)] & np.uint64((1 << 48) - 1))
        counts.append(np.minimum(found, most))
    return np.concatenate(firsts), np.concatenate(counts)


def _tallies(words: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The tally of each line, as ``TALLY_NUMBERS`` numbers.

    Bit j of a group with c words is that of (c + j) // ``GROUP_BITS``, so the bits
    in which two lines differ are at most the words that only one of them has.
    """
    lines = np.repeat(np.arange(len(sizes)), sizes)
    own = words[np.arange(len(lines)) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)]
    counts = np.bincount(lines * GROUPS + (own % np.uint64(GROUPS)).astype(np.int64), minlength=len(sizes) * GROUPS)
    return np.packbits((counts[:, None].astype(np.uint8) + np.arange(GROUP_BITS, dtype=np.uint8)) // GROUP_BITS % 2).view(np.uint64)


def _lines(batches: Iterator[pa.RecordBatch], common: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """(doc_id, line_no, line, n_words, parities, tally, halves, runs) of each line with at least ``MIN_WORDS`` words."""
    for batch in small_batches(batches, "text", BATCH_BYTES):
        split = pc.split_pattern(pc.fill_null(batch.column("text"), ""), "\n")
        words, begins = word_hashes(split.flatten())
        counts = np.diff(begins)
        docs = np.repeat(np.arange(batch.num_rows), pc.list_value_length(split).to_numpy())
        numbers = np.arange(len(docs)) - np.searchsorted(docs, docs)
        at = np.arange(len(words))
        ahead = _sums(words * _weight(at - np.repeat(begins[:-1], counts)))
        back = _sums(words * _weight(np.repeat(begins[1:], counts) - 1 - at))

        rows = np.flatnonzero(counts >= MIN_WORDS)
        n, lo, hi = counts[rows], begins[rows], begins[rows + 1]
        parities = np.append(np.uint64(0), np.bitwise_xor.accumulate(np.uint64(1) << (words >> np.uint64(58))))
        lines = mix(ahead[hi] - ahead[lo] + n.astype(np.uint64))
        sizes = np.stack([n // 2, (n - 1) // 2], axis=1)
        front = (ahead[lo[:, None] + sizes] - ahead[lo][:, None]) * np.uint64(3)
        rear = (back[hi][:, None] - back[hi[:, None] - sizes]) * np.uint64(5)
        halves = mix(np.concatenate([front, rear], axis=1) + np.tile(sizes, 2).astype(np.uint64))
        halved = (n >= NEAR_WORDS) & (n <= HALVED_WORDS)
        long = n >= 2 * WORDS_AN_EDIT
        used = np.stack([halved, halved & (n % 2 == 0)] * 2, axis=1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(docs[rows])),
                pa.array(numbers[rows].astype(np.int32)),
                pa.array(lines.view(np.int64)),
                pa.array(n.astype(np.int32)),
                pa.array((parities[hi] ^ parities[lo]).view(np.int64)),
                _lists(_tallies(words, lo[long], n[long]), long * TALLY_NUMBERS),
                _lists(halves[used], used.sum(axis=1)),
                _lists(*_first_runs(words, lo, n, common)),
            ],
            ["doc_id", "line_no", "line", "n_words", "parities", "tally", "halves", "runs"],
        )


def _rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of each line's deletion neighbourhood: (key, role, place).

    ``EDITED`` keys are a rest with the place it lacks, ``LONGER`` ones a rest
    alone, and the ``WHOLE`` one is the line itself.
    """
    for batch in small_batches(batches, "words", BATCH_BYTES):
        words, begins = word_hashes(batch.column("words"))
        n = np.diff(begins)
        row, at = np.repeat(np.arange(batch.num_rows), n), np.arange(len(words))
        lo, hi = begins[:-1], begins[1:]
        missing = at - lo[row]
        ahead, later = _sums(words * _weight(missing)), _sums(words * _weight(np.maximum(missing - 1, 0)))
        rest = mix(ahead[at] - ahead[lo][row] + later[hi][row] - later[at + 1] + (n[row] - 1).astype(np.uint64))
        edited = mix(rest + np.uint64(7) * missing.astype(np.uint64) + np.uint64(1))
        whole = mix(ahead[hi] - ahead[lo] + n.astype(np.uint64))
        role = np.repeat([EDITED, LONGER, WHOLE], [len(edited), len(rest), len(whole)]).astype(np.int8)
        rows = np.concatenate([row, row, np.arange(batch.num_rows)])
        keys = np.concatenate([edited, rest, whole])
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(role), batch.column("place").take(pa.array(rows))], ["key", "role", "place"])


def within_edits(a: list[bytes], b: list[bytes], most: int) -> bool:
    """Whether at most ``most`` words must be replaced, added or left out to turn ``a`` into ``b``."""
    ahead = len(b) - len(a)
    if abs(ahead) > most:
        return False
    reached: dict[int, int] = {}  # by how far b is ahead: the most words of a that are matched with so many edits
    for edits in range(most + 1):
        further = {}
        for d in range(-edits, edits + 1):
            at = max(reached.get(d, -2) + 1, reached.get(d - 1, -2), reached.get(d + 1, -2) + 1) if edits else 0
            at = min(at, len(a), len(b) - d)
            while at < len(a) and at + d < len(b) and a[at] == b[at + d]:
                at += 1
            further[d] = at
        if further.get(ahead) == len(a):
            return True
        reached = further
    return False


def _near(a: str, b: str) -> bool:
    first, second = a.encode().lower().split(), b.encode().lower().split()
    if min(len(first), len(second)) < NEAR_WORDS:
        return False
    most = max(1, min(len(first), len(second)) // WORDS_AN_EDIT)
    # An edit takes at most one word of either line away from the other; long lines are told apart fast by that.
    if max(len(set(first) - set(second)), len(set(second) - set(first))) > most:
        return False
    return within_edits(first, second, most)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "words"):
        both = zip(batch.column("words").to_pylist(), batch.column("earlier_words").to_pylist())
        yield batch.select(["place"]).filter(pa.array([_near(*p) for p in both], pa.bool_()))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines to remove: (doc_id, lines), with ``lines`` the numbers of such lines, from 0.

    Of equal or near lines the earliest stays, by doc_id and then line number.
    """
    docs = documents.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    common = docs.sparkSession.sparkContext.broadcast(_common_runs(docs))
    lines = stored(
        docs.mapInArrow(
            lambda batches: _lines(batches, common.value),
            f"doc_id {id_type}, line_no int, line long, n_words int, parities long, tally array<long>, halves array<long>, runs array<long>",
        ),
        "line_dedup",
    )
    place, place_type = F.struct("doc_id", "line_no"), f"struct<doc_id: {id_type}, line_no: int>"
    first_of = [F.first(c).alias(c) for c in ("n_words", "parities", "tally", "halves", "runs")]
    distinct = stored(lines.groupBy("line").agg(F.min(place).alias("place"), F.count("*").alias("times"), *first_of), "line_dedup")

    def words_at(places: DataFrame) -> DataFrame:
        """The text of the line at each of ``places``: (place, words)."""
        wanted = places.select("place").distinct().groupBy("place.doc_id").agg(F.collect_list("place.line_no").alias("numbers"))
        return (
            docs.join(small_side(stored(wanted, "line_dedup")), "doc_id")
            .select("doc_id", F.split("text", "\n", -1).alias("all"), F.explode("numbers").alias("line_no"))
            .select(place.alias("place"), F.get("all", F.col("line_no")).alias("words"))
        )

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Places of those pairs (place, earlier) whose lines are near."""
        pairs = stored(pairs.distinct(), "line_dedup")
        words = stored(words_at(pairs.select("place").union(pairs.select("earlier"))), "line_dedup")
        earlier = words.select(F.col("place").alias("earlier"), F.col("words").alias("earlier_words"))
        both = pairs.join(words, "place").join(earlier, "earlier")
        return both.select("place", "words", "earlier_words").mapInArrow(_confirmed, f"place {place_type}").distinct()

    # The rows that are grouped by a key are shuffled once, and then joined to its first place.
    halves = distinct.select("place", F.explode("halves").alias("half")).repartition("half")
    shared = halves.groupBy("half").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last").select("half")
    rests = words_at(halves.join(shared, "half")).mapInArrow(_rests, f"key long, role tinyint, place {place_type}").repartition("key")
    first = rests.groupBy("key").agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.min(F.when(F.col("role") == WHOLE, F.col("place"))).alias("first_whole")
    )
    one_edit = (
        rests.join(first.where("first < last"), "key")
        .select("place", F.when(F.col("role") == LONGER, F.col("first_whole")).otherwise(F.col("first")).alias("earlier"))
        .where("earlier < place")
        .groupBy("place")
        .agg(F.min("earlier").alias("earlier"))
    )

    runs = distinct.select(F.struct("place", "n_words", "parities").alias("own"), F.explode("runs").alias("run"))
    in_order = Window.partitionBy("run").orderBy("own")
    first_own = F.first("own").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = runs.select("run", "own", first_own.alias("first"), F.row_number().over(in_order).alias("number"), F.lead("run").over(in_order).alias("next"))
    later = stored(numbered.where("first.place < own.place"), "line_dedup")

    def most_edits(a: str, b: str) -> Column:
        return F.floor(F.least(f"{a}.n_words", f"{b}.n_words") / WORDS_AN_EDIT)

    def may_be_near(a: str, b: str) -> Column:
        """False only if the numbers of words, or how many of them are odd, rule it out."""
        odd = F.bit_count(F.col(f"{a}.parities").bitwiseXOR(F.col(f"{b}.parities")))
        return (F.abs(F.col(f"{a}.n_words") - F.col(f"{b}.n_words")) <= most_edits(a, b)) & (odd <= 2 * most_edits(a, b))

    to_first = later.where(may_be_near("own", "first")).select("own.place", F.col("first.place").alias("earlier"))
    found = stored(confirmed(one_edit.unionByName(to_first)), "line_dedup")

    def with_tallies(rows: DataFrame, line: str) -> DataFrame:
        """(run, ``line``, ``line``_tally) of ``rows``."""
        tallies = distinct.where(F.size("runs") > 0).select("place", F.col("tally").alias(f"{line}_tally"))
        return rows.select("run", F.col("own").alias(line), "own.place").join(tallies, "place").drop("place")

    # The first line of each run has been compared with all others; the last one has none after it.
    own = with_tallies(later.where("number > 2").join(found, F.col("own.place") == F.col("place"), "left_anti"), "own")
    other = with_tallies(later.where("next is not null"), "other")
    differing = [F.bit_count(F.get("own_tally", F.lit(i)).bitwiseXOR(F.get("other_tally", F.lit(i)))) for i in range(TALLY_NUMBERS)]
    alike = may_be_near("own", "other") & (sum(differing[1:], differing[0]) <= 2 * most_edits("own", "other"))
    to_others = (
        own.join(other, "run").where((F.col("other.place") < F.col("own.place")) & alike)
        .select("own.place", F.col("other.place").alias("earlier"))
    )
    edited = found.unionByName(confirmed(to_others))

    repeated = stored(distinct.where("times > 1").select("line", F.col("place").alias("stays")), "line_dedup")
    again = lines.select("doc_id", "line_no", "line").join(small_side(repeated), "line").where(place != F.col("stays"))
    return (
        again.select("doc_id", "line_no").unionByName(edited.select("place.doc_id", "place.line_no"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line_no")).alias("lines"))
    )


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated lines, and with ``lines_removed``, the number of lines each lost.

    Needs ``doc_id`` and ``text``; all other columns stay as they are (one that
    is already called lines_removed is replaced).  A document keeps its row
    even if no line is left.  Rows without a doc_id, NULL and empty texts and
    lines of fewer than ``MIN_WORDS`` words stay as they are.  Rows that repeat
    a doc_id count as one document: their lines do not repeat each other.
    """
    gone = stored(repeated_lines(documents), "line_dedup").select(F.col("doc_id").alias("__doc"), F.col("lines").alias("__gone"))
    kept = F.filter(F.split("text", "\n", -1), lambda line, number: ~F.array_contains("__gone", number))
    return (
        documents.join(small_side(gone), F.col("doc_id") == F.col("__doc"), "left")
        .withColumn("text", F.when(F.col("__gone").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("text")))
        .withColumn("lines_removed", F.coalesce(F.array_size("__gone"), F.lit(0)))
        .drop("__doc", "__gone")
    )
