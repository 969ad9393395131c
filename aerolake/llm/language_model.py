"""Score texts with a word-pair language model that is learnt from the same corpus.

p(word | context) = a * count(context, word) / count(context) + (1 - a) * p(word)

``a`` depends on how often the context was seen, and is fitted to training
pairs with each left out of its own counts.  p(word) follows from the count of
each word with one half added, as in the base score.

The pairs of all texts are dealt out by context to parts of about
``PART_TOKENS``, those of frequent contexts by the whole pair.  So every part
counts its own pairs, builds its own trie, and scores all texts with it.  What
goes back is one sum for each text and part.  No task sees the whole model:
counts of frequent words are broadcast, and those of all others are sent to the
parts that hold the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.ngram_trie import PairTrie
from aerolake.llm.tables import stored
from aerolake.llm.word_hashing import mix, small_batches, word_hashes

# Words with more than this share of all tokens are broadcast; there are at most so many, so the list is bounded.
FREQUENT_WORDS = 400_000
PART_TOKENS = 1_500_000
SLICE_ROWS = 30_000
SLICE_TEXT_BYTES = 4 << 20
TRAINS = np.uint16(1 << 15)
END = np.uint64(0x9D39247E33776D41)
FITTING_ROUNDS = 10
DEALT = ["part", "slice", "header", "contexts", "runs", "words", "docs", "counts"]
SCORED = ["slice", "part", "header", "docs", "base", "score", "known"]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """(batch, tokens, document of each token, whether each document trains); every text ends with ``END``."""
    for large in small_batches(batches, "text", SLICE_TEXT_BYTES):
        for lo in range(0, large.num_rows, SLICE_ROWS):
            batch = large.slice(lo, SLICE_ROWS)
            words, begins = word_hashes(batch.column("text"))
            tokens = np.insert(words, begins[1:], END)
            docs = np.repeat(np.arange(batch.num_rows), np.diff(begins) + 1)
            yield batch, tokens, docs, batch.column("trains").to_numpy(zero_copy_only=False).astype(bool)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for _, tokens, docs, trains in _slices(batches):
        new, times = np.unique(tokens[trains[docs]], return_counts=True)
        words, place = np.unique(np.concatenate([words, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times]), len(words)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])


def _fitted_share(own: np.ndarray, context: np.ndarray, single: np.ndarray, times: np.ndarray) -> np.ndarray:
    """``a`` for each pair by the size of its context, fitted to pairs left out of their own counts."""
    size = np.log2(np.maximum(context, 1)).astype(int)
    left_out = (own - 1) / np.maximum(context - 1, 1)
    share, total = np.full(64, 0.5), np.bincount(size, times, 64)
    for _ in range(FITTING_ROUNDS):
        by_pair = share[size] * left_out
        share = (np.bincount(size, times * by_pair / (by_pair + (1 - share[size]) * single), 64) + 0.1) / (total + 1)
    return share


def score_texts(documents: DataFrame, trains: Column) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``documents``.

    Learns from the rows for which ``trains`` is true.  Tokens are the words of
    a text and one end; NULL and empty texts have only that end.  ``n_known``
    counts tokens that training texts hold, and ``train_tokens`` all tokens of
    those.  Both scores are log10 probabilities of the whole text: ``score`` by
    the word-pair model, ``base_score`` by word counts with one half added.
    Without any training row, every word is equally unlikely.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    counts = stored(texts.mapInArrow(_counted, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "language_model")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = np.array(
        [tuple(r) for r in counts.where(F.col("count") * FREQUENT_WORDS > total).collect()], np.int64
    ).reshape(-1, 2)
    frequent = frequent[np.argsort(frequent[:, 0].view(np.uint64))]
    shared = spark.sparkContext.broadcast((frequent[:, 0].view(np.uint64).copy(), frequent[:, 1].copy()))
    parts = max(1, round(total / PART_TOKENS))
    scale = np.log10(total + 0.5 * (distinct + 1))

    def frequency(words: np.ndarray) -> np.ndarray:
        """Training counts of frequent words; 0 for all others."""
        known, times = shared.value
        if not len(known):
            return np.zeros(len(words), np.int64)
        place = np.minimum(np.searchsorted(known, words), len(known) - 1)
        return np.where(known[place] == words, times[place], 0)

    def short(words: np.ndarray) -> np.ndarray:
        """32 bits for each word: the place of a frequent word in their list, and a larger number for others."""
        known = shared.value[0]
        upper = np.maximum(words >> np.uint64(32), np.uint64(len(known))).astype(np.uint32)
        if not len(known):
            return upper
        place = np.minimum(np.searchsorted(known, words), len(known) - 1)
        return np.where(known[place] == words, place.astype(np.uint32), upper)

    def dealt_out(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The context of each token, its 32 bits, and the part that holds the pair."""
        contexts, words = np.roll(tokens, 1), short(tokens)  # a text begins after the end of another
        key = np.where(np.roll(words, 1) < len(shared.value[0]), mix(contexts ^ mix(tokens)), contexts)
        return contexts, words, (mix(key + np.uint64(11)) % np.uint64(parts)).astype(np.int64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words without a broadcast count that each part holds, by the shard of the counts that knows them."""
        for _, tokens, _, _ in _slices(batches):
            _, words, part = dealt_out(tokens)
            rare = words >= len(shared.value[0])
            words, part = tokens[rare], part[rare]
            shard = words.view(np.int64) % parts
            order = np.argsort(shard, kind="stable")
            begins = np.searchsorted(shard[order], np.arange(parts + 1))
            held = np.flatnonzero(np.diff(begins))
            own = [order[begins[at] : begins[at + 1]] for at in held]
            yield pa.RecordBatch.from_arrays(
                [pa.array(held), pa.array([words[o].tobytes() for o in own], pa.binary()), pa.array([part[o].astype(np.uint32).tobytes() for o in own], pa.binary())],
                ["shard", "words", "parts"],
            )

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        """The counts of one shard for every part that asked for them; words that no training text holds have none."""
        out = []
        if asked.num_rows and known.num_rows:
            words, part = (np.concatenate([np.frombuffer(x, k) for x in asked[n].to_pylist()]) for n, k in (("words", np.uint64), ("parts", np.uint32)))
            of_all, times = known["word"].to_numpy().view(np.uint64), known["count"].to_numpy()
            by_word = np.argsort(of_all)
            of_all, times = of_all[by_word], times[by_word]
            at = np.minimum(np.searchsorted(of_all, words), len(of_all) - 1)
            found = of_all[at] == words
            pairs = np.unique(part[found].astype(np.int64) * len(of_all) + at[found])
            part, at = np.divmod(pairs, len(of_all))
            begins = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
            for lo, hi in zip(begins[:-1], begins[1:]):
                out.append({"part": int(part[lo]), "words": short(of_all[at[lo:hi]]).tobytes(), "counts": times[at[lo:hi]].tobytes()})
        return pa.Table.from_pylist(out, pa.schema([("part", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch, tokens, docs, trains in _slices(batches):
            contexts, words, part = dealt_out(tokens)
            order = np.lexsort((contexts, part))
            begins = np.searchsorted(part[order], np.arange(parts + 1))
            ids = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.bincount(docs, minlength=batch.num_rows))], ["doc_id", "n_tokens"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, ids.schema) as writer:
                writer.write_batch(ids)
            rows = [(number % parts, number, sink.getvalue().to_pybytes(), None, None, None, None, None)]
            for at in np.flatnonzero(np.diff(begins)):
                own = order[begins[at] : begins[at + 1]]
                known, runs = np.unique(contexts[own], return_counts=True)
                doc = docs[own].astype(np.uint16) | np.where(trains[docs[own]], TRAINS, np.uint16(0))
                rows.append((int(at), number, None, known.tobytes(), runs.astype(np.uint32).tobytes(), words[own].tobytes(), doc.tobytes(), None))
            number += 1
            yield pa.RecordBatch.from_pylist([dict(zip(DEALT, r)) for r in rows], pa.schema([(n, pa.int64() if k < 2 else pa.binary()) for k, n in enumerate(DEALT)]))

    def score(dealt: pa.Table) -> pa.Table:
        headers = dealt.filter(dealt["header"].is_valid()).select(["slice", "header"])
        rows = dealt.filter(dealt["docs"].is_valid()).to_pylist()
        answers = dealt.filter(dealt["counts"].is_valid()).to_pylist()
        read = lambda name, kind: [np.frombuffer(r[name], kind) for r in rows]
        runs = np.concatenate([np.zeros(0, np.uint32), *read("runs", np.uint32)])
        heads = np.concatenate([np.zeros(0, np.uint64), *read("contexts", np.uint64)])
        contexts = np.repeat(heads, runs)
        words, docs = (np.concatenate([np.zeros(0, k), *read(n, k)]) for n, k in (("words", np.uint32), ("docs", np.uint16)))
        sizes = [len(x) for x in read("docs", np.uint16)]

        training = np.flatnonzero(docs & TRAINS)
        order = training[np.lexsort((words[training], contexts[training]))]
        new = np.ones(len(order), bool)
        new[1:] = (contexts[order][1:] != contexts[order][:-1]) | (words[order][1:] != words[order][:-1])
        first = np.flatnonzero(new)
        own, pair_context, pair_word = np.diff(np.append(first, len(order))), contexts[order][first], words[order][first]
        seen, place = np.unique(pair_context, return_inverse=True)
        of_all = frequency(seen)
        context_counts = np.where(of_all > 0, of_all, np.bincount(place, own, len(seen)).astype(np.int64))

        times = shared.value[1]
        rare, rare_times = (np.concatenate([np.zeros(0, k), *(np.frombuffer(r[n], k) for r in answers)]) for n, k in (("words", np.uint32), ("counts", np.int64)))
        by_word = np.argsort(rare)
        rare, rare_times = np.append(rare[by_word], np.uint32(0)), np.append(rare_times[by_word], 0)

        def alone(found: np.ndarray) -> np.ndarray:
            """p(word) by the word's count in all training texts."""
            at = np.searchsorted(rare[:-1], found)
            count = np.where(rare[at] == found, rare_times[at], 0)
            listed = found < len(times)
            count[listed] = times[found[listed]]
            return (count + 0.5) / (total + 0.5 * (distinct + 1))

        single = alone(pair_word)
        share = _fitted_share(own, context_counts[place], single, own)
        size = np.log2(np.maximum(context_counts, 1)).astype(int)
        trie = PairTrie(pair_context, pair_word, np.log10(share[size][place] * own / context_counts[place] + (1 - share[size][place]) * single))

        at = np.minimum(np.searchsorted(seen, heads), max(len(seen) - 1, 0))
        count = np.where(seen[at] == heads, context_counts[at], 0) if len(seen) else np.zeros(len(heads), np.int64)
        count = np.repeat(np.maximum(count, frequency(heads)), runs)
        total_score = trie.find(contexts, words)
        new = np.flatnonzero(np.isnan(total_score))
        lower = np.where(count[new] > 0, 1 - share[np.log2(np.maximum(count[new], 1)).astype(int)], 1.0)
        total_score[new] = np.log10(lower * alone(words[new]))
        base = np.log10(count + 0.5) - scale
        out, lo = [{"slice": s, "header": h} for s, h in zip(headers["slice"].to_pylist(), headers["header"].to_pylist())], 0
        for row, length in zip(rows, sizes):
            part = slice(lo, lo + length)
            found, doc = np.unique(docs[part] & ~TRAINS, return_inverse=True)
            sums = [np.bincount(doc, x[part], len(found)) for x in (base, total_score, count > 0)]
            out.append({"slice": row["slice"], "part": row["part"], "docs": found.tobytes(), "base": sums[0].tobytes(), "score": sums[1].astype(np.float32).tobytes(), "known": sums[2].astype(np.uint32).tobytes()})
            lo += length
        return pa.Table.from_pylist(out, pa.schema([(n, pa.int64() if n in ("slice", "part") else pa.binary()) for n in SCORED]))

    def add_up(parts_of_slice: pa.Table) -> pa.Table:
        rows = parts_of_slice.to_pylist()
        header = next(r["header"] for r in rows if r["header"] is not None)
        docs = pa.ipc.open_stream(header).read_all()
        sums = np.zeros((3, docs.num_rows))
        for row in sorted((r for r in rows if r["header"] is None), key=lambda r: r["part"]):
            at = np.frombuffer(row["docs"], np.uint16)
            for total_of, (name, kind) in zip(sums, (("base", np.float64), ("score", np.float32), ("known", np.uint32))):
                total_of[at] += np.frombuffer(row[name], kind)
        return docs.append_column("n_known", pa.array(sums[2].astype(np.int64))).append_column("base_score", pa.array(sums[0])).append_column("score", pa.array(sums[1]))

    dealt = texts.mapInArrow(deal, "part long, slice long, header binary, contexts binary, runs binary, words binary, docs binary, counts binary")
    if len(frequent) < distinct:
        asked = texts.mapInArrow(ask, "shard long, words binary, parts binary")
        others = counts.where(F.col("count") * FREQUENT_WORDS <= total).withColumn("shard", F.pmod("word", F.lit(parts).cast("long")))
        answers = asked.groupBy("shard").cogroup(others.groupBy("shard")).applyInArrow(answer, "part long, words binary, counts binary")
        dealt = dealt.unionByName(answers, allowMissingColumns=True)
    scored = dealt.groupBy("part").applyInArrow(score, "slice long, part long, header binary, docs binary, base binary, score binary, known binary")
    return (
        scored.groupBy("slice").applyInArrow(add_up, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double")
        .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
    )
