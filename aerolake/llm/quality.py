"""Score texts for quality with logistic regression on hashed word n-grams.

A text's features are its words, its word pairs (with one feature for all pairs
that repeat a word) and the marks that words carry, hashed to
``2**FEATURE_BITS`` weights.  A feature counts by the square root of its share
of the text, which gives every text unit length.  The weights are learnt
from labelled documents by follow-the-regularised-leader updates, which take
one text at a time and set weights of features that carry nothing to zero.
Scoring is one sparse dot product for each text.

Learning uses at most about ``MAX_TRAINING_ROWS`` labelled documents, picked by
a hash of their id, so one task can learn from them whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import stored
from aerolake.llm.word_hashing import mix, sequence_hashes, small_batches, word_hashes

FEATURE_BITS = 20
MAX_TRAINING_ROWS = 10_000
PASSES = 3
THRESHOLD = 0.3
REPEATED = np.uint64(0x5BD1E9955BD1E995)


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's feature numbers and their values; feature 0 is in all of them."""
    words, begins = word_hashes(texts)
    marks = mix(word_hashes(texts, marks=True)[0] + np.uint64(7))
    pairs = np.append(np.where(words[1:] == words[:-1], REPEATED, sequence_hashes(words, 2)), REPEATED)
    shift = np.uint64(64 - FEATURE_BITS)
    numbers = [(x >> shift).astype(np.int32) for x in (words, pairs, marks)]
    for lo, hi in zip(begins[:-1], begins[1:]):
        found = [numbers[0][lo:hi], numbers[1][lo : max(lo, hi - 1)], numbers[2][lo:hi]]
        features, counts = np.unique(np.concatenate([np.zeros(1, np.int32), *found]), return_counts=True)
        yield features, np.sqrt(counts / counts.sum())


def _probability(total: float) -> float:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def learn_weights(examples: list[tuple[np.ndarray, np.ndarray, int]], rate: float = 5.0, ridge: float = 0.01, lasso: float = 0.02) -> np.ndarray:
    """Follow-the-regularised-leader weights after ``PASSES`` passes over (features, values, label) examples."""
    pull, seen = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(pull, seen):
        kept = np.sign(pull) * np.maximum(np.abs(pull) - lasso, 0)
        return -kept / ((1 + np.sqrt(seen)) / rate + ridge)

    for _ in range(PASSES):
        for features, values, label in examples:
            z, n = pull[features], seen[features]
            w = weights(z, n)
            slope = (_probability(w @ values) - label) * values
            more = n + slope * slope
            pull[features] = z + slope - (np.sqrt(more) - np.sqrt(n)) / rate * w
            seen[features] = more
    return weights(pull, seen).astype(np.float32)


def train_quality_model(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Learn from the texts of ``documents`` (doc_id, text) whose id has a 0 or 1 in ``labels`` (doc_id, quality).

    Ids labelled NULL or otherwise are left out.  Without any example all
    weights are zero, and every text scores one half.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("label"))
    total = known.count()
    if total > max_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(1_000_003 * max_rows / total))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    examples = texts.join(F.broadcast(known), "doc_id").select(F.xxhash64("doc_id", "text").alias("turn"), "text", "label")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for batch in small_batches(batches, "text"):
            for turn, label, (features, values) in zip(batch.column("turn").to_pylist(), batch.column("label").to_pylist(), text_features(batch.column("text"))):
                seen.append((turn, label, features, values.astype(np.float32)))
        seen.sort(key=lambda x: x[:2])
        weights = learn_weights([(features, values, label) for _, label, features, values in seen])
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])

    # Stored first, so that the one task that learns reads the examples and not the corpus.
    learnt = stored(examples, "quality").coalesce(1).mapInArrow(learn, "weights binary").collect()  # one row at most
    return np.frombuffer(learnt[0][0], np.float32) if learnt else np.zeros(1 << FEATURE_BITS, np.float32)


def quality_scores(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return (doc_id, score) for every row of ``documents``: the probability that its text is good.

    NULL and empty texts get the score of a text without words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            scores = [_probability(shared.value[features] @ values) for features, values in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(score, "doc_id long, score double")
