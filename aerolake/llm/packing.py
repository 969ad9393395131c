"""Pack tokenised documents into training sequences with little padding, in order.

Documents are laid end to end and cut into windows of at most
``SEQUENCE_TOKENS``.  Where to cut is chosen for many windows together by
dynamic programming over the ends of documents and sentences: the cost is the
padding of each window plus a penalty for each document that is cut.  The best
previous cut of every position is the front of a queue kept in increasing
order of cost, so the work is linear in the number of possible cuts.

Every task packs its own documents in the order in which it reads them, with no
shuffle.  What is left at its end is cut into lengths that are powers of two,
which need no padding, if that costs less than padding does.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.word_hashing import small_batches

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# What a cut costs, in tokens of padding.
SENTENCE_CUT = 4
INNER_CUT = 16
# Sentences may be cut inside, at every so many tokens.
INNER_STEP = 64
BUFFER_TOKENS = 1 << 19
CACHED_WORDS = 600_000
LONG_TEXT = 1 << 20
MARKS = b".,;:!?"
# Vocabularies of bytes write each byte as one character: printable ones as themselves, the others from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
ACCENTED = [c for c in map(chr, range(192, 256)) if c.isalpha()]


class WordTokenizer(dict):
    """Token ids of texts by a tokenizer that never joins words across white space.

    Such a tokenizer gives each word the same ids in every text, so words are
    encoded once and looked up afterwards.  If it also lower-cases words and
    splits off punctuation, as a test when it is loaded tells, plain words skip
    the steps that prepare any other text.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._plain = all(self._any_ids(f"Ab{m}") == self._word_ids("ab") + self._any_ids(m) for m in ["", *MARKS.decode()])
        self._plain_accents = self._plain and all(self._any_ids(f"B{c}") == self._accented_ids(f"b{c}") for c in ACCENTED)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self.ends_sentence = np.zeros(max([END_OF_DOCUMENT, *vocabulary.values()]) + 1, bool)
        for token, number in vocabulary.items():
            self.ends_sentence[number] = token != "</w>" and token.removesuffix("</w>").strip(".!?") == ""

    def _any_ids(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids if text else []).tobytes()

    def _word_ids(self, word: str) -> bytes:
        return array("I", [token.id for token in self._model.tokenize(word)]).tobytes()

    def _accented_ids(self, word: str) -> bytes:
        return self._word_ids(word.lower().encode().decode("latin-1").translate(BYTE_LETTERS))

    def __missing__(self, word: bytes) -> bytes:
        if self._plain and len(word) > 1 and word[-1] in MARKS and word[:-1].decode().isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif self._plain and word.isalpha():  # for bytes, letters are A-Z and a-z
            ids = self._word_ids(word.decode()) if word.islower() else self[word.lower()]
        else:
            text = word.decode()
            accented = self._plain_accents and text.isalpha() and max(text) <= ACCENTED[-1]
            ids = self._accented_ids(text) if accented else self._any_ids(text)
        self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        data, parts, at = text.encode(), [], 0
        while at < len(data):
            end = data.find(b" ", at + LONG_TEXT)
            end = len(data) if end < 0 else end
            if len(self) > CACHED_WORDS:
                self.clear()
            parts.append(b"".join(map(self.__getitem__, data[at:end].split())))
            at = end
        return np.frombuffer(b"".join(parts), np.uint32)


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this worker process, with the words it has met."""
    return WordTokenizer(definition)


def possible_cuts(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which ``ids`` may be cut, and what each cut costs."""
    inner = np.arange(INNER_STEP, len(ids), INNER_STEP)
    cuts = np.unique(np.concatenate([inner, np.flatnonzero(ends_sentence[ids]) + 1, document_ends]))
    cost = np.where(ends_sentence[ids[cuts - 1]], SENTENCE_CUT, INNER_CUT)
    cost[np.searchsorted(cuts, document_ends)] = 0
    return cuts, cost


def best_windows(cuts: np.ndarray, cost: np.ndarray, to_end: bool) -> list[int]:
    """Ends of the windows of least total cost.

    They reach the last cut if ``to_end`` is set, and else the cut among the
    last ``SEQUENCE_TOKENS`` that is cheapest to reach.
    """
    places, penalties = [0, *cuts.tolist()], [0, *cost.tolist()]
    total, before, queue = [0], [0], deque([0])
    # A window (i, j] costs SEQUENCE_TOKENS - (places[j] - places[i]), so total[i] + places[i] decides.
    for j in range(1, len(places)):
        while places[j] - places[queue[0]] > SEQUENCE_TOKENS:
            queue.popleft()
        i = queue[0]
        total.append(total[i] + places[i] - places[j] + SEQUENCE_TOKENS + penalties[j])
        before.append(i)
        reach = total[j] + places[j]
        while queue and total[queue[-1]] + places[queue[-1]] >= reach:
            queue.pop()
        queue.append(j)
    j = len(places) - 1
    if not to_end:
        j = min((k for k in range(j, 0, -1) if places[k] > places[-1] - SEQUENCE_TOKENS), key=lambda k: total[k] + places[k])
    ends = []
    while j:
        ends.append(places[j])
        j = before[j]
    return ends[::-1]


def powers_of_two(start: int, end: int) -> list[int]:
    """Ends of windows over (start, end] whose lengths are powers of two, if they cost less than padding."""
    length = end - start
    if (length.bit_count() - 1) * INNER_CUT >= SEQUENCE_TOKENS - length:
        return [end]
    ends = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        ends.append(start)
    return ends


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return the pieces of all sequences: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    Reads ``doc_id`` and ``text``.  A document's tokens are those of its text
    and ``END_OF_DOCUMENT``; NULL and empty texts have only that one.  Each
    token lies in exactly one piece: ``start`` tokens of the document come
    before it, and ``offset`` tokens of its sequence.  ``ids`` holds unsigned
    32-bit little-endian numbers.  ``tokenizer_file`` is a tokenizers JSON file
    that drops white space (default: word_bpe_49k.json in TOKENIZER_DIR); only
    the driver reads it.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        sequence = TaskContext.get().partitionId() << 33
        docs: list[tuple] = []  # (doc_id, all ids, how many are packed)

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal docs, sequence
            if not docs:
                return
            ids = np.concatenate([d[1][d[2] :] for d in docs])
            doc_ends = np.cumsum([len(d[1]) - d[2] for d in docs])
            windows = best_windows(*possible_cuts(ids, doc_ends, tokenizer.ends_sentence), last)
            if last:
                windows[-1:] = powers_of_two(windows[-2] if len(windows) > 1 else 0, windows[-1])
            ends = np.union1d(windows, doc_ends[doc_ends <= windows[-1]])
            starts = np.append(0, ends[:-1])
            doc = np.searchsorted(doc_ends, starts, "right")
            window = np.searchsorted(windows, starts, "right")
            begun = np.append(0, windows)[window]
            doc_begun = np.append(0, doc_ends)[doc] - np.array([d[2] for d in docs])[doc]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([docs[d][0] for d in doc]).cast(id_arrow),
                    pa.array(starts - doc_begun),
                    pa.array(ends - starts),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    pa.array([len(docs[d][1]) for d in doc], pa.int64()),
                    pa.array(window + sequence),
                    pa.array(starts - begun),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += len(windows)
            left = int(np.searchsorted(doc_ends, windows[-1], "right"))
            if left < len(docs):
                packed = windows[-1] - (doc_ends[left - 1] if left else 0)
                docs[left] = (*docs[left][:2], docs[left][2] + int(packed))
            docs = docs[left:]

        held = 0
        for batch in small_batches(batches, "text"):
            id_arrow = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                docs.append((doc_id, np.append(tokenizer.encode(text or ""), np.uint32(END_OF_DOCUMENT)), 0))
                held += len(docs[-1][1])
                if held >= BUFFER_TOKENS:
                    yield from flush(last=False)
                    held = sum(len(d[1]) - d[2] for d in docs)
        yield from flush(last=True)

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
