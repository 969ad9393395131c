"""Hash the words of many texts at once with numpy, straight from Arrow buffers.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased
and every other character taken as it is.  Equal words have equal 64-bit
hashes in every process, so hashes can be joined, counted and compared across
tasks.  Texts are read in slices of about 64 KB that end between words,
so memory follows the number of words and not the length of one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 16
BATCH_TEXT_BYTES = 1 << 20
POSITIONS = 1 << 16

_space = np.zeros(256, bool)
_space[[9, 10, 11, 12, 13, 32]] = True
_values = np.random.default_rng(20_011).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_values[65:91] = _values[97:123]
_mark_values = np.where((np.char.isalnum([chr(b) for b in range(256)])) | (np.arange(256) > 127), np.uint64(0), _values)
_powers = np.cumprod(np.full(POSITIONS, 0x9E3779B97F4A7C15, np.uint64))
_order = np.random.default_rng(20_023).integers(1, 2**63, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def small_batches(batches: Iterator[pa.RecordBatch], text: str, size: int = BATCH_TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // size
        cuts = np.flatnonzero(np.diff(part)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)


def _slice_end(space: np.ndarray, at: int) -> int:
    """The first position from ``at`` on that holds white space, or the end."""
    step = 4096
    while at < len(space):
        found = np.flatnonzero(space[at : at + step])
        if len(found):
            return at + int(found[0])
        at, step = at + step, step * 2
    return len(space)


def word_hashes(texts: pa.Array, marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts).

    NULL and empty texts have no words.  With ``marks``, a word's hash tells
    only which punctuation marks and symbols it holds, and how many.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    space = _space[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets[:-1]] = True
    hashes, starts, lo = [], [], 0
    while lo < len(data):
        hi = _slice_end(space, min(lo + SLICE_BYTES, len(data)))
        inside = ~space[lo:hi]
        begins = inside.copy()
        begins[1:] &= space[lo : hi - 1] | first[lo + 1 : hi]
        letters = np.flatnonzero(inside)
        if len(letters):
            at = np.flatnonzero(begins)
            heads = np.searchsorted(letters, at)
            place = np.arange(len(letters)) - np.repeat(heads, np.diff(np.append(heads, len(letters))))
            if marks:
                value = _mark_values[data[lo:hi][letters]]
            else:
                value = _values[data[lo:hi][letters]] * _powers[place % POSITIONS]
                if place.max() >= POSITIONS:
                    value *= (place // POSITIONS * 2 + 1).astype(np.uint64)
            hashes.append(mix(np.add.reduceat(value, heads)))
            starts.append(at + lo)
        lo = hi
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; the runs may span texts."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = words[: len(words) - n + 1] * _order[0]
    for k in range(1, n):
        total = total + words[k : len(words) - n + 1 + k] * _order[k]
    return mix(total + np.uint64(n))


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``n`` words, sorted, and where each text's set begins.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    words, begins = word_hashes(texts)
    runs = sequence_hashes(words, n)
    sets = []
    for lo, hi in zip(begins[:-1], begins[1:]):
        if hi - lo >= n:
            sets.append(np.unique(runs[lo : hi - n + 1]))
        else:
            sets.append(sequence_hashes(words[lo:hi], int(hi - lo)) if hi > lo else words[:0])
    sizes = np.array([len(s) for s in sets], np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum(sizes)])
