"""A compact trie of word pairs, built from counts and searched in whole arrays.

The first level holds the contexts in order.  The second holds, for each
context in turn, the words that follow it: a monotone sequence of (context,
word), stored in the manner of Elias and Fano.  Words are the lower parts and
lie side by side; contexts are the upper parts, one bit set for each pair and
one left clear at each context's end, which also tells where a context's words
begin.  Probabilities are kept as one byte that names one of 256 levels.

The levels lie in a file without a name that is mapped into memory, so pages
that no search reads take no memory, and the file ends with the process.
"""

from __future__ import annotations

import tempfile

import numpy as np

LEVELS = 256


class PairTrie:
    """Log probabilities of (context, word) pairs; ``contexts`` and then ``words`` must be sorted."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, log_probability: np.ndarray):
        self.levels = np.quantile(log_probability, np.linspace(0, 1, LEVELS)) if len(words) else np.zeros(LEVELS)
        middle = (self.levels[1:] + self.levels[:-1]) / 2
        known, sizes = np.unique(contexts, return_counts=True)
        ends = np.cumsum(sizes)
        upper = np.ones(len(words) + len(known), np.uint8)
        upper[ends + np.arange(len(known))] = 0
        parts = (known.astype(np.uint64), words.astype(np.uint32), np.searchsorted(middle, log_probability).astype(np.uint8), np.packbits(upper))
        self._file = tempfile.TemporaryFile()
        for part in parts:
            part.tofile(self._file)
        self._file.flush()
        self._parts, at = [], 0
        for part in parts:
            self._parts.append(np.memmap(self._file, part.dtype, "r", at, part.shape) if len(part) else part)
            at += part.nbytes
        self._begins = np.append(0, np.flatnonzero(np.unpackbits(self._parts[3], count=len(upper)) == 0) - np.arange(len(known)))

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The log probability of each pair, or NaN where the trie does not hold it."""
        known, followers, levels, _ = self._parts
        if not len(followers):
            return np.full(len(words), np.nan)
        place = np.minimum(np.searchsorted(known, contexts), len(known) - 1)
        lo = self._begins[place]
        end = np.where(known[place] == contexts, self._begins[place + 1], lo)
        hi = end.copy()
        while (lo < hi).any():  # one step of a binary search within each context
            half = (lo + hi) // 2
            before = (lo < hi) & (followers[np.minimum(half, len(followers) - 1)] < words)
            lo, hi = np.where(before, half + 1, lo), np.where(before, hi, np.minimum(hi, half))
        at = np.minimum(lo, len(followers) - 1)
        return np.where((lo < end) & (followers[at] == words), self.levels[levels[at]], np.nan)
