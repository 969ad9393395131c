"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches.

Nodes are numbered in random order, so each upper layer simply holds the first
nodes of the one below.  All searches of a batch advance together, one numpy
step at a time.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
LAYER_RATIO = 16
BUILD_BEAM = 48
EXPANDED = 4
BATCH = 512


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nodes nearest to each query that a best-first walk finds, and their similarity.

    ``entries`` has the node at which each query starts.
    """
    count = len(queries)
    seen = np.zeros((count, len(links) + 1), bool)  # the last column takes what is not a node
    ids = np.full((count, beam), -1)
    near = np.full((count, beam), -np.inf, np.float32)
    done = np.ones((count, beam), bool)
    new = np.asarray(entries).reshape(-1, 1)
    active = np.arange(count)
    while len(active):
        new = np.sort(new, axis=1)
        fresh = new >= 0
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        fresh &= ~seen[active[:, None], new]
        seen[active[:, None], np.where(fresh, new, -1)] = True
        found = np.einsum("qd,qkd->qk", queries[active], vectors[new])
        all_near = np.concatenate([near[active], np.where(fresh, found, -np.inf)], axis=1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(all_near, order, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], np.where(fresh, new, -1)], axis=1), order, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), order, 1)
        active = active[~done[active].all(axis=1)]
        nextup = np.argsort(done[active], axis=1, kind="stable")[:, :EXPANDED]
        chosen = np.where(np.take_along_axis(done[active], nextup, 1), -1, np.take_along_axis(ids[active], nextup, 1))
        done[active[:, None], nextup] = True
        new = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), EXPANDED * LINKS)
    return ids, near


def _spread(vectors, ids, near):
    """Up to ``LINKS`` of each row's candidates, those first that no chosen one is nearer to than the node itself."""
    order = np.argsort(-near, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    between = np.einsum("qad,qbd->qab", vectors[ids], vectors[ids])
    chosen = np.zeros(ids.shape, bool)
    for at in range(ids.shape[1]):
        covered = (chosen & (between[:, at, :] > near[:, at, None])).any(axis=1)
        chosen[:, at] = ~covered & np.isfinite(near[:, at]) & (chosen.sum(axis=1) < LINKS)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
    valid = np.isfinite(np.take_along_axis(near, order, 1))
    return np.where(valid, np.take_along_axis(ids, order, 1), -1)


def _link_back(vectors, links, sources, targets):
    """Let ``targets`` link to ``sources`` too, keeping the best spread links of each."""
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    nodes, first = np.unique(targets, return_index=True)
    place = np.arange(len(targets)) - np.repeat(first, np.diff(np.append(first, len(targets))))
    offered = np.full((len(nodes), 2 * LINKS), -1)
    offered[:, :LINKS] = links[nodes]
    fits = place < LINKS
    offered[np.searchsorted(nodes, targets[fits]), LINKS + place[fits]] = sources[fits]
    for lo in range(0, len(nodes), BATCH):
        part = offered[lo : lo + BATCH]
        near = np.einsum("qd,qkd->qk", vectors[nodes[lo : lo + BATCH]], vectors[part])
        links[nodes[lo : lo + BATCH]] = _spread(vectors, part, np.where(part >= 0, near, -np.inf).astype(np.float32))


def _entries(vectors, layers, queries):
    """A good first node in the lowest of ``layers`` for each query."""
    top = min(len(vectors), LAYER_RATIO)
    at = np.argmax(queries @ vectors[:top].T, axis=1)
    for links in layers:
        at = _walk(vectors, links, queries, at, EXPANDED)[0][:, 0]
    return at


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """The links of each layer, top layer first; the last one holds all nodes."""
    sizes = [len(vectors)]
    while sizes[-1] > LAYER_RATIO * LINKS:
        sizes.append(sizes[-1] // LAYER_RATIO)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1)
        lo = 0
        while lo < size:
            hi = min(size, lo + min(BATCH, max(LAYER_RATIO, lo)))
            queries = vectors[lo:hi]
            beside = queries @ queries.T
            np.fill_diagonal(beside, -np.inf)
            keep = min(LINKS, hi - lo)
            mates = np.argsort(-beside, axis=1)[:, :keep]
            ids, near = mates + lo, np.take_along_axis(beside, mates, 1)
            if lo:
                at = _entries(vectors, layers, queries)
                before = _walk(vectors, links, queries, np.where(at < lo, at, at % lo), BUILD_BEAM)
                ids, near = np.concatenate([ids, before[0]], axis=1), np.concatenate([near, before[1]], axis=1)
            links[lo:hi] = _spread(vectors, ids, near.astype(np.float32))
            sources, kept = np.repeat(np.arange(lo, hi), LINKS), links[lo:hi].ravel()
            _link_back(vectors, links, sources[kept >= 0], kept[kept >= 0])
            lo = hi
        layers.append(links)
    return layers


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes that each query's walk finds, nearest first; missing ones are -1."""
    return _walk(vectors, layers[-1], queries, _entries(vectors, layers[:-1], queries), beam)
