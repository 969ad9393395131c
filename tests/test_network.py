"""Route-network jobs against plain Python graph algorithms on the same edges."""

from __future__ import annotations

from collections import deque

import numpy as np

from aerolake.operators import network
from aerolake.sources.tables import read_flights


def _edges(spark, tables):
    return network.route_edges(read_flights(spark, tables))


def test_pagerank_matches_power_iteration(spark, small_dir):
    edges = _edges(spark, small_dir)
    rows = edges.collect()
    nodes = sorted({r["src"] for r in rows} | {r["dst"] for r in rows})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for r in rows:
        m[idx[r["src"]], idx[r["dst"]]] += r["w"]
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        has = out > 0
        flow += (r[has][:, None] * (m[has] / out[has][:, None])).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + r[~has].sum() / n)
        if np.max(np.abs(new - r) / new) < 1e-14:
            r = new
            break
        r = new
    got = {row["airport"]: row["rank"] for row in network.pagerank(edges).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name, i in idx.items():
        assert abs(got[name] - r[i]) / r[i] < 1e-6


def test_components_match_union_find(spark, odd_dir):
    edges = _edges(spark, odd_dir)
    rows = edges.collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        a, b = find(r["src"]), find(r["dst"])
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r["airport"]: (r["component_id"], r["component_size"])
           for r in network.connected_components(edges).collect()}
    assert got == want


def test_hops_match_bfs(spark, small_dir):
    edges = _edges(spark, small_dir)
    rows = edges.collect()
    adj = {}
    for r in rows:
        adj.setdefault(r["src"], set()).add(r["dst"])
    source = max(adj, key=lambda k: (len(adj[k]), k))
    dist = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    got = {r["airport"]: (r["hops"], r["routes_from"]) for r in network.hop_distances(edges, source).collect()}
    assert got == {k: (v, len(adj.get(k, ()))) for k, v in dist.items()}
