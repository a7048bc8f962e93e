"""Route-network algorithms against brute force on small made-up graphs."""

from __future__ import annotations

from collections import deque

import numpy as np
import pytest

from skytally.plans import network as net

# Made-up directed routes: a cycle, a dangling node, a two-node island and a self-loop.
EDGES = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "F"), ("F", "E"), ("G", "G"), ("B", "D")]
NODES = sorted({n for e in EDGES for n in e} | {"H"})


def _frames(spark, edges=EDGES, nodes=NODES):
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    return n, e


def _pagerank_brute(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for s, t in set(edges):
        if s != t:
            out.setdefault(s, []).append(t)
    m = np.zeros((n, n))
    for s, ts in out.items():
        for t in ts:
            m[idx[t], idx[s]] = 1.0 / len(ts)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = sum(r[idx[v]] for v in nodes if v not in out)
        r = (1 - d) / n + d * (m @ r + dangling / n)
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration_with_dangling_mass(spark):
    n, e = _frames(spark)
    loops_dropped = e.where("src != dst")
    got = {r.node: r.pagerank for r in net.pagerank(n, loops_dropped).collect()}
    want = _pagerank_brute(NODES, EDGES)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-4)


def test_components_match_union_find(spark):
    n, e = _frames(spark)
    got = {r.node: r.component for r in net.connected_components(n, e).collect()}
    parent = {x: x for x in NODES}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for s, t in EDGES:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in NODES:
        groups.setdefault(find(x), []).append(x)
    want = {x: min(g) for g in groups.values() for x in g}
    assert got == want


def test_hop_distance_matches_breadth_first_search(spark):
    _, e = _frames(spark)
    got = {r.node: r.hops for r in net.hop_distance(e, "A").collect()}
    adj = {}
    for s, t in EDGES:
        adj.setdefault(s, []).append(t)
    dist, q = {"A": 0}, deque(["A"])
    while q:
        u = q.popleft()
        for v in adj.get(u, []):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    assert got == dist


def test_long_chain_needs_many_rounds(spark):
    chain = [(f"N{i:03d}", f"N{i + 1:03d}") for i in range(30)]
    nodes = sorted({x for e in chain for x in e})
    n, e = _frames(spark, chain, nodes)
    comp = {r.node: r.component for r in net.connected_components(n, e).collect()}
    assert set(comp.values()) == {"N000"}
    hops = {r.node: r.hops for r in net.hop_distance(e, "N000").collect()}
    assert hops["N030"] == 30


def test_airport_pagerank_on_real_routes_within_tolerance(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_flight.parquet")
    got = {r.airport_iata: r.pagerank for r in net.airport_pagerank(raw).collect()}
    nodes = sorted(r.node for r in net.route_nodes(raw).collect())
    edges = [(r.src, r.dst) for r in net.route_edges(raw, drop_loops=True).collect()]
    want = _pagerank_brute(nodes, edges)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-4)
