"""Graph queries against plain Python graph searches over the same flights."""

import heapq
import os
from collections import Counter, defaultdict, deque

import pyarrow.parquet as pq
import pytest

from skyledger.plans import network
from tests.support import data_dir


@pytest.fixture(scope="module")
def rows():
    table = pq.read_table(os.path.join(data_dir("odd"), "flights.parquet"),
                          columns=["ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "CANCELLED", "DISTANCE"])
    return table.to_pylist()


def _hub(rows):
    counts = Counter(r["ORIGIN_AIRPORT"] for r in rows if r["ORIGIN_AIRPORT"] is not None)
    return min(counts, key=lambda c: (-counts[c], c))


def test_components(spark, rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        o, d = r["ORIGIN_AIRPORT"], r["DESTINATION_AIRPORT"]
        for c in (o, d):
            if c is not None:
                find(c)
        if o is not None and d is not None:
            a, b = find(o), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.airport: (r.component, r.component_size)
           for r in network.run_route_network_components(spark, data_dir("odd")).collect()}
    assert got == expected


def test_hops_and_miles(spark, rows):
    hub = _hub(rows)
    adj = defaultdict(dict)
    for r in rows:
        o, d = r["ORIGIN_AIRPORT"], r["DESTINATION_AIRPORT"]
        if r["CANCELLED"] == 0 and o is not None and d is not None:
            adj[o].setdefault(d, None)
            if r["DISTANCE"] is not None:
                w = adj[o][d]
                adj[o][d] = r["DISTANCE"] if w is None else min(w, r["DISTANCE"])
    hops = {hub: 0}
    queue = deque([hub])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    got = {r.airport: r.hops for r in network.run_hub_hop_distance(spark, data_dir("odd")).collect()}
    assert got == hops
    best = {hub: (0, 0)}
    heap = [(0, 0, hub)]
    while heap:
        m, legs, u = heapq.heappop(heap)
        if (m, legs) > best.get(u, (m, legs)):
            continue
        for v, w in adj[u].items():
            if w is None:
                continue
            cand = (m + w, legs + 1)
            if v not in best or cand < best[v]:
                best[v] = cand
                heapq.heappush(heap, (cand[0], cand[1], v))
    got = {r.airport: (r.miles, r.legs)
           for r in network.run_shortest_miles_from_hub(spark, data_dir("odd")).collect()}
    assert got == best


def test_pagerank_fixpoint(spark, rows):
    w = Counter((r["ORIGIN_AIRPORT"], r["DESTINATION_AIRPORT"]) for r in rows
                if r["ORIGIN_AIRPORT"] is not None and r["DESTINATION_AIRPORT"] is not None
                and r["ORIGIN_AIRPORT"] != r["DESTINATION_AIRPORT"])
    got = {r.airport: r.rank for r in network.run_airport_pagerank(spark, data_dir("odd")).collect()}
    nodes = {u for u, _ in w} | {v for _, v in w}
    assert set(got) == nodes
    out = Counter()
    for (u, _), c in w.items():
        out[u] += c
    n = len(nodes)
    dangling = sum(got[u] for u in nodes if out[u] == 0)
    incoming = Counter()
    for (u, v), c in w.items():
        incoming[v] += got[u] * c / out[u]
    for v in nodes:
        assert abs(got[v] - (0.15 / n + 0.85 * (incoming[v] + dangling / n))) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9
