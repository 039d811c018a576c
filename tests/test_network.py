"""Route-network reports against brute-force computations in plain Python."""

from __future__ import annotations

import os
from collections import defaultdict, deque

import numpy as np
import pytest

from flightdeck.jobs import network
from flightdeck.operators import graph as graph_steps
from tests.conftest import duck_rows

EDGE_SQL = """
SELECT origin, destination, count(*) FROM flights
WHERE origin IS NOT NULL AND origin <> '' AND destination IS NOT NULL AND destination <> ''
GROUP BY 1, 2
"""
NODE_SQL = """
SELECT DISTINCT v FROM (
  SELECT origin AS v FROM flights UNION ALL SELECT destination FROM flights)
WHERE v IS NOT NULL AND v <> ''
"""


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def graph(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    nodes = sorted(r[0] for r in duck_rows(tables_dir, NODE_SQL))
    edges = [(a, b, w) for a, b, w in duck_rows(tables_dir, EDGE_SQL)]
    return tables_dir, nodes, edges


def test_pagerank_matches_power_iteration(spark, graph):
    tables_dir, nodes, edges = graph
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        if a != b:
            w[index[a], index[b]] += c
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, 0, rank).sum() / n
        flow = (rank[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + spread)
        if np.abs(new - rank).sum() < 1e-15:
            break
        rank = new
    got = dict(network.airport_pagerank(spark, tables_dir).collect())
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v, i in index.items():
        assert abs(got[v] - rank[i]) < 1e-9 + 1e-6 * rank[i]


def test_components_match_union_find(spark, graph):
    tables_dir, nodes, edges = graph
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b, _ in edges:
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in nodes:
        members[find(v)].append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.airport: (r.component, r.size) for r in network.route_network_components(spark, tables_dir).collect()}
    assert got == expected


def test_hops_match_bfs(spark, graph):
    tables_dir, nodes, edges = graph
    hub = duck_rows(tables_dir, "SELECT origin FROM flights WHERE origin IS NOT NULL AND origin <> '' "
                    "GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1")[0][0]
    adj = defaultdict(set)
    for a, b, _ in edges:
        if a != b:
            adj[a].add(b)
    hops = {hub: 0}
    queue = deque([hub])
    while queue:
        v = queue.popleft()
        for u in adj[v]:
            if u not in hops:
                hops[u] = hops[v] + 1
                queue.append(u)
    got = dict(network.hub_reachability_hops(spark, tables_dir).collect())
    assert got == hops


def test_unfinished_iterations_raise(spark):
    # A made-up chain of airports that takes nine steps from end to end.
    edges = spark.createDataFrame([(f"A{i}", f"A{i + 1}", 1) for i in range(9)], "src string, dst string, weight long")
    nodes = spark.createDataFrame([(f"A{i}",) for i in range(10)], "node string")
    for run in (
        lambda steps: graph_steps.connected_components(nodes, edges, max_steps=steps),
        lambda steps: graph_steps.bfs_hops(edges, "A0", max_steps=steps),
        lambda steps: graph_steps.pagerank(nodes, edges, max_steps=steps),
    ):
        with pytest.raises(RuntimeError):
            run(3)
        assert run(None).count() == 10
