from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from sparkloom.operators import graph
from sparkloom.plans import graph as jobs

SQL_CHECKED = ["direct_citers", "two_hop_citers", "top_significant", "reach_within_k", "citation_adjacency",
               "triplet_count", "triangle_count", "clustering_coefficient", "node_triangles", "cycle_edges",
               "cycle_count"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_graph_query_matches_sql(spark, mid_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, mid_dir), duck(getattr(jobs, name.upper() + "_SQL"), mid_dir))


@pytest.mark.parametrize("name", ["two_hop_citers", "cycle_edges", "node_triangles"])
def test_graph_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck(getattr(jobs, name.upper() + "_SQL"), odd_dir))


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def test_two_hop_hand_cases(spark):
    e = graph.directed_edges(_edges(spark, [(1, 2), (1, 2), (2, 3), (1, 3), (3, 4), (4, 4), (None, 4)]))
    got = {(r.node, r.citer) for r in graph.two_hop_citers(e).collect()}
    assert got == {(2, 1), (3, 1), (3, 2), (4, 1), (4, 2), (4, 3)}
    chain = graph.directed_edges(_edges(spark, [(1, 2), (2, 3), (3, 4)]))
    assert {r.citer for r in graph.two_hop_citers(chain).where("node = 4").collect()} == {2, 3}


def _shuffles_after_pairs(pairs):
    """Whether pairs are moved, or stored, after they are made from the walked lists."""
    return "Generate explode(nodes" not in pairs._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]


def _hub(spark):
    """400 nodes cite node 0, which cites 100 others; each of those cites one more."""
    return graph.directed_edges(_edges(spark, [(i, 0) for i in range(1000, 1400)] + [(0, i) for i in range(1, 101)]
                                       + [(i, i + 200) for i in range(1, 101)]))


def test_reach_through_a_hub_is_not_shuffled(spark):
    reach = graph.reach_within(_hub(spark), 3)
    assert {r.hops: r["count"] for r in reach.groupBy("hops").count().collect()} == {1: 600, 2: 400 * 100 + 100, 3: 400 * 100}
    assert not _shuffles_after_pairs(reach)


def test_two_hop_citers_through_a_hub_are_not_shuffled(spark):
    citers = graph.two_hop_citers(_hub(spark))
    assert citers.count() == 600 + 400 * 100 + 100 and not _shuffles_after_pairs(citers)


def test_significance_counts_pairs_where_they_are_made(spark):
    counts = graph.significance(graph.two_hop_citers(_hub(spark)))
    assert {r.significance for r in counts.where("node between 1 and 100").collect()} == {401}
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_count") < plan.index("Generate explode(nodes") and plan[:plan.index("Generate explode(nodes")].count("Exchange") == 1


def test_ranking_lists_citers_of_likely_nodes_only(spark, monkeypatch):
    # 300 nodes cite node 1, which cites 100 others: 30,000 pairs. Node 150 has one more citer; the rest tie.
    e = _edges(spark, [(1000 + i, 1) for i in range(300)] + [(1, 100 + i) for i in range(100)] + [(5000, 150)])
    want = [(150, 302)] + [(100 + i, 301) for i in range(4)]
    listed, list_citers = [], graph.two_hop_citers

    def spy(*args):
        pairs = list_citers(*args)
        listed.append(pairs.count())
        return pairs

    monkeypatch.setattr(graph, "two_hop_citers", spy)
    assert [tuple(r) for r in graph.most_significant(e, 5).collect()] == want
    assert sum(listed) < 5_000
    assert graph.most_significant(e.limit(0)).count() == 0
    assert [tuple(r) for r in graph.most_significant(_edges(spark, [(1, 1), (2, 1), (1, 2), (None, 2), (3, None)])).collect()] == [(1, 1), (2, 1)]


def test_triangles_and_coefficient_hand_case(spark):
    und = graph.undirected_edges(_edges(spark, [(1, 2), (2, 3), (3, 1), (3, 4), (2, 1), (4, 4)]))
    r = graph.clustering_coefficient(und).first()
    assert (r.triplets, r.triangles) == (5, 1) and abs(r.gcc - 0.6) < 1e-12


def test_cycle_hand_cases(spark):
    def run(pairs):
        e = graph.directed_edges(_edges(spark, pairs), keep_self_loops=True)
        edges = {(r.src, r.dst) for r in graph.cycle_edges(e).collect()}
        n = graph.cycle_count(graph.directed_edges(_edges(spark, pairs))).first().cycles
        return edges, n
    assert run([(1, 2), (2, 3), (3, 1), (3, 4)]) == ({(1, 2), (2, 3), (3, 1)}, 1)
    edges, n = run([(1, 2), (2, 3), (3, 1), (3, 4), (2, 5), (5, 1)])
    assert len(edges) == 5 and n == 2
    assert run([(7, 7)]) == ({(7, 7)}, 0)
    assert run([(1, 2), (2, 1), (2, 2)]) == ({(1, 2), (2, 1), (2, 2)}, 0)


def _brute_triangles(pairs):
    und = {(min(a, b), max(a, b)) for a, b in pairs if a != b}
    nodes = sorted({x for e in und for x in e})
    return sum(1 for x, y, z in itertools.combinations(nodes, 3)
               if (x, y) in und and (x, z) in und and (y, z) in und)


def test_triangles_match_brute_force_on_random_hub_graphs(spark):
    rng = random.Random(7)
    for trial in range(3):
        pairs = [(rng.randrange(30), rng.randrange(30)) for _ in range(150)]
        pairs += [(0, rng.randrange(30)) for _ in range(40)]  # a hub
        und = graph.undirected_edges(_edges(spark, pairs))
        assert graph.triangle_count(und).first().triangles == _brute_triangles(pairs)


def test_components_match_union_find(spark, mid_dir):
    comp = {r.node: r.component for r in jobs.citation_components(spark, mid_dir).collect()}
    rows = spark.read.parquet(f"{mid_dir}/citations.parquet").where("citing is not null and cited is not null").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in rows:
        a, b = find(r.citing), find(r.cited)
        if a != b:
            parent[max(a, b)] = min(a, b)
    expected = {}
    for x in list(parent):
        expected[x] = find(x)
    smallest = {}
    for x, root in expected.items():
        smallest[root] = min(smallest.get(root, x), x)
    assert comp == {x: smallest[root] for x, root in expected.items()}


def test_components_long_chain(spark):
    pairs = [(i, i + 1) for i in range(1, 300)] + [(1000, 1000)]
    comp = {r.node: r.component for r in graph.connected_components(_edges(spark, pairs)).collect()}
    assert set(comp.values()) == {1, 1000} and len(comp) == 301


def test_rank_matches_dense_power_iteration(spark, small_dir):
    import numpy as np
    got = {r.node: r.rank for r in jobs.citation_rank(spark, small_dir).collect()}
    rows = spark.read.parquet(f"{small_dir}/citations.parquet").where(
        "citing is not null and cited is not null and citing <> cited").distinct().collect()
    nodes = sorted({r.citing for r in rows} | {r.cited for r in rows})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for r in rows:
        out.setdefault(idx[r.citing], []).append(idx[r.cited])
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n) + 0.85 * sum(rank[i] for i in range(n) if i not in out) / n
        for i, targets in out.items():
            for t in targets:
                new[t] += 0.85 * rank[i] / len(targets)
        if np.abs(new - rank).max() < 1e-15:
            rank = new
            break
        rank = new
    assert len(got) == n
    for v, i in idx.items():
        assert abs(got[v] - rank[i]) <= 1e-3 * rank[i]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_adjacency_job_writes_comma_joined_lists(spark, small_dir, scratch):
    import os
    out = os.path.join(scratch, "adjacency")
    jobs.run_adjacency_job(spark, small_dir, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    adj = {r.node: list(r.neighbors) for r in jobs.citation_adjacency(spark, small_dir).collect()}
    assert len(lines) == len(adj)
    node, nbrs = lines[0].split("\t")
    assert [int(x) for x in nbrs.split(",")] == adj[int(node)]


def test_unfinished_components_are_an_error(spark):
    import pytest
    from sparkloom.operators.graph import connected_components
    chain = spark.createDataFrame([(i, i + 1) for i in range(64)], "src long, dst long")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=1)
