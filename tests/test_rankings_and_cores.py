"""Peak occupancy, search index, related patents, cores and raw edge files."""

from __future__ import annotations

import os
import uuid

import pytest

from conftest import duck
from sparkloom.operators import graph as graph_ops
from sparkloom.plans import graph, text


def peeled(edges: set[tuple[int, int]]) -> dict[int, int]:
    """Core numbers by taking away the node with the fewest neighbours, again and again."""
    links: dict[int, set[int]] = {}
    for a, b in edges:
        links.setdefault(a, set()).add(b)
        links.setdefault(b, set()).add(a)
    cores, k = {}, 0
    while links:
        node = min(links, key=lambda x: len(links[x]))
        k = max(k, len(links[node]))
        cores[node] = k
        for other in links.pop(node):
            links[other].discard(node)
    return cores


def test_cores_equal_peeling(spark, small_dir, odd_dir):
    for data in (small_dir, odd_dir):
        rows = duck("SELECT DISTINCT least(citing, cited) a, greatest(citing, cited) b FROM citations "
                    "WHERE citing <> cited", data)
        got = {r.node: r.core for r in graph.citation_cores(spark, data).collect()}
        assert got == peeled(set(rows.itertuples(index=False, name=None)))


def test_core_rounds_send_values_and_not_links(spark, monkeypatch):
    frame, stored = type(spark.range(1)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args: stored.append(df) or checkpoint(df, *args))
    # Five nodes that are all linked, a ring around them, a node linked to everything and a long tail.
    pairs = ([(i, j) for i in range(5) for j in range(i + 1, 5)] + [(i, 10 + i) for i in range(5)] + [(10 + i, 10 + (i + 1) % 20) for i in range(20)]
             + [(i, 99) for i in [*range(5), *range(10, 30)]] + [(99 + i, 100 + i) for i in range(40)])
    und = graph_ops.undirected_edges(spark.createDataFrame(pairs, "src long, dst long"))
    got = {r.node: r.core for r in graph_ops.core_numbers(und, links_per_part=4).collect()}
    assert got == {**{i: 5 for i in range(5)}, **{i: 3 for i in range(10, 30)}, 99: 5, **{100 + i: 1 for i in range(40)}}
    rounds = [df._jdf.queryExecution().analyzed().toString() for df in stored[1:]]
    assert rounds and not any("nbr" in plan for plan in rounds)


def test_cores_of_no_edges(spark):
    assert graph_ops.core_numbers(spark.createDataFrame([], "a long, b long")).count() == 0


def test_edge_ingest_sets_incomplete_lines_aside(spark, scratch):
    # Made-up lines for the test.
    lines = ["1 2", " 3\t \t4  ", "5", "", "x 6", "7 8 nine", "1 2", "9 99999999999999999999"]
    source, out = (os.path.join(scratch, uuid.uuid4().hex) for _ in range(2))
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(source)
    graph.run_edge_ingest(spark, source, out)
    assert sorted(map(tuple, spark.read.parquet(f"{out}/edges").collect())) == [(1, 2), (1, 2), (3, 4), (7, 8)]
    assert sorted(r.value for r in spark.read.text(f"{out}/quarantine").collect()) == ["", "5", "9 99999999999999999999", "x 6"]
