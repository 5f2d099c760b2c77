"""Estimates against exact results: every one within its stated error."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from sparkloom.operators import graph
from sparkloom.plans import graph as graph_jobs
from sparkloom.sources.tables import read_table

FANOUT = """SELECT regexp_extract(src, '^(.*)[.][^.]*$', 1) AS source, count(DISTINCT regexp_extract(dst, '^(.*)[.][^.]*$', 1)) AS n
FROM net_trace WHERE protocol = 'tcp' AND src LIKE '%.%' AND dst LIKE '%.%' {hours} GROUP BY 1"""
TAG_USERS = """SELECT tag, count(DISTINCT name) AS n FROM (
  SELECT "user".screen_name AS name, unnest(entities.hashtags).text AS tag, created_at FROM tweets)
WHERE name IS NOT NULL AND tag <> '' {days} GROUP BY 1"""


def assert_close(got, exact) -> None:
    got, exact = {r[0]: r[1] for r in got.collect()}, dict(exact.itertuples(index=False))
    assert got.keys() == exact.keys() and exact
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


@pytest.mark.parametrize("samples", [20_000, 60_000, 10**9])
def test_triangles_from_some_wedges(spark, data_root, samples):
    folder = os.path.join(data_root, "sf0.1")
    und = graph.undirected_edges(read_table(spark, folder, "citations").select(F.col("citing").alias("src"), F.col("cited").alias("dst")))
    exact = graph_jobs.triangle_count(spark, folder).first()[0]
    got = graph.approx_triangle_count(und, samples).first()[0]
    assert abs(got - exact) <= (0 if samples > 10**6 else 0.1 if samples == 20_000 else 0.05) * exact


def test_no_triangles(spark):
    assert graph.approx_triangle_count(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")).first()[0] == 0
