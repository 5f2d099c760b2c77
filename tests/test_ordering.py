"""Positions and prefix aggregates do not depend on how rows are split."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkloom.operators.ordering import prefix_aggregate, sequential_index

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "hot", None]), st.integers(0, 50), st.integers(-5, 5)),
                min_size=0, max_size=60)


@settings(max_examples=12, deadline=None)
@given(rows=rows, parts=st.integers(1, 9))
def test_prefix_aggregates_match_a_sequential_scan(spark, rows, parts):
    data = [(g, i, v, k) for k, (g, i, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, i int, v int, k int")
    order = [F.col("i"), F.col("k")]
    got_sum = {r.k: r.s for r in prefix_aggregate(df, ["g"], order, "v", "s", "sum", parts).collect()}
    got_max = {r.k: r.m for r in prefix_aggregate(df, ["g"], order, "v", "m", "max", parts).collect()}
    got_pos = {r.k: r.p for r in sequential_index(df, order, "p", parts).collect()}
    ordered = sorted(data, key=lambda r: (r[1], r[3]))
    seen_sum, seen_max = {}, {}
    for pos, (g, i, v, k) in enumerate(ordered, start=1):
        assert got_pos[k] == pos
        assert got_sum[k] == seen_sum.get(g, 0)
        assert got_max[k] == seen_max.get(g)
        seen_sum[g] = seen_sum.get(g, 0) + v
        seen_max[g] = v if seen_max.get(g) is None else max(seen_max[g], v)
