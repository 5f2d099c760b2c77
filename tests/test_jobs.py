"""The complete jobs write their outputs, and what they write matches the queries."""

from __future__ import annotations

import os
import uuid

import pytest

from sparkloom.plans import graph, network, text, timeseries


def _out(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def _lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


@pytest.mark.parametrize("job, query", [
    (text.run_ranked_word_count, text.ranked_word_count),
    (network.run_fanout_job, network.top_fanout_sources),
    (graph.run_significance_job, graph.top_significant),
    (timeseries.run_moving_average_job, timeseries.filled_moving_average),
])
def test_text_outputs_have_one_line_per_row(spark, small_dir, scratch, job, query):
    out = _out(scratch, job.__name__)
    job(spark, small_dir, out)
    assert len(_lines(spark, out)) == query(spark, small_dir).count()


def test_ranked_lines_are_in_rank_order(spark, small_dir, scratch):
    out = _out(scratch, "ranked")
    text.run_ranked_word_count(spark, small_dir, out)
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    lines = []
    for f in files:
        with open(os.path.join(out, f), encoding="utf-8") as fh:
            lines += fh.read().split("\n")[:-1]
    ranked = text.ranked_word_count(spark, small_dir).orderBy("position").collect()
    assert lines == [f"({r.word},{r.n})" for r in ranked]


def test_price_ingest_from_csv(spark, scratch):
    path = os.path.join(scratch, f"prices-{uuid.uuid4().hex[:6]}.csv")
    with open(path, "w") as fh:
        # made-up prices for the test, one impossible date and one repeat
        fh.write("AAA,20131001,10.5,11,10,10.8,900\nAAA,20131001,10.5,11,10,10.8,900\n"
                 "AAA,20131341,9,9,9,9,1\nBBB,20131002,0,1,0,1,\n")
    out = _out(scratch, "prices")
    timeseries.run_price_ingest(spark, path, out)
    clean = {(r.ticker, str(r.day)): r.open for r in spark.read.parquet(f"{out}/prices").collect()}
    assert clean == {("AAA", "2013-10-01"): 10.5, ("BBB", "2013-10-02"): 0.0}
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_growth_job_writes_each_period(spark, small_dir, scratch):
    out = _out(scratch, "growth")
    timeseries.run_growth_job(spark, small_dir, out)
    g = timeseries.growth_ranking(spark, small_dir)
    for label, _, _ in timeseries.GROWTH_PERIODS:
        assert len(_lines(spark, f"{out}/{label}")) == g.where(f"period = '{label}'").count()
