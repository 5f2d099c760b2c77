"""Streams fed in several arrivals, stopped and restarted from their
checkpoints, must end with the batch result."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from sparkloom.plans import network as net_jobs
from sparkloom.plans import text as text_jobs
from sparkloom.sources.tables import read_table
from sparkloom.streaming import jobs
from sparkloom.streaming.common import read_latest


def _fresh(scratch, name):
    path = os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def _arrive(df, folder, order_col, pieces, fmt="parquet"):
    """Write ``df`` into ``folder`` as ``pieces`` successive arrivals in ``order_col`` order."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col))).persist()
    writes = []
    for i in range(1, pieces + 1):
        part = ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1)
        writes.append(part)
    return writes


def _write(part, folder, fmt):
    if fmt == "csv":
        (part.write.mode("append").option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(folder))
    else:
        part.write.mode("append").parquet(folder)


def _same(a, b):
    assert rows_of(a.toPandas()) == rows_of(b.toPandas())


def _run_in_two_stops(spark, scratch, name, table, order_col, runner, fmt="parquet", data_dir=None):
    src = _fresh(scratch, name + "-in")
    out = os.path.join(_fresh(scratch, name + "-out"), "result")
    ckpt = os.path.join(_fresh(scratch, name + "-ck"), "checkpoint")
    parts = _arrive(read_table(spark, data_dir, table), src, order_col, 4, fmt)
    for p in parts[:2]:
        _write(p, src, fmt)
    runner(src, out, ckpt)          # first run, then stop
    for p in parts[2:]:
        _write(p, src, fmt)
    runner(src, out, ckpt)          # restart from the checkpoint
    return out


def test_word_count_stream_restart(spark, small_dir, scratch):
    out = _run_in_two_stops(spark, scratch, "wc", "corpus_lines", "line_id",
                            lambda s, o, c: jobs.run_word_count_stream(spark, s, o, c, max_files_per_trigger=1),
                            data_dir=small_dir)
    _same(read_latest(spark, out), text_jobs.word_count(spark, small_dir))


def test_numbered_lines_stream_restart(spark, small_dir, scratch):
    out = _run_in_two_stops(spark, scratch, "nl", "corpus_lines", "line_id",
                            lambda s, o, c: jobs.run_numbered_lines_stream(spark, s, o, c, max_files_per_trigger=1),
                            data_dir=small_dir)
    _same(spark.read.parquet(out).select("line_number", "contents"), text_jobs.numbered_lines(spark, small_dir))


def test_blocked_sources_stream_restart(spark, small_dir, scratch):
    verdicts = read_table(spark, small_dir, "fw_verdicts")
    out = _run_in_two_stops(
        spark, scratch, "bs", "net_trace", "time",
        lambda s, o, c: jobs.run_blocked_sources_stream(spark, s, verdicts, o, c, max_files_per_trigger=1),
        data_dir=small_dir)
    _same(read_latest(spark, out), net_jobs.blocked_sources(spark, small_dir))


def test_word_count_stream_over_text_files(spark, scratch):
    src = _fresh(scratch, "text-in")
    out = os.path.join(_fresh(scratch, "text-out"), "counts")
    ckpt = os.path.join(_fresh(scratch, "text-ck"), "checkpoint")
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("a b  a\n A a.\n\n")
    jobs.run_word_count_stream(spark, src, out, ckpt, fmt="text")
    with open(os.path.join(src, "b.txt"), "w") as fh:
        fh.write("b\tc\n")
    jobs.run_word_count_stream(spark, src, out, ckpt, fmt="text")
    got = {r.word: r.n for r in read_latest(spark, out).collect()}
    assert got == {"a": 2, "b": 2, "A": 1, "a.": 1, "c": 1}
