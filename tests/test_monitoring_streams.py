"""The child-safety streams, fed in arrivals and restarted, must equal the
batch jobs over the on-time rows, with every output row published once."""

from __future__ import annotations

import datetime
import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import  rows_of
from sparkloom.operators import monitoring as mon
from sparkloom.sources.tables import read_table
from sparkloom.streaming import monitoring as streams


def _pieces(df, n):
    ranked = df.withColumn("_p", F.ntile(n).over(Window.orderBy("line_no"))).persist()
    return [ranked.where(F.col("_p") == i).drop("_p").coalesce(1) for i in range(1, n + 1)]


@pytest.fixture(scope="module")
def streamed(spark, mid_dir, scratch):
    root = os.path.join(scratch, f"safety-{uuid.uuid4().hex[:8]}")
    regs_in, sens_in = os.path.join(root, "in_regs"), os.path.join(root, "in_sensors")
    reg_parts = _pieces(read_table(spark, mid_dir, "child_registrations"), 3)
    sen_parts = _pieces(read_table(spark, mid_dir, "door_sensors"), 6)
    for part in reg_parts[:2]:
        part.write.mode("append").parquet(regs_in)
    for part in sen_parts[:3]:
        part.write.mode("append").parquet(sens_in)
    early = streams.run_child_safety(spark, regs_in, sens_in, root, max_files_per_trigger=1, end_of_input=False)
    early = {name: set(rows_of(df.toPandas())) for name, df in early.items()}
    # stop here; more input arrives; restart every query from its checkpoint
    for part in reg_parts[2:]:
        part.write.mode("append").parquet(regs_in)
    for part in sen_parts[3:]:
        part.write.mode("append").parquet(sens_in)
    results = streams.run_child_safety(spark, regs_in, sens_in, root, max_files_per_trigger=1)
    return early, results


def test_late_rows_are_dropped(spark):
    rows = spark.createDataFrame(
        [(1, "09:00:00", "s", "c", "1", "2"), (2, "09:20:00", "s", "c", "1", "2"),
         (3, "09:09:59", "s", "c", "1", "2"), (4, "09:10:00", "s", "c", "1", "2"), (5, "bad", "s", "c", "1", "2")],
        "line_no long, time string, sensor_id string, child_id string, from_room string, to_room string")
    kept = sorted(r.line_no for r in mon.drop_late_rows(rows, 600).collect())
    assert kept == [1, 2, 4, 5]
