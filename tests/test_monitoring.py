from __future__ import annotations

import datetime as dt

import pytest
from sparkloom.operators import monitoring as mon


REG = "line_no long, time string, child_id string, parent_name string, child_name string, phone string"
SEN = "line_no long, time string, sensor_id string, child_id string, from_room string, to_room string"


def _events(spark, regs, sens):
    # Made-up registrations and sensor moves for the test.
    return mon.merge_events(spark.createDataFrame(regs, REG), spark.createDataFrame(sens, SEN))


def T(h, m, s=0, ms=0):
    return dt.datetime(2005, 10, 4, h, m, s, ms * 1000)


def test_time_parsing(spark):
    rows = [(1, "09:00:01."), (2, "09:00:01.5"), (3, "09:00:01.25"), (4, "09:00:01"), (5, "9:5:3"),
            (6, "25:61:00"), (7, "noon"), (8, None), (9, "7:05:30")]
    regs = spark.createDataFrame([(n, t, "c", None, None, None) for n, t in rows], REG)
    sens = spark.createDataFrame([], SEN)
    got = {r.line_no: r.ts for r in mon.event_times(regs, sens).collect()}
    assert got == {1: T(9, 0, 1), 2: T(9, 0, 1, 500), 3: T(9, 0, 1, 250), 4: T(9, 0, 1), 5: None, 6: None,
                   7: None, 8: None, 9: T(7, 5, 30)}


def test_snapshots_hand_case(spark):
    ev = _events(spark, [], [(1, "09:01:00", "s", "c1", "1", "3"), (2, "09:12:00", "s", "c1", "3", "4"),
                             (3, "09:15:00", "s", "c2", "1", "5")])
    got = sorted((r.tick, r.child_id, r.room) for r in mon.location_snapshots(ev).collect())
    assert got == [(T(9, 5), "c1", "3"), (T(9, 10), "c1", "3"), (T(9, 15), "c1", "4"), (T(9, 15), "c2", "5")]


def test_missing_alert_hand_case(spark):
    ev = _events(spark, [(1, "09:00:00", "c1", "P", "C", "555-1")],
                 [(1, "09:15:00.000", "s", "c1", "1000", "3"), (2, "09:30:00.001", "s", "c1", "3", "4")])
    got = [tuple(r) for r in mon.missing_alerts(ev).collect()]
    assert got == [(T(9, 30), "c1", T(9, 15), "3", "555-1")]


def test_danger_alert_hand_case(spark):
    ev = _events(spark, [(1, "09:00:00", "c1", "P", "C", "555-1")],
                 [(1, "09:01:00", "s", "c1", "1000", "26"), (2, "09:07:00", "s", "c1", "26", "3")])
    assert [tuple(r) for r in mon.danger_alerts(ev).collect()] == [(T(9, 6), "c1", "555-1")]


def test_stats_count_entries_not_distinct(spark):
    ev = _events(spark, [], [(1, "09:01:00", "s", "c1", "1", "3"), (2, "09:02:00", "s", "c1", "3", "4"),
                             (3, "09:03:00", "s", "c1", "4", "3")])
    assert {r.room: r.num_children for r in mon.room_stats(ev).collect()} == {"3": 2, "4": 1}
    assert [r.num_rooms for r in mon.child_stats(ev).collect()] == [3]


def test_anchored_windows_hand_case(spark):
    ev = _events(spark, [], [(1, "09:05:00", "s", "c", "1", "2"), (2, "09:06:00", "s", "c", "1", "2"),
                             (3, "09:11:00", "s", "c", "1", "2"), (4, "09:11:01", "s", "c", "1", "2")])
    got = sorted((r.line_no, r.window_id, r.flush_ts) for r in mon.anchored_windows(ev).collect())
    assert got == [(1, 1, T(9, 6)), (2, 1, T(9, 6)), (3, 2, T(9, 11, 1)), (4, 2, T(9, 11, 1))]


def test_tiered_discount_hand_case(spark):
    # Made-up purchases for the test.
    df = spark.createDataFrame([("a", "A", "B", 249.99), ("b", "A", None, 250.0), ("c", "A", "B", 500.0),
                                ("d", "A", "B", 1000.0), ("e", "A", "B", None)],
                               "id string, first_name string, last_name string, amount double")
    got = {r.id: (r.customer_name, r.discount) for r in mon.tiered_discounts(df).collect()}
    assert got == {"b": (None, 2.5), "c": ("A B", 10.0), "d": ("A B", 50.0)}


def test_child_context_stitches_a_hot_child_across_partitions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    # Made-up sightings: one child has most rows; registrations are sprinkled in.
    sens = [(i, f"{8 + i // 3600:02d}:{(i // 60) % 60:02d}:{i % 60:02d}", "s", "hot" if i % 10 else f"c{i % 7}",
             "1", str(i % 30)) for i in range(2000)]
    regs = [(j, f"{8 + (j * 97) // 3600:02d}:{((j * 97) // 60) % 60:02d}:{(j * 97) % 60:02d}",
             "hot" if j % 2 else "c3", "P", "C", None if j % 5 == 0 else f"555-{j}") for j in range(40)]
    ev = _events(spark, regs, sens)
    got = mon.with_child_context(ev, segment="minute").select("source", "line_no", "next_ts", "registered", "reg_phone")
    w = Window.partitionBy("child_id").orderBy(*mon.event_order())
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    last_reg = F.last(F.when(F.col("is_registration"), F.struct(F.col("phone").alias("p"))), ignorenulls=True)
    want = ev.select("source", "line_no", F.lead("ts").over(w).alias("next_ts"),
                     (F.max(F.col("is_registration").cast("int")).over(upto) == 1).alias("registered"),
                     last_reg.over(upto)["p"].alias("reg_phone"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
