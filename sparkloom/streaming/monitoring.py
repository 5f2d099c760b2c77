"""The child-safety monitor as a set of checkpointed streams.

Stage one (one stream per input table) drops late rows: a row is late when
its time is more than the allowed lateness before the greatest time of the
table's earlier lines. Each micro-batch combines the maximum carried from
earlier batches (a small ledger keyed by batch id) with a distributed prefix
maximum inside the batch, and appends the accepted sightings under its batch
id, so a retried batch rewrites the same rows.

Stage two reads the accepted sightings of both tables as streams, each with
a watermark of the same lateness, so no accepted row can fall behind the
watermark. One query per output:

- room and child statistics: epoch-aligned 30-minute windowed counts in
  append mode, each window emitted once, when the watermark passes its end;
- missing-child alerts, unsafe-room alerts and location snapshots: one
  stateful processor per child (``ChildMonitor``) that keeps the child's
  sightings in a list until the watermark passes them, replays them in event
  order, and sets a timer for its next alert or snapshot tick.

When the input has ended, ``close_input`` adds one closing row to each source. It
is no sighting; it only moves the watermark past the last event, so the last
windows, pending alerts and ticks up to the clock come out of the streams' state.
Nothing is computed a second time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..functions.parse import time_of_day_ts
from ..operators import monitoring as mon
from .common import default_state_partitions, list_names, path_exists, read_stream, run_folder, start, table_glob

LATENESS_S = 600
WINDOW_MS = 30 * 60 * 1000  # length of the statistics' windows
ACCEPTED_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("child_id", T.StringType()),
    T.StructField("room", T.StringType()), T.StructField("is_registration", T.BooleanType()),
    T.StructField("phone", T.StringType()), T.StructField("batch", T.LongType())])
OUTPUTS = ("locations", "missing", "unsafe_room", "room_stats", "child_stats")
_PER_CHILD = ("locations", "missing", "unsafe_room")

CLOSING = "closing"  # source of the rows that end a stream
ROCKSDB = {"spark.sql.streaming.stateStore.providerClass":
           "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}

_WAITING = "t long, is_registration boolean, line_no long, source string, room string, phone string"
_CHILD = ("registered boolean, phone string, last_t long, last_room string, missing_done boolean, unsafe_done boolean,"
          " next_tick long, timer long")
_OUT = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("child_id", T.StringType()),
    T.StructField("t", T.LongType()), T.StructField("last_t", T.LongType()),
    T.StructField("room", T.StringType()), T.StructField("phone", T.StringType())])
_OUT_COLS = [f.name for f in _OUT.fields]


# Stage one: late rows ------------------------------------------------------------

def run_accept_stream(spark: SparkSession, source: str, table: str, out: str, checkpoint: str,
                      fmt: str = "parquet", lateness_s: int = LATENESS_S,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append the on-time sightings of one table to ``out/batch=<id>``."""
    ledger = f"{checkpoint}_ledger"
    to_events = mon.registration_events if table == "child_registrations" else mon.sensor_events

    def accept(batch: DataFrame, batch_id: int) -> None:
        carried = None
        if path_exists(spark, ledger):
            m = spark.read.parquet(ledger).where(F.col("batch") < batch_id).agg(F.max("max_t")).first()[0]
            carried = None if m is None else F.lit(m)
        to_events(mon.drop_late_rows(batch, lateness_s, carried)).write.mode("overwrite").parquet(
            f"{out}/batch={batch_id}")
        batch_max = batch.agg(F.max(F.unix_micros(time_of_day_ts("time")))).first()[0]
        spark.createDataFrame([(batch_id, batch_max)], "batch long, max_t long").write.mode("overwrite").parquet(
            f"{ledger}/b={batch_id}")

    rows = read_stream(spark, source, table, fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    return start(spark, rows.writeStream.foreachBatch(accept), checkpoint, available_now)


def close_input(spark: SparkSession, accepted: list[str]) -> None:
    """End the accepted streams: each folder gets one row with the greatest time of all.

    Calling it again changes nothing. Rows that arrive later are late.
    """
    seen = [spark.read.schema(ACCEPTED_SCHEMA).parquet(folder).agg(F.max("ts").alias("ts")) for folder in accepted if list_names(spark, folder)]
    clock = reduce(DataFrame.unionByName, seen).agg(F.max("ts")).first()[0] if seen else None
    if clock is None:
        return
    row = spark.createDataFrame([(clock, CLOSING, -1, None, None, False, None)], T.StructType(ACCEPTED_SCHEMA.fields[:-1]))
    for folder in accepted:
        if not path_exists(spark, f"{folder}/batch=-1"):
            row.coalesce(1).write.parquet(f"{folder}/batch=-1")


# Stage two: per-child state ---------------------------------------------------------

class ChildMonitor(StatefulProcessor):
    """Replays each child's sightings in event order once the watermark has
    passed them, and emits alerts and snapshot ticks when they are due."""

    def __init__(self, missing_s: int = 900, unsafe_s: int = 300, tick_s: int = 300, unsafe_room: str = mon.UNSAFE_ROOM) -> None:
        self.missing, self.unsafe, self.tick = missing_s * 1_000_000, unsafe_s * 1_000_000, tick_s * 1_000_000
        self.unsafe_room = unsafe_room

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", _WAITING)
        self.child = handle.getValueState("child", _CHILD)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = [(int(r.t), bool(r.is_registration), int(r.line_no), r.source, r.room, None if pd.isna(r.phone) else r.phone)
               for pdf in rows for r in pdf.itertuples(index=False)]
        yield self.advance(key[0], new, timerValues.getCurrentWatermarkInMs() * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self.advance(key[0], [], timerValues.getCurrentWatermarkInMs() * 1000)

    def close(self) -> None:
        pass

    def advance(self, name: str, new: list[tuple], watermark: int) -> pd.DataFrame:
        """Take in ``new`` sightings and emit all that is certain: every sighting before ``watermark`` is known."""
        before = [tuple(r) for r in self.waiting.get()] if self.waiting.exists() else []
        every = before + new
        ready = sorted((r for r in every if r[0] < watermark), key=lambda r: (r[0], not r[1], r[2], r[3]))
        rest = [r for r in every if r[0] >= watermark]
        registered, phone, last_t, last_room, missing_done, unsafe_done, next_tick, timer = (
            self.child.get() if self.child.exists() else (False, None, None, None, False, False, None, None))
        out = []

        def until(ticks_end: int, now: int) -> None:
            """What happens without a further sighting: ticks before ``ticks_end``, alerts for gaps up to ``now``."""
            nonlocal next_tick, missing_done, unsafe_done
            while next_tick < ticks_end:
                out.append(("locations", name, next_tick, last_t, last_room, None))
                next_tick += self.tick
            if registered and not missing_done and now - last_t > self.missing:
                out.append(("missing", name, last_t + self.missing, last_t, last_room, phone))
                missing_done = True
            if registered and last_room == self.unsafe_room and not unsafe_done and now - last_t > self.unsafe:
                out.append(("unsafe_room", name, last_t + self.unsafe, last_t, last_room, phone))
                unsafe_done = True

        for t, is_registration, _, _, room, given in ready:
            if last_t is None:
                next_tick = math.ceil(t / self.tick) * self.tick
            else:
                until(t, t)
            if is_registration:
                registered, phone = True, given
            last_t, last_room, missing_done, unsafe_done = t, room, False, False
        due = [r[0] for r in rest]
        if last_t is not None:
            until(watermark, watermark - 1000)  # the watermark counts milliseconds
            due.append(next_tick)
            if registered and not missing_done:
                due.append(last_t + self.missing + 1000)
            if registered and last_room == self.unsafe_room and not unsafe_done:
                due.append(last_t + self.unsafe + 1000)
        if new or ready:
            self.waiting.put(rest) if rest else self.waiting.clear()
        wake = min(due) // 1000
        if wake != timer:
            if timer is not None and timer * 1000 >= watermark:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(wake)
        self.child.update((registered, phone, last_t, last_room, missing_done, unsafe_done, next_tick, wake))
        return pd.DataFrame(out, columns=_OUT_COLS)


def _accepted_stream(spark: SparkSession, folder: str, lateness_s: int, max_files_per_trigger: int | None, open_ms: int) -> DataFrame:
    """Sightings with their watermark; the closing row moves it ``open_ms`` past the last of them."""
    reader = spark.readStream.schema(ACCEPTED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    delay = lateness_s * 1000 + 1  # Spark drops rows at the watermark itself; a row exactly lateness_s behind is still on time
    is_end = F.col("source") == CLOSING
    return (reader.parquet(folder).drop("batch")
            .withColumn("ts", F.when(is_end, F.timestamp_add("MILLISECOND", F.lit(delay + open_ms), F.col("ts"))).otherwise(F.col("ts")))
            .withWatermark("ts", f"{delay} milliseconds")
            .where(~is_end | F.col("ts").isNull())  # names ts, so that it stays behind the watermark
            .dropDuplicatesWithinWatermark(["source", "line_no"]))


def _per_batch_writer(out: str, kinds: tuple[str, ...]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for kind in kinds:
            batch.where(F.col("kind") == kind).write.mode("overwrite").parquet(f"{out}/{kind}/batch={batch_id}")
        batch.unpersist()
    return write


def run_monitor_streams(spark: SparkSession, accepted_regs: str, accepted_sensors: str, out: str, checkpoint: str,
                        outputs: tuple[str, ...] = OUTPUTS, lateness_s: int = LATENESS_S,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        state_partitions: int | None = None) -> list:
    """Start one checkpointed query per requested output."""
    def events(open_ms: int) -> DataFrame:
        return (_accepted_stream(spark, accepted_regs, lateness_s, max_files_per_trigger, open_ms)
                .unionByName(_accepted_stream(spark, accepted_sensors, lateness_s, max_files_per_trigger, open_ms)))

    queries = []
    for name, stats in (("room_stats", mon.room_stats), ("child_stats", mon.child_stats)):
        if name in outputs:
            writer = (stats(events(WINDOW_MS + 1)).writeStream.outputMode("append").format("parquet")
                      .option("path", f"{out}/{name}"))
            queries.append(start(spark, writer, f"{checkpoint}/{name}", available_now, state_partitions))
    kinds = tuple(k for k in _PER_CHILD if k in outputs)
    if kinds:
        per_child = (events(1).select("child_id", F.unix_micros("ts").alias("t"), "ts", "is_registration", "line_no",
                                      "source", "room", "phone")
                     .groupBy("child_id")
                     .transformWithStateInPandas(ChildMonitor(), _OUT, "Append", "EventTime"))
        writer = per_child.writeStream.foreachBatch(_per_batch_writer(f"{out}/per_child", kinds))
        queries.append(start(spark, writer, f"{checkpoint}/per_child", available_now, state_partitions, ROCKSDB))
    return queries


# Reading results ------------------------------------------------------------------------

_SHAPES = {
    "missing": lambda df: df.select(F.timestamp_micros("t").alias("alert_ts"), "child_id",
                                    F.timestamp_micros("last_t").alias("last_ts"), F.col("room").alias("last_room"),
                                    "phone"),
    "unsafe_room": lambda df: df.select(F.timestamp_micros("t").alias("alert_ts"), "child_id", "phone"),
    "locations": lambda df: df.select(F.timestamp_micros("t").alias("tick"), "child_id",
                                      F.timestamp_micros("last_t").alias("last_ts"), "room"),
}
_STATS = {"room_stats": "window_start timestamp, first_ts timestamp, room string, num_children long",
          "child_stats": "window_start timestamp, first_ts timestamp, child_id string, num_rooms long"}


def read_output(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Everything emitted so far for one output."""
    folder = f"{out}/per_child/{name}" if name in _SHAPES else f"{out}/{name}"
    schema = _OUT if name in _SHAPES else _STATS[name]
    rows = spark.read.schema(schema).parquet(folder) if list_names(spark, folder) else spark.createDataFrame([], schema)
    return _SHAPES[name](rows) if name in _SHAPES else rows


def run_child_safety(spark: SparkSession, registrations: str, sensors: str, folder: str,
                     outputs: tuple[str, ...] = OUTPUTS, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None, end_of_input: bool = True,
                     state_partitions: int | None = None) -> dict[str, DataFrame]:
    """The whole monitor over two sources: accept the on-time rows and evaluate them.

    Returns what each output has emitted so far. With ``end_of_input`` the
    sources are closed, so that is everything.
    """
    accepted = [f"{folder}/accepted/registrations", f"{folder}/accepted/sensors"]
    run_accept_stream(spark, registrations, "child_registrations", accepted[0],
                      f"{folder}/checkpoints/accept_registrations", fmt=fmt,
                      max_files_per_trigger=max_files_per_trigger)
    run_accept_stream(spark, sensors, "door_sensors", accepted[1],
                      f"{folder}/checkpoints/accept_sensors", fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    if end_of_input:
        close_input(spark, accepted)
    run_monitor_streams(spark, *accepted, f"{folder}/out", f"{folder}/checkpoints/monitor", outputs,
                        max_files_per_trigger=max_files_per_trigger, state_partitions=state_partitions)
    return {name: read_output(spark, f"{folder}/out", name) for name in outputs}


def _run_tables(spark: SparkSession, data_dir: str, name: str, outputs: tuple[str, ...]) -> dict[str, DataFrame]:
    folder = run_folder(spark, name)
    return run_child_safety(spark, table_glob(data_dir, "child_registrations"), table_glob(data_dir, "door_sensors"),
                            folder, outputs, state_partitions=default_state_partitions(spark))


def missing_child_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-child alerts from the streamed tables (late rows dropped)."""
    return _run_tables(spark, data_dir, "missing_alerts", ("missing",))["missing"]


def danger_room_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsafe-room alerts from the streamed tables (late rows dropped)."""
    return _run_tables(spark, data_dir, "unsafe_alerts", ("unsafe_room",))["unsafe_room"]


def location_snapshots_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute location snapshots from the streamed tables (late rows dropped)."""
    return _run_tables(spark, data_dir, "locations", ("locations",))["locations"]


def room_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-minute room entry counts from the streamed tables, each window once."""
    return _run_tables(spark, data_dir, "room_stats", ("room_stats",))["room_stats"]


def child_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-minute sighting counts per child from the streamed tables, each window once."""
    return _run_tables(spark, data_dir, "child_stats", ("child_stats",))["child_stats"]


def child_safety_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monitor with its five outputs; returns ``(output, rows)`` per output."""
    results = _run_tables(spark, data_dir, "child_safety", OUTPUTS)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
              for name, df in results.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
