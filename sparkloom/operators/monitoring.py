"""Child-safety monitoring and purchase pricing, in batch form.

Registrations ``(line_no, time, child_id, parent_name, child_name, phone)``
and door-sensor moves ``(line_no, time, sensor_id, child_id, from_room,
to_room)`` are merged into one event table of sightings. Event order is
``ts``, then registrations before sensor rows, then ``line_no``.

Alerts and snapshots need each child's next event and latest registration,
computed by a scan over hours of each child (see ``with_child_context``); the
clock (the greatest event time) is a scalar subquery, evaluated once.
Statistics are plain grouped aggregates over epoch-aligned windows, so the
batch and streaming forms share their grouping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import MONITORED_DAY_EPOCH, time_of_day_ts
from .ordering import prefix_aggregate, sequential_index

ENTRANCE_ROOM = "1000"
UNSAFE_ROOM = "26"
EVENT_COLUMNS = ["ts", "source", "line_no", "child_id", "room", "is_registration", "phone"]


# Purchases -----------------------------------------------------------------

def discount_rate(amount: Column) -> Column:
    """1% below 500, 2% below 1000, otherwise 5%."""
    return F.when(amount < 500, 0.01).when(amount < 1000, 0.02).otherwise(0.05)


def tiered_discounts(purchases: DataFrame, minimum: float = 250.0) -> DataFrame:
    """``(id, customer_name, amount, discount)`` for purchases of at least ``minimum``."""
    amount = F.col("amount")
    return purchases.where(amount >= minimum).select(
        "id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "amount", (amount * discount_rate(amount)).alias("discount"))


# Events ----------------------------------------------------------------------

def event_times(registrations: DataFrame, sensors: DataFrame) -> DataFrame:
    """``(source, line_no, time, ts)`` for every row of both tables; invalid times give NULL."""
    reg = registrations.select(F.lit("registration").alias("source"), "line_no", "time")
    sen = sensors.select(F.lit("sensor").alias("source"), "line_no", "time")
    return reg.unionByName(sen).withColumn("ts", time_of_day_ts("time"))


def registration_events(registrations: DataFrame) -> DataFrame:
    """Registrations as sightings in the entrance room, with their phone."""
    return registrations.select(
        time_of_day_ts("time").alias("ts"), F.lit("registration").alias("source"), "line_no", "child_id",
        F.lit(ENTRANCE_ROOM).alias("room"), F.lit(True).alias("is_registration"), "phone").where(
        F.col("ts").isNotNull())


def sensor_events(sensors: DataFrame) -> DataFrame:
    """Sensor moves as sightings in their ``to_room``, without a phone."""
    return sensors.select(
        time_of_day_ts("time").alias("ts"), F.lit("sensor").alias("source"), "line_no", "child_id",
        F.col("to_room").alias("room"), F.lit(False).alias("is_registration"),
        F.lit(None).cast("string").alias("phone")).where(F.col("ts").isNotNull() & F.col("room").isNotNull())


def merge_events(registrations: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per sighting: registrations in the entrance room with their phone,
    sensor moves in their ``to_room`` without one. Rows without a valid time,
    and sensor rows without ``to_room``, are dropped."""
    return registration_events(registrations).unionByName(sensor_events(sensors))


def drop_late_rows(rows: DataFrame, lateness_s: int = 600, carried_max: Column | None = None) -> DataFrame:
    """Rows of one input table that are not late, in ``line_no`` order.

    A row is late when its time is more than ``lateness_s`` seconds before the
    greatest valid time of the table's earlier lines (``carried_max`` covers
    lines seen before this DataFrame). The running maximum is a distributed
    prefix aggregate, so no single task sees the whole table.
    """
    timed = rows.withColumn("_t", F.unix_micros(time_of_day_ts("time")))
    prior = prefix_aggregate(timed, [], [F.col("line_no")], "_t", "_prior", "max")
    if carried_max is not None:
        prior = prior.withColumn("_prior", F.greatest(F.col("_prior"), carried_max))
    late = F.col("_t") < F.col("_prior") - lateness_s * 1_000_000
    return prior.where(~F.coalesce(late, F.lit(False))).drop("_t", "_prior")


def event_order() -> list[Column]:
    """Total event order: time, registrations first, line number, source."""
    return [F.col("ts").asc(), F.col("is_registration").desc(), F.col("line_no").asc(), F.col("source").asc()]


def ordered_events(events: DataFrame) -> DataFrame:
    """Events with ``ord``, their gap-free 1-based position in event order."""
    return sequential_index(events, event_order(), "ord").select("ord", *EVENT_COLUMNS)


def with_child_context(events: DataFrame, segment: str = "hour") -> DataFrame:
    """Add ``next_ts`` (the child's next event), ``registered`` (a registration
    at or before this event), ``reg_phone`` (phone of the child's latest
    registration at or before it, NULL phones included) and ``clock`` (the
    greatest event time).

    A scan on two levels: events are dealt once by child and ``segment`` of time,
    and each segment is scanned alone. A table with one row a segment carries
    the first later event and the last earlier registration over from the
    child's other segments. So a child with a large share of all events is as
    many tasks as it has hours. Events without a child are left out.
    """
    order = event_order()
    reg_struct = F.when(F.col("is_registration"), F.struct(F.col("phone").alias("p")))
    cut = events.where(F.col("child_id").isNotNull()).withColumn("_segment", F.date_trunc(segment, "ts"))
    segments = cut.groupBy("child_id", "_segment").agg(
        F.min("ts").alias("_first"), F.max_by(reg_struct, F.when(F.col("is_registration"), F.struct("ts", "line_no", "source"))).alias("_reg"))
    by_child = Window.partitionBy("child_id").orderBy("_segment")
    carried = segments.select("child_id", "_segment", F.lead("_first").over(by_child).alias("_later"), F.last("_reg", ignorenulls=True).over(
        by_child.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    w = Window.partitionBy("child_id", "_segment").orderBy(*order)
    local = (cut.withColumn("_next", F.lead("ts").over(w))
             .withColumn("_reg", F.last(reg_struct, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    reg = F.coalesce("_reg", "_earlier")
    return local.join(carried, ["child_id", "_segment"]).select(
        *events.columns, F.coalesce("_next", "_later").alias("next_ts"), reg.isNotNull().alias("registered"), reg["p"].alias("reg_phone"),
        events.select(F.max("ts")).scalar().alias("clock"))


def _gap_micros(events_ctx: DataFrame, clock: Column) -> Column:
    return F.unix_micros(F.coalesce(F.col("next_ts"), clock)) - F.unix_micros(F.col("ts"))


def missing_alerts(events: DataFrame, gap_s: int = 900, context: DataFrame | None = None) -> DataFrame:
    """``(alert_ts, child_id, last_ts, last_room, phone)``: a registered child
    unseen for more than ``gap_s`` seconds after an event; one alert per gap,
    at the event time plus ``gap_s``."""
    ctx = context if context is not None else with_child_context(events)
    late = ctx.where(F.col("registered") & (_gap_micros(ctx, F.col("clock")) > gap_s * 1_000_000))
    return late.select(
        F.timestamp_add("SECOND", F.lit(gap_s), F.col("ts")).alias("alert_ts"), "child_id",
        F.col("ts").alias("last_ts"), F.col("room").alias("last_room"), F.col("reg_phone").alias("phone"))


def danger_alerts(events: DataFrame, room: str = UNSAFE_ROOM, limit_s: int = 300,
                  context: DataFrame | None = None) -> DataFrame:
    """``(alert_ts, child_id, phone)``: a registered child's sighting in ``room``
    not followed by any sighting for more than ``limit_s`` seconds."""
    ctx = context if context is not None else with_child_context(events)
    stuck = ctx.where(F.col("registered") & (F.col("room") == room)
                      & (_gap_micros(ctx, F.col("clock")) > limit_s * 1_000_000))
    return stuck.select(F.timestamp_add("SECOND", F.lit(limit_s), F.col("ts")).alias("alert_ts"), "child_id",
                        F.col("reg_phone").alias("phone"))


def location_snapshots(events: DataFrame, every_s: int = 300, context: DataFrame | None = None) -> DataFrame:
    """``(tick, child_id, last_ts, room)``: at every multiple of ``every_s``
    seconds from the first event through the clock, each child's latest event.

    An event covers the ticks from its own time up to (not including) the
    child's next event, or through the clock for the child's last event, so
    each event expands into its own ticks and no state is carried.
    """
    p = every_s * 1_000_000
    ctx = context if context is not None else with_child_context(events)
    t = F.unix_micros("ts")
    lo = F.ceil(t / F.lit(p)).cast("bigint") * p
    hi_next = F.floor((F.unix_micros("next_ts") - 1) / F.lit(p)).cast("bigint") * p
    hi_clock = F.floor(F.unix_micros(F.col("clock")) / F.lit(p)).cast("bigint") * p
    hi = F.when(F.col("next_ts").isNotNull(), hi_next).otherwise(hi_clock)
    ticks = F.when(lo <= hi, F.sequence(lo, hi, F.lit(p).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    return ctx.select(F.explode(ticks).alias("_tick"), "child_id", F.col("ts").alias("last_ts"), "room").select(
        F.timestamp_micros("_tick").alias("tick"), "child_id", "last_ts", "room")


def window_counts(events: DataFrame, key: str, out_col: str, period: str = "30 minutes") -> DataFrame:
    """``(window_start, first_ts, key, out_col)``: events per epoch-aligned window and key."""
    return (events.groupBy(F.window("ts", period).alias("w"), key)
            .agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias(out_col))
            .select(F.col("w.start").alias("window_start"), "first_ts", key, out_col))


def room_stats(events: DataFrame, period: str = "30 minutes") -> DataFrame:
    """Entries (events, registrations included) per room and window."""
    return window_counts(events, "room", "num_children", period)


def child_stats(events: DataFrame, period: str = "30 minutes") -> DataFrame:
    """Sightings per child and window (not distinct rooms)."""
    return window_counts(events, "child_id", "num_rooms", period)


def approx_room_children(events: DataFrame, period: str = "30 minutes", rsd: float = 0.01) -> DataFrame:
    """``(window_start, room, children_est)``: HyperLogLog++ distinct children per room and window."""
    return (events.groupBy(F.window("ts", period).alias("w"), "room")
            .agg(F.approx_count_distinct("child_id", rsd).cast("double").alias("children_est"))
            .select(F.col("w.start").alias("window_start"), "room", "children_est"))


def child_directory(registrations: DataFrame) -> DataFrame:
    """``(child_id, first_ts, last_ts, phone, registrations)`` over valid registrations.

    The phone is that of the latest registration by (ts, line_no), NULL
    included: a maximum over ``(ts, line_no, phone)`` structs, which merges
    across partial aggregates and so is also the upsert rule for new batches.
    """
    reg = registrations.select("child_id", "line_no", "phone", time_of_day_ts("time").alias("ts")).where(
        F.col("ts").isNotNull())
    latest = F.max(F.struct("ts", "line_no", "phone"))
    return (reg.groupBy("child_id")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), latest.alias("_latest"),
                 F.count(F.lit(1)).alias("registrations"))
            .select("child_id", "first_ts", "last_ts", F.col("_latest.phone").alias("phone"), "registrations"))


# Drifting windows ------------------------------------------------------------

def anchored_windows(events: DataFrame, origin: dt.datetime | None = None, period_s: int = 300) -> DataFrame:
    """``(source, line_no, ts, window_id, flush_ts)``: windows closed by the first
    event more than ``period_s`` after the last flush.

    Each boundary depends on the previous one, so the boundaries are found by
    pointer doubling over the distinct event times: ``next(t)`` is the first
    time after ``t + period``, found by ranking times and thresholds together;
    jump tables ``next^(2^k)`` are built by self-joins, and the chain from the
    origin is unrolled by applying them to the (small) set found so far. The
    chain has at most one boundary per period of the covered time span, which
    bounds the boundary list that is then shared with every event.
    """
    spark = events.sparkSession
    p = period_s * 1_000_000
    origin_us = (MONITORED_DAY_EPOCH + 9 * 3600) * 1_000_000 if origin is None else int(
        origin.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    times = events.select(F.unix_micros("ts").alias("t")).distinct()
    points = sequential_index(times, [F.col("t")], "i")
    queries = times.select(F.col("t").alias("src"), (F.col("t") + p).alias("v")).unionByName(
        spark.range(1).select(F.lit(origin_us).alias("src"), F.lit(origin_us + p).alias("v")))
    queries = queries.where(F.col("v").isNotNull())
    both = (points.select(F.col("t").alias("v"), F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("src"))
            .unionByName(queries.select("v", F.lit(1).alias("kind"), "src")))
    ranked = sequential_index(both, [F.col("v"), F.col("kind"), F.col("src")], "u")
    q_ranked = sequential_index(ranked.where(F.col("kind") == 1), [F.col("v"), F.col("src")], "qi")
    nxt = (q_ranked.select("src", (F.col("u") - F.col("qi") + 1).alias("i"))
           .join(points, "i", "left").select("src", F.col("t").alias("dst")))
    jump = nxt.checkpoint()
    lo_hi = events.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    if lo_hi["hi"] is None:
        return events.select("source", "line_no", "ts", F.lit(None).cast("bigint").alias("window_id"),
                             F.lit(None).cast("timestamp").alias("flush_ts"))
    max_chain = max(1, (lo_hi["hi"] - min(origin_us, lo_hi["lo"])) // p + 2)
    chain = spark.createDataFrame([(origin_us, 0)], "node long, step long")
    k = 0
    while (1 << k) < max_chain:
        hop = jump.select(F.col("src").alias("node"), F.col("dst").alias("to"))
        reached = (chain.join(hop, "node").where(F.col("to").isNotNull())
                   .select(F.col("to").alias("node"), (F.col("step") + (1 << k)).alias("step")))
        chain = chain.unionByName(reached).checkpoint()
        k += 1
        if (1 << k) >= max_chain:
            break
        j1, j2 = jump.alias("j1"), jump.alias("j2")
        jump = (j1.join(j2, F.col("j1.dst") == F.col("j2.src"), "left")
                .select(F.col("j1.src").alias("src"), F.col("j2.dst").alias("dst")).checkpoint())
    flushes = chain.where(F.col("step") > 0).agg(
        F.sort_array(F.collect_list("node")).alias("f")).scalar()
    t = F.unix_micros("ts")
    same_ts = Window.partitionBy("ts").orderBy(F.col("is_registration").desc(), "line_no", "source")
    ev = (events.withColumn("_first_at_ts", F.row_number().over(same_ts) == 1)
          .withColumn("_flushes", flushes))
    before = F.size(F.filter("_flushes", lambda f: f < t))
    is_flush = F.exists("_flushes", lambda f: f == t)
    window_id = before + 1 + F.when(is_flush & ~F.col("_first_at_ts"), 1).otherwise(0)
    return ev.select("source", "line_no", "ts", "_flushes", window_id.cast("bigint").alias("window_id")).select(
        "source", "line_no", "ts", "window_id",
        F.timestamp_micros(F.try_element_at("_flushes", F.col("window_id").cast("int"))).alias("flush_ts"))


def peak_occupancy(events: DataFrame) -> DataFrame:
    """``(room, peak, peak_ts)``: the most children in each room at one time, and when that was first reached.

    A child is in the room of its last event, and of events at the same time
    only the last in event order counts. Both running values are prefix
    aggregates, so neither a busy child nor the entrance is one task.
    """
    last = F.max_by("room", F.struct(~F.col("is_registration"), "line_no", "source"))
    stays = (events.where(F.col("child_id").isNotNull()).groupBy("child_id", "ts").agg(last.alias("room"))
             .withColumn("here", F.struct("ts", "room")))
    moves = prefix_aggregate(stays, ["child_id"], ["ts"], "here", "before", "max")
    moves = moves.where(~F.col("room").eqNullSafe(F.col("before.room")))
    changes = (moves.select("ts", F.explode(F.array(F.struct("room", F.lit(1).alias("change")),
                                                    F.struct(F.col("before.room").alias("room"), F.lit(-1).alias("change")))).alias("c"))
               .select("ts", "c.*").where(F.col("room").isNotNull()).groupBy("room", "ts").agg(F.sum("change").alias("change")))
    inside = prefix_aggregate(changes, ["room"], ["ts"], "change", "earlier").withColumn("peak", F.col("earlier") + F.col("change"))
    return (inside.groupBy("room").agg(F.max("peak").alias("peak"), F.min_by("ts", F.struct(-F.col("peak"), "ts")).alias("peak_ts"))
            .where("peak > 0"))
