"""Network-log analytics: blocked-connection log, blocked sources, fan-out.

Inputs are packet-log rows ``(cid, time, word, src, sign, dst, protocol,
extra)`` with endpoints written ``address.port`` (``dst`` with a trailing
colon), and firewall verdict rows ``(cid, status)``.

Scale notes: the trace is the largest table and one scanning host sends a
large share of it. Grouped counts use partial (map-side) aggregation, so the
hot source is pre-counted in every task before the shuffle; distinct counts
are computed as a distinct on (source, destination) followed by a count, both
with partial aggregation. Verdicts are filtered to the wanted status before
the join so only matching rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import strip_port
from .sketches import distinct_sketches

# A connection-trace row is well formed when its fields match these shapes.
_IPV4_PORT = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,5})"
_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"


def blocked_log(trace: DataFrame, verdicts: DataFrame, status: str = "Blocked") -> DataFrame:
    """Trace rows joined on ``cid`` to verdict rows whose status is exactly ``status``.

    Repeated rows on either side multiply; a NULL cid matches nothing.
    Returns ``(time, cid, src, dst, status)``.
    """
    chosen = verdicts.where(F.col("status") == status).select("cid", "status")
    rows = trace.where(F.col("cid").isNotNull()).select("time", "cid", "src", "dst")
    return rows.join(chosen, "cid").select("time", "cid", "src", "dst", "status")


def blocked_counts(log: DataFrame) -> DataFrame:
    """Blocked rows per source address (port stripped), counting rows with a destination."""
    return (log.groupBy(strip_port("src").alias("source"))
            .agg(F.count("dst").alias("n")))


def distinct_destinations(trace: DataFrame, protocol: str = "tcp") -> DataFrame:
    """Distinct (source, destination) address pairs over one protocol, ports stripped."""
    return (trace.where(F.col("protocol") == protocol)
            .select(strip_port("src").alias("source"), strip_port("dst").alias("dest"))
            .where(F.col("dest").isNotNull())
            .distinct())


def fanout(trace: DataFrame, protocol: str = "tcp") -> DataFrame:
    """Number of distinct destination addresses per source address."""
    return (distinct_destinations(trace, protocol)
            .groupBy("source").agg(F.count(F.lit(1)).alias("dest_count")))


def top_fanout(trace: DataFrame, k: int = 10, protocol: str = "tcp") -> DataFrame:
    """The ``k`` sources with the most distinct destinations, ties by smaller source."""
    return (fanout(trace, protocol)
            .orderBy(F.col("dest_count").desc(), F.col("source").asc_nulls_last())
            .limit(k))


def fanout_sketches(trace: DataFrame, protocol: str = "tcp") -> DataFrame:
    """``(hour, source, sketch)``: a mergeable sketch of the distinct destinations of each non-null source in each hour.

    Rows are pre-aggregated into sketches in every task, so the scanning host
    costs no more than its sketch.
    """
    endpoints = trace.where(F.col("protocol") == protocol).select(
        F.substring("time", 1, 2).alias("hour"), strip_port("src").alias("source"), strip_port("dst").alias("dest"))
    return distinct_sketches(endpoints.where(F.col("source").isNotNull()), ["hour", "source"], "dest")


def _endpoint(col: str, suffix: str):
    pattern = _IPV4_PORT + suffix + r"\z"
    parts = [F.regexp_extract(F.col(col), pattern, i) for i in range(1, 6)]
    octets_ok = F.lit(True)
    for p in parts[:4]:
        octets_ok = octets_ok & (p.try_cast("int") <= 255)
    ok = F.col(col).rlike(pattern) & octets_ok & (parts[4].try_cast("int") <= 65535)
    addr = F.concat_ws(".", *parts[:4])
    return ok, addr, parts[4].try_cast("int")


def classify_trace_rows(trace: DataFrame) -> DataFrame:
    """Parse every trace row, adding ``reason`` (NULL when the row is well formed).

    Well formed: a cid, word ``IP``, sign ``>``, time ``HH:mm:ss`` with an
    optional 1-6 digit fraction, src an IPv4 address and port, dst the same
    followed by a colon. Adds ``src_addr, src_port, dst_addr, dst_port``.
    """
    src_ok, src_addr, src_port = _endpoint("src", "")
    dst_ok, dst_addr, dst_port = _endpoint("dst", ":")
    reason = (F.when(F.col("cid").isNull(), "missing cid")
              .when(F.col("word").isNull() | (F.col("word") != "IP"), "not an IPv4 packet")
              .when(F.col("sign").isNull() | (F.col("sign") != ">"), "bad direction sign")
              .when(F.col("time").isNull() | ~F.col("time").rlike(_TIME), "bad time")
              .when(F.col("src").isNull() | ~src_ok, "bad source endpoint")
              .when(F.col("dst").isNull() | ~dst_ok, "bad destination endpoint"))
    return trace.select("*", reason.alias("reason"), src_addr.alias("src_addr"), src_port.alias("src_port"),
                        dst_addr.alias("dst_addr"), dst_port.alias("dst_port"))


def valid_trace(classified: DataFrame) -> DataFrame:
    """Well-formed rows as the typed trace table."""
    return (classified.where(F.col("reason").isNull())
            .select("cid", "time", "src_addr", "src_port", "dst_addr", "dst_port", "protocol"))


def quarantined_trace(classified: DataFrame) -> DataFrame:
    """Malformed rows, as read, with the reason they were set aside."""
    return classified.where(F.col("reason").isNotNull()).select(
        "cid", "time", "word", "src", "sign", "dst", "protocol", "extra", "reason")


def blocked_share(trace: DataFrame, verdicts: DataFrame, status: str = "Blocked") -> DataFrame:
    """``(port, protocol, connections, blocked, blocked_share)`` per destination port and protocol.

    A connection is a distinct ``cid``; it is blocked when any of its verdicts
    is exactly ``status``. Destinations without a port from 0 to 65535 are left out.
    """
    port = F.regexp_extract("dst", r"\.([0-9]{1,5}):?\z", 1).try_cast("int")
    seen = (trace.where(F.col("cid").isNotNull()).select("cid", port.alias("port"), "protocol")
            .where(F.col("port").between(0, 65535)).distinct())
    stopped = verdicts.where(F.col("status") == status).select("cid", F.lit(1).alias("stopped")).distinct()
    return (seen.join(stopped, "cid", "left").groupBy("port", "protocol")
            .agg(F.count(F.lit(1)).alias("connections"), F.count("stopped").alias("blocked"))
            .withColumn("blocked_share", F.col("blocked") / F.col("connections")))


def sessions(trace: DataFrame, gap_s: int = 300) -> DataFrame:
    """``(source, start_us, duration_s, destinations)``: each source's rows, parted where more than ``gap_s`` pass.

    Rows in one time slot of ``gap_s`` always share a session. So the rows are
    first reduced to slots, and only slots are put in order, of which a source
    has few however many rows it sends.
    """
    part = lambda start, length: F.substring("time", start, length).try_cast("bigint")
    fraction = F.rpad(F.substring("time", 10, 6), 6, "0").try_cast("bigint")
    rows = (trace.where(F.col("time").rlike(_TIME))
            .select(strip_port("src").alias("source"), strip_port("dst").alias("dest"),
                    (((part(1, 2) * 60 + part(4, 2)) * 60 + part(7, 2)) * 1_000_000 + fraction).alias("t"))
            .where(F.col("source").isNotNull()))
    gap = gap_s * 1_000_000
    seen = (rows.groupBy("source", F.floor(F.col("t") / gap).alias("slot"), "dest")
            .agg(F.min("t").alias("first"), F.max("t").alias("last")))
    in_order = Window.partitionBy("source").orderBy("slot")
    slots = seen.groupBy("source", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    quiet = F.col("first") - F.lag("last").over(in_order)
    starts = (slots.withColumn("opens", F.when(F.coalesce(quiet > gap, F.lit(True)), F.col("first")))
              .select("source", "slot", F.max("opens").over(in_order).alias("start_us")))
    return (seen.join(starts, ["source", "slot"]).groupBy("source", "start_us")
            .agg(((F.max("last") - F.col("start_us")) / 1_000_000).alias("duration_s"),
                 F.count_distinct("dest").alias("destinations")))
