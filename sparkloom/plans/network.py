"""Firewall and packet-log jobs over the ``net_trace`` and ``fw_verdicts`` tables.

Each query function takes ``(spark, data_dir)`` and returns a DataFrame; the
``run_*`` functions are the complete jobs that also write their outputs.
The ``*_SQL`` constants state the same results in plain SQL over tables named
like the inputs, and are used as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import classify, network
from ..operators.sketches import merged_estimates
from ..session import scratch_path
from ..sources.sinks import joined_line, write_delimited, write_lines
from ..sources.tables import read_table


def firewall_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged connections joined to their exactly-``Blocked`` verdicts."""
    return network.blocked_log(read_table(spark, data_dir, "net_trace"),
                               read_table(spark, data_dir, "fw_verdicts"))


def blocked_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked rows per source address, most blocked first, ties by source."""
    counts = network.blocked_counts(firewall_log(spark, data_dir))
    return counts.orderBy(F.col("n").desc(), F.col("source").asc_nulls_last())


def top_fanout_sources(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten TCP sources contacting the most distinct destination addresses."""
    return network.top_fanout(read_table(spark, data_dir, "net_trace"), k=k)


def approx_fanout_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct destinations of every TCP source, merged from the sketches of all hours."""
    folder = scratch_path(spark, "fanout-sketches")
    run_fanout_sketches(spark, data_dir, folder)
    return estimated_fanout(spark, folder)


def blocked_share_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of connections blocked per destination port and protocol: which services the firewall targets."""
    return network.blocked_share(read_table(spark, data_dir, "net_trace"), read_table(spark, data_dir, "fw_verdicts"))


def sessionized_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's connections in sessions parted by more than five quiet minutes."""
    return network.sessions(read_table(spark, data_dir, "net_trace"))


def trace_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated, typed trace table (malformed rows left out)."""
    classified = network.classify_trace_rows(read_table(spark, data_dir, "net_trace"))
    return network.valid_trace(classified)


def verdict_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that the firewall blocks each logged connection."""
    scores, _ = classify.fit_and_score(read_table(spark, data_dir, "net_trace"),
                                       read_table(spark, data_dir, "fw_verdicts"))
    return scores


# Complete jobs -------------------------------------------------------------

def run_firewall_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the blocked-connection log and the per-source ranking as tab-separated text."""
    log = firewall_log(spark, data_dir).persist()
    write_delimited(log, f"{out_dir}/blocked_log")
    ranking = network.blocked_counts(log)
    write_lines(ranking, f"{out_dir}/blocked_sources", joined_line("\t", "source", "n"),
                sort_by=[F.col("n").desc(), F.col("source").asc_nulls_last()])
    log.unpersist()


def run_fanout_job(spark: SparkSession, data_dir: str, out_dir: str, k: int = 10) -> None:
    """Write the top fan-out ranking as tab-separated text (one small file)."""
    ranking = top_fanout_sources(spark, data_dir, k)
    write_lines(ranking, out_dir, joined_line("\t", "source", "dest_count"),
                sort_by=[F.col("dest_count").desc(), F.col("source").asc_nulls_last()], single_file=True)


def run_fanout_sketches(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write one sketch of distinct destinations for each hour and TCP source."""
    network.fanout_sketches(read_table(spark, data_dir, "net_trace")).write.mode("errorifexists").partitionBy("hour").parquet(out_dir)


def estimated_fanout(spark: SparkSession, sketches_dir: str, hours: list[str] | None = None) -> DataFrame:
    """``(source, dest_est)`` over all stored hours or some of them; the trace isn't read again."""
    sketches = spark.read.schema("source string, sketch binary, hour string").parquet(sketches_dir)
    return merged_estimates(sketches if hours is None else sketches.where(F.col("hour").isin(hours)), ["source"], "dest_est")


def run_trace_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the validated trace table and the quarantined rows with reasons."""
    classified = network.classify_trace_rows(read_table(spark, data_dir, "net_trace")).persist()
    network.valid_trace(classified).write.mode("errorifexists").parquet(f"{out_dir}/trace")
    network.quarantined_trace(classified).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    classified.unpersist()


def run_verdict_classifier(spark: SparkSession, data_dir: str, out_dir: str) -> float:
    """Write connection scores and return the held-out area under the ROC curve."""
    scores, auc = classify.fit_and_score(read_table(spark, data_dir, "net_trace"),
                                         read_table(spark, data_dir, "fw_verdicts"))
    scores.write.mode("errorifexists").parquet(f"{out_dir}/scores")
    spark.createDataFrame([(float(auc),)], "held_out_auc double").write.mode("errorifexists").json(f"{out_dir}/metrics")
    return auc


# Plain-SQL statements of the results --------------------------------------

_STRIP = "CASE WHEN contains({c}, '.') THEN regexp_extract({c}, '^(.*)\\.', 1) END"

FIREWALL_LOG_SQL = """
SELECT t.time, t.cid, t.src, t.dst, v.status
FROM net_trace t JOIN fw_verdicts v ON t.cid = v.cid
WHERE v.status = 'Blocked'
"""

BLOCKED_SOURCES_SQL = f"""
SELECT {_STRIP.format(c='src')} AS source, count(dst) AS n
FROM ({FIREWALL_LOG_SQL}) log
GROUP BY 1
"""

TOP_FANOUT_SOURCES_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT {_STRIP.format(c='src')} AS source, {_STRIP.format(c='dst')} AS dest
  FROM net_trace WHERE protocol = 'tcp')
SELECT source, count(*) AS dest_count
FROM pairs WHERE dest IS NOT NULL
GROUP BY source
ORDER BY dest_count DESC, source ASC NULLS LAST
LIMIT 10
"""

_OCTET = "TRY_CAST(regexp_extract({c}, '{p}', {i}) AS INTEGER) <= 255"
_SRC_RE = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,5})$"
_DST_RE = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,5}):$"


def _endpoint_sql(c: str, p: str) -> str:
    checks = [f"regexp_matches({c}, '{p}')"]
    checks += [_OCTET.format(c=c, p=p, i=i) for i in range(1, 5)]
    checks.append(f"TRY_CAST(regexp_extract({c}, '{p}', 5) AS INTEGER) <= 65535")
    return " AND ".join(checks)


TRACE_INGEST_SQL = f"""
SELECT cid, time,
       regexp_extract(src, '{_SRC_RE}', 1) || '.' || regexp_extract(src, '{_SRC_RE}', 2) || '.' ||
       regexp_extract(src, '{_SRC_RE}', 3) || '.' || regexp_extract(src, '{_SRC_RE}', 4) AS src_addr,
       TRY_CAST(regexp_extract(src, '{_SRC_RE}', 5) AS INTEGER) AS src_port,
       regexp_extract(dst, '{_DST_RE}', 1) || '.' || regexp_extract(dst, '{_DST_RE}', 2) || '.' ||
       regexp_extract(dst, '{_DST_RE}', 3) || '.' || regexp_extract(dst, '{_DST_RE}', 4) AS dst_addr,
       TRY_CAST(regexp_extract(dst, '{_DST_RE}', 5) AS INTEGER) AS dst_port,
       protocol
FROM net_trace
WHERE cid IS NOT NULL AND word = 'IP' AND sign = '>'
  AND regexp_matches(time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{{1,6}})?$')
  AND coalesce({_endpoint_sql('src', _SRC_RE)}, false)
  AND coalesce({_endpoint_sql('dst', _DST_RE)}, false)
"""

BLOCKED_SHARE_BY_PORT_SQL = r"""
WITH seen AS (
    SELECT DISTINCT cid, CAST(regexp_extract(dst, '\.([0-9]{1,5}):?$', 1) AS INT) AS port, protocol
    FROM net_trace WHERE cid IS NOT NULL AND regexp_matches(dst, '\.[0-9]{1,5}:?$')
)
SELECT port, protocol, count(*) AS connections,
       count(*) FILTER (cid IN (SELECT cid FROM fw_verdicts WHERE status = 'Blocked')) AS blocked,
       count(*) FILTER (cid IN (SELECT cid FROM fw_verdicts WHERE status = 'Blocked')) / count(*) AS blocked_share
FROM seen WHERE port <= 65535 GROUP BY port, protocol
"""

SESSIONIZED_TRACE_SQL = r"""
WITH timed AS (
    SELECT regexp_replace(src, '\.[^.]*$', '') AS source,
           CASE WHEN contains(dst, '.') THEN regexp_replace(dst, '\.[^.]*$', '') END AS dest,
           CAST(substr(time, 1, 2) AS BIGINT) * 3600000000 + CAST(substr(time, 4, 2) AS BIGINT) * 60000000
           + CAST(substr(time, 7, 2) AS BIGINT) * 1000000 + CAST(rpad(substr(time, 10, 6), 6, '0') AS BIGINT) AS t
    FROM net_trace
    WHERE contains(src, '.') AND regexp_matches(time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?$')
), marked AS (
    SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY source ORDER BY t) <= 300000000 THEN 0 ELSE 1 END AS opens FROM timed
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY source ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT source, min(t) AS start_us, (max(t) - min(t)) / 1000000 AS duration_s, count(DISTINCT dest) AS destinations
FROM numbered GROUP BY source, session
"""
