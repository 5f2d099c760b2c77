from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from sparkloom.operators import network
from sparkloom.plans import network as jobs


def test_blocked_sources_matches_sql(spark, mid_dir):
    assert_same_rows(jobs.blocked_sources(spark, mid_dir), duck(jobs.BLOCKED_SOURCES_SQL, mid_dir))


def test_firewall_log_matches_sql(spark, odd_dir):
    assert_same_rows(jobs.firewall_log(spark, odd_dir), duck(jobs.FIREWALL_LOG_SQL, odd_dir))


def test_top_fanout_matches_sql(spark, mid_dir):
    assert_same_rows(jobs.top_fanout_sources(spark, mid_dir), duck(jobs.TOP_FANOUT_SOURCES_SQL, mid_dir))


def test_trace_ingest_matches_sql(spark, odd_dir):
    assert_same_rows(jobs.trace_ingest(spark, odd_dir), duck(jobs.TRACE_INGEST_SQL, odd_dir))


def test_blocked_rows_multiply_and_case_matters(spark):
    # Made-up connections and verdicts for the test.
    trace = spark.createDataFrame(
        [(1, "09:00:00", "1.1.1.1.5", "2.2.2.2.80:"), (2, "09:00:01", "1.1.1.1.6", "2.2.2.2.80:"),
         (3, "09:00:02", "1.1.1.1.7", None), (None, "09:00:03", "1.1.1.1.8", "2.2.2.2.80:")],
        "cid long, time string, src string, dst string")
    verdicts = spark.createDataFrame([(1, "Blocked"), (1, "Blocked"), (2, "blocked"), (3, "Blocked"),
                                      (None, "Blocked")], "cid long, status string")
    log = network.blocked_log(trace, verdicts)
    assert log.count() == 3
    counts = {r.source: r.n for r in network.blocked_counts(log).collect()}
    assert counts == {"1.1.1.1": 2}


def test_fanout_strips_ports_and_filters_protocol(spark):
    # Made-up packet rows for the test.
    trace = spark.createDataFrame(
        [("1.1.1.1.5", "2.2.2.2.80:", "tcp"), ("1.1.1.1.5", "2.2.2.2.443:", "tcp"),
         ("1.1.1.1.5", "3.3.3.3.53:", "udp"), ("1.1.1.1.9", "4.4.4.4.1:", "TCP")],
        "src string, dst string, protocol string")
    assert [tuple(r) for r in network.top_fanout(trace).collect()] == [("1.1.1.1", 1)]


def test_trace_quarantine_reasons(spark):
    # Made-up packet rows for the test, some deliberately malformed.
    trace = spark.createDataFrame(
        [(1, "09:00:01.5", "IP", "10.0.0.1.4431", ">", "10.0.0.9.80:", "tcp", "0"),
         (2, "09:00:01", "IP", "10.0.0.1", ">", "10.0.0.9.80:", "tcp", "0"),
         (3, "25:00:01", "IP", "10.0.0.1.1", ">", "10.0.0.9.80:", "tcp", "0"),
         (4, "09:00:01", "IP6", "fe80::1.1", ">", "fe80::2.80:", "tcp", "0"),
         (5, "09:00:01", "IP", "10.0.0.1.1", ">", "10.0.0.300.80:", None, "0"),
         (None, "09:00:01", "ARP,", "10.0.0.1.1", ">", "10.0.0.9.80:", None, "0")],
        "cid long, time string, word string, src string, sign string, dst string, protocol string, extra string")
    classified = network.classify_trace_rows(trace)
    good = network.valid_trace(classified).collect()
    assert [(r.cid, r.src_addr, r.src_port, r.dst_addr, r.dst_port) for r in good] == [
        (1, "10.0.0.1", 4431, "10.0.0.9", 80)]
    reasons = {r.cid: r.reason for r in network.quarantined_trace(classified).collect()}
    assert reasons == {2: "bad source endpoint", 3: "bad time", 4: "not an IPv4 packet",
                       5: "bad destination endpoint", None: "missing cid"}


def test_firewall_job_writes_outputs(spark, small_dir, scratch):
    out = os.path.join(scratch, "firewall")
    jobs.run_firewall_job(spark, small_dir, out)
    lines = spark.read.text(f"{out}/blocked_sources").collect()
    assert len(lines) == jobs.blocked_sources(spark, small_dir).count()
    assert all("\t" in r.value for r in lines)
    assert spark.read.text(f"{out}/blocked_log").count() == jobs.firewall_log(spark, small_dir).count()


def test_verdict_classifier_auc(spark, mid_dir):
    from sparkloom.operators.classify import fit_and_score
    from sparkloom.sources.tables import read_table
    scores, auc = fit_and_score(read_table(spark, mid_dir, "net_trace"), read_table(spark, mid_dir, "fw_verdicts"))
    assert auc >= 0.75
    n_cids = read_table(spark, mid_dir, "net_trace").where(F.col("cid").isNotNull()).select("cid").distinct().count()
    assert scores.count() == n_cids
    assert scores.where((F.col("p_blocked") < 0) | (F.col("p_blocked") > 1)).count() == 0


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_port_shares_and_sessions_match_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same_rows(jobs.blocked_share_by_port(spark, data), duck(jobs.BLOCKED_SHARE_BY_PORT_SQL, data))
    assert_same_rows(jobs.sessionized_trace(spark, data), duck(jobs.SESSIONIZED_TRACE_SQL, data))


def test_a_session_ends_after_more_than_the_gap(spark):
    # Made-up connections for the test: exactly five minutes apart, then a microsecond more.
    trace = spark.createDataFrame([("09:00:00", "1.1.1.1.5", "2.2.2.2.80:"), ("09:05:00", "1.1.1.1.5", None),
                                   ("09:10:00.000001", "1.1.1.1.5", "3.3.3.3.80:"), ("noon", "1.1.1.1.5", "4.4.4.4.80:")],
                                  "time string, src string, dst string")
    start = 9 * 3600 * 1_000_000
    assert sorted(map(tuple, network.sessions(trace).collect())) == [
        ("1.1.1.1", start, 300.0, 1), ("1.1.1.1", start + 600_000_001, 0.0, 1)]
