"""Streaming forms of the counting, pricing, firewall and numbering jobs.

Each ``run_*`` function takes a source path (a folder files arrive in, or a
glob), an output path and a checkpoint path; calling it again with the same
checkpoint resumes where the previous run stopped. The ``*_stream`` query
functions take ``(spark, data_dir)``, replay a whole input table through the
stream in a fresh folder and return the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import time_of_day_ts
from ..functions.text import word_tokens
from ..operators import monitoring as mon
from ..operators import network, social, text
from ..operators.ordering import index_from_ranged, ranged_rows
from ..sources.tables import read_table
from .common import (default_state_partitions, list_names, path_exists, publish_versions, read_latest,
                     read_stream, run_folder, start, stream_lines, table_glob)


# Word counts -----------------------------------------------------------------

def run_word_count_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          fmt: str = "parquet", state_partitions: int | None = None):
    """Keep per-word counts in the checkpointed state; publish the complete
    table as a new version after each batch. ``fmt="text"`` streams plain
    text files instead of line tables."""
    if fmt == "text":
        lines = stream_lines(spark, source, max_files_per_trigger)
    else:
        lines = read_stream(spark, source, "corpus_lines", max_files_per_trigger=max_files_per_trigger)
    counts = (lines.select(F.explode(word_tokens("line")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish_versions(out))
    return start(spark, writer, checkpoint, available_now, state_partitions)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts computed by the stream over the whole corpus table."""
    folder = run_folder(spark, "word_count_stream")
    run_word_count_stream(spark, table_glob(data_dir, "corpus_lines"), f"{folder}/counts", f"{folder}/checkpoint",
                          state_partitions=default_state_partitions(spark))
    return read_latest(spark, f"{folder}/counts")


# Keyword counts ----------------------------------------------------------------

def run_keyword_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                              keywords: list[str], max_files_per_trigger: int | None = None,
                              state_partitions: int | None = None, ended: bool = True) -> None:
    """Running keyword totals in state; with ``ended`` the totals (zero counts
    included) are written as CSV to ``out/totals``, a folder this job makes.

    Pass ``ended=False`` while more input is to come. A later or repeated run
    on the same checkpoint replaces the totals instead of adding to them.
    """
    lines = read_stream(spark, source, "corpus_lines", max_files_per_trigger=max_files_per_trigger)
    totals = text.keyword_counts(lines.select("line"), keywords)
    state = f"{checkpoint}_totals"
    start(spark, totals.writeStream.outputMode("complete").foreachBatch(publish_versions(state)), checkpoint, True,
          state_partitions)
    if ended:
        read_latest(spark, state).coalesce(1).write.mode("overwrite").option("header", False).csv(f"{out}/totals")


def keyword_counts_stream(spark: SparkSession, data_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """Keyword totals emitted once at the end of the streamed corpus."""
    folder = run_folder(spark, "keyword_counts")
    words = keywords or ["history", "adventure"]
    run_keyword_counts_stream(spark, table_glob(data_dir, "corpus_lines"), f"{folder}/out",
                              f"{folder}/checkpoint", words, state_partitions=default_state_partitions(spark))
    return spark.read.schema("word string, n bigint").csv(f"{folder}/out/totals")


# Line numbering ----------------------------------------------------------------

def run_numbered_lines_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    """Number lines continuously in ``line_id`` order across batches.

    Each batch writes its rows to ``out/batch=<id>`` and its row count to a
    small ledger; the first number of a batch is 1 plus the ledger's counts of
    earlier batches. Writes are keyed by batch id, so a retried batch rewrites
    the same numbers and a restart continues without gaps or repeats.
    """
    ledger = f"{checkpoint}_ledger"

    def number(batch: DataFrame, batch_id: int) -> None:
        prior = 0
        if path_exists(spark, ledger):
            prior = spark.read.parquet(ledger).where(F.col("batch") < batch_id).agg(F.sum("rows")).first()[0] or 0
        ranged = ranged_rows(batch.select("line_id", "line"), [F.col("line_id")])
        numbered = index_from_ranged(ranged, "_k")
        rows = numbered.select((F.col("_k") + F.lit(prior)).alias("line_number"), "line")
        rows = rows.select("line_number", F.concat(F.col("line_number").cast("string"), F.lit(" "), "line")
                           .alias("contents")).persist()
        rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        count = rows.count()
        rows.unpersist()
        spark.createDataFrame([(batch_id, count)], "batch long, rows long").write.mode("overwrite").parquet(
            f"{ledger}/b={batch_id}")

    lines = read_stream(spark, source, "corpus_lines", max_files_per_trigger=max_files_per_trigger)
    return start(spark, lines.writeStream.foreachBatch(number), checkpoint, available_now)


def numbered_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered lines produced by the restartable stream over the corpus table."""
    folder = run_folder(spark, "numbered_lines")
    run_numbered_lines_stream(spark, table_glob(data_dir, "corpus_lines"), f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out").select("line_number", "contents")


# Hashtags ----------------------------------------------------------------------

def run_hashtag_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              state_partitions: int | None = None):
    """Per-tag distinct tweet counts. A repeated record counts once however late
    it arrives: the state keeps every ``tweet_id`` seen, so use the RocksDB
    state store for long streams."""
    tweets = read_stream(spark, source, "tweets", max_files_per_trigger=max_files_per_trigger)
    once = tweets.dropDuplicates(["tweet_id"])
    counts = (once.select(F.explode(F.array_distinct(social.usable_tags())).alias("tag"))
              .groupBy("tag").agg(F.count(F.lit(1)).alias("n")))
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish_versions(out))
    return start(spark, writer, checkpoint, available_now, state_partitions)


def hashtag_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag counts maintained by the stream over the whole tweet table."""
    folder = run_folder(spark, "hashtag_counts_stream")
    run_hashtag_counts_stream(spark, table_glob(data_dir, "tweets"), f"{folder}/counts", f"{folder}/checkpoint",
                              state_partitions=default_state_partitions(spark))
    return read_latest(spark, f"{folder}/counts")


# Firewall ------------------------------------------------------------------------

def run_blocked_sources_stream(spark: SparkSession, source: str, verdicts: DataFrame, out: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True,
                               state_partitions: int | None = None):
    """Stream trace rows against the (static) verdict table and keep blocked
    counts per source; the complete counts are published after each batch."""
    trace = read_stream(spark, source, "net_trace", max_files_per_trigger=max_files_per_trigger)
    counts = network.blocked_counts(network.blocked_log(trace, verdicts))
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish_versions(out))
    return start(spark, writer, checkpoint, available_now, state_partitions)


def blocked_sources_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked counts per source maintained by the stream over the whole trace."""
    folder = run_folder(spark, "blocked_sources_stream")
    run_blocked_sources_stream(spark, table_glob(data_dir, "net_trace"), read_table(spark, data_dir, "fw_verdicts"),
                               f"{folder}/counts", f"{folder}/checkpoint",
                               state_partitions=default_state_partitions(spark))
    return read_latest(spark, f"{folder}/counts")


# Purchases -----------------------------------------------------------------------

def run_tiered_discounts_stream(spark: SparkSession, source: str, out: str, checkpoint: str, fmt: str = "csv",
                                max_files_per_trigger: int | None = None, available_now: bool = True):
    """Price purchases as they arrive and append them to CSV files (exactly once)."""
    purchases = read_stream(spark, source, "purchases", fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    priced = mon.tiered_discounts(purchases)
    writer = (priced.writeStream.format("csv").option("header", True).option("path", out)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .outputMode("append"))
    return start(spark, writer, checkpoint, available_now)


def tiered_discounts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted purchases appended by the stream over the whole purchase table."""
    folder = run_folder(spark, "tiered_discounts_stream")
    run_tiered_discounts_stream(spark, table_glob(data_dir, "purchases"), f"{folder}/out", f"{folder}/checkpoint",
                                fmt="parquet")
    return read_discounts(spark, f"{folder}/out")


def read_discounts(spark: SparkSession, path: str) -> DataFrame:
    """The CSV files written by the discount stream, names kept exactly (spaces included)."""
    return (spark.read.schema("id string, customer_name string, amount double, discount double")
            .option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


# Child directory -------------------------------------------------------------------

def run_child_directory_stream(spark: SparkSession, source: str, out: str, checkpoint: str, fmt: str = "parquet",
                               max_files_per_trigger: int | None = None, available_now: bool = True):
    """Upsert each batch of registrations into the directory keyed by child.

    A batch is folded into the previous directory version with the same
    mergeable aggregate that defines the directory (min first time, max last
    time, latest (ts, line_no) phone, summed count); versions are written per
    batch id, so a retried batch recomputes the same version.
    """
    versions = f"{out}/versions"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        reg = batch.select("child_id", "line_no", "phone", time_of_day_ts("time").alias("ts")).where(
            F.col("ts").isNotNull())
        part = reg.groupBy("child_id").agg(
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
            F.max(F.struct("ts", "line_no", "phone")).alias("latest"), F.count(F.lit(1)).alias("registrations"))
        previous = _latest_version(spark, versions, batch_id)
        merged = part if previous is None else part.unionByName(previous)
        folded = merged.groupBy("child_id").agg(
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
            F.max("latest").alias("latest"), F.sum("registrations").alias("registrations"))
        folded.write.mode("overwrite").parquet(f"{versions}/v={batch_id:012d}")

    registrations = read_stream(spark, source, "child_registrations", fmt=fmt,
                                max_files_per_trigger=max_files_per_trigger)
    return start(spark, registrations.writeStream.foreachBatch(upsert), checkpoint, available_now)


def _latest_version(spark: SparkSession, versions: str, before: int):
    names = list_names(spark, versions)
    ids = sorted(int(n[2:]) for n in names if n.startswith("v=") and int(n[2:]) < before)
    if not ids:
        return None
    return spark.read.parquet(f"{versions}/v={ids[-1]:012d}")


def read_child_directory(spark: SparkSession, out: str) -> DataFrame:
    """The newest published directory version."""
    latest = _latest_version(spark, f"{out}/versions", 1 << 62)
    return latest.select("child_id", "first_ts", "last_ts", F.col("latest.phone").alias("phone"),
                         F.col("registrations").cast("bigint").alias("registrations"))


def child_directory_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory upserted by the stream over the whole registration table."""
    folder = run_folder(spark, "child_directory")
    run_child_directory_stream(spark, table_glob(data_dir, "child_registrations"), f"{folder}/out",
                               f"{folder}/checkpoint")
    return read_child_directory(spark, f"{folder}/out")
