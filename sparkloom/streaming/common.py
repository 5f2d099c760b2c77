"""Shared plumbing for the streaming jobs.

Every job reads a folder (or glob) of input files as a stream with a declared
schema, keeps its state in a checkpoint folder, and either appends to a file
sink (exactly once through the sink's commit log) or publishes a table from
``foreachBatch``, writing per batch id so that a retried batch overwrites its
own output instead of duplicating it. ``available_now`` processes everything
present and stops, which is how a finite input is replayed and how a stopped
job is resumed from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..session import scratch_path
from ..sources.tables import SCHEMAS


def table_glob(data_dir: str, name: str) -> str:
    """A stream path for a table: its single Parquet file or a folder of parts."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def read_stream(spark: SparkSession, source: str, name: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, header: bool = True) -> DataFrame:
    """Stream the files of one table with its declared schema (Parquet or CSV)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.option("header", header).option("mode", "PERMISSIVE").csv(source)
    return reader.format(fmt).load(source)


def stream_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files arriving in ``source``: one ``line`` per row."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(source).withColumnRenamed("value", "line")


def start(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          state_partitions: int | None = None, conf: dict[str, str] | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; with ``available_now`` wait until all input is processed.

    ``state_partitions`` fixes the number of state store partitions of a new
    query (recorded in its checkpoint; a restarted query keeps its own), and
    ``conf`` holds further settings of this query. A query takes its own copy of
    the session's settings when it starts, so they are put back at once.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    conf = dict(conf or {}, **({"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}))
    previous = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        query = writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    if available_now:
        query.awaitTermination()
    return query


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stream: twice the cluster's cores."""
    return 2 * spark.sparkContext.defaultParallelism


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder (under the session's checkpoint folder) for one job run."""
    return scratch_path(spark, name)


def publish_versions(path: str):
    """A ``foreachBatch`` function that publishes each batch's complete table
    as a new version ``path/v=<batch id>``.

    Nothing already published is replaced; a retried batch rewrites only its
    own version, which this job created.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/v={batch_id:012d}")
    return write


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version published by ``publish_versions``."""
    versions = sorted(n for n in list_names(spark, path) if n.startswith("v="))
    if not versions:
        raise FileNotFoundError(f"no published version under {path}")
    return spark.read.parquet(f"{path}/{versions[-1]}")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (not the local disk)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder on the cluster's file system; [] if absent."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
