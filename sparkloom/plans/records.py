"""Record-level jobs: the global prefix sort of ``sort_records`` and the byte
checksums of the ``corpus_lines`` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import binary
from ..operators.ordering import sequential_index
from ..sources.binary import lines_as_chunks
from ..sources.tables import read_table

# Defaults of the checksum: sampled positions start + stride * i, i < count.
CHECKSUM_START, CHECKSUM_STRIDE, CHECKSUM_COUNT = 16, 8, 125
SORT_KEY_WIDTH = 10


def sort_key(line: str = "line", width: int = SORT_KEY_WIDTH):
    """The first ``width`` characters; a shorter line is its own key."""
    return F.substring(F.col(line), 1, width)


def prefix_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, key, line)``: every record in (key, line) byte order.

    Strings compare as unsigned UTF-8 bytes in Spark, which is the required
    order; the range partitioner samples keys, so a hot key spreads over
    partitions through the ``line`` tie-breaker.
    """
    records = read_table(spark, data_dir, "sort_records").select(sort_key().alias("key"), "line")
    return sequential_index(records, [F.col("key"), F.col("line")], "position").select("position", "key", "line")


def run_prefix_sort(spark: SparkSession, data_dir: str, out_dir: str, files: int = 4) -> None:
    """Write ``key<TAB>line`` into exactly ``files`` files, each sorted, file
    i's keys at or before file i+1's.

    Files hold equal numbers of lines, however often one line repeats. Fewer
    lines than ``files`` are padded with empty files.
    """
    records = read_table(spark, data_dir, "sort_records").select(sort_key().alias("key"), "line", "rec_id")
    placed = sequential_index(records, [F.col("key"), F.col("line"), F.col("rec_id")], "position")
    total = placed.count()
    part = F.expr(f"cast((position - 1) * {files} div {max(total, 1)} as int)")
    (placed.withColumn("part", part).repartitionById(files, "part").sortWithinPartitions("position")
     .select(F.concat_ws("\t", "key", "line").alias("value"))
     .write.mode("errorifexists").text(out_dir))


_SAMPLED_BYTES = (CHECKSUM_START, CHECKSUM_START + CHECKSUM_STRIDE * (CHECKSUM_COUNT - 1))


def _corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines").select("file_name", "line_no", "line")


def _corpus_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of the lines that hold sampled bytes (offsets use every line)."""
    return lines_as_chunks(_corpus_lines(spark, data_dir), byte_range=_SAMPLED_BYTES)


def xor_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_name, n_bytes, checksum)`` of every corpus file's bytes; a file
    too short to reach a sampled position reads 0 bytes and checksum 0."""
    sums = binary.xor_checksum(_corpus_chunks(spark, data_dir), CHECKSUM_START, CHECKSUM_STRIDE, CHECKSUM_COUNT)
    return sums.select(F.col("file_id").alias("file_name"), "n_bytes", "checksum")


def running_xor(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_name, step, byte_offset, value, running)``: each sampled byte and the XOR so far."""
    trace = binary.running_xor(_corpus_chunks(spark, data_dir), CHECKSUM_START, CHECKSUM_STRIDE, CHECKSUM_COUNT)
    return trace.select(F.col("file_id").alias("file_name"), "step", "byte_offset", "value", "running")


# Plain-SQL statements of the results --------------------------------------

PREFIX_SORT_SQL = """
SELECT row_number() OVER (ORDER BY substring(line, 1, 10), line) AS position,
       substring(line, 1, 10) AS key, line
FROM sort_records
"""

_SAMPLED_SQL = """
WITH l AS (
  SELECT file_name, line_no, encode(line || chr(10)) AS b,
         coalesce(sum(octet_length(encode(line || chr(10)))) OVER (
           PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM corpus_lines),
pos AS (SELECT file_name, i + 1 AS step, 16 + 8 * i AS p
        FROM (SELECT DISTINCT file_name FROM corpus_lines), range(125) t(i)),
v AS (
  SELECT pos.file_name, step, p,
         TRY_CAST('0x' || substring(hex(b), CAST(2 * (p - off) + 1 AS INTEGER), 2) AS INTEGER) AS u
  FROM pos JOIN l ON pos.file_name = l.file_name AND p >= off AND p < off + octet_length(b)),
s AS (SELECT file_name, step, p, CASE WHEN u > 127 THEN u - 256 ELSE u END AS value FROM v)
"""

XOR_CHECKSUM_SQL = _SAMPLED_SQL + """
SELECT f.file_name, CAST(count(s.value) AS INTEGER) AS n_bytes,
       CAST(coalesce(bit_xor(s.value), 0) AS INTEGER) AS checksum
FROM (SELECT DISTINCT file_name FROM corpus_lines) f LEFT JOIN s ON f.file_name = s.file_name
GROUP BY f.file_name
"""

RUNNING_XOR_SQL = _SAMPLED_SQL + """
SELECT file_name, CAST(step AS INTEGER) AS step, CAST(p AS BIGINT) AS byte_offset, CAST(value AS INTEGER) AS value,
       CAST(bit_xor(value) OVER (PARTITION BY file_name ORDER BY step
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS running
FROM s
"""
