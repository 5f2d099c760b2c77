"""Byte sampling and signed XOR checksums over many files.

Input is ``(file_id, byte_offset, chunk)``: pieces of files with the offset
where each piece starts. Each piece emits only the sampled positions that
fall inside it (``start + stride * i`` for ``i < count``), so the work is
proportional to the data and a large file is handled by many tasks; the
per-file XOR is a mergeable aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import signed_byte
from ..sources.binary import file_ranges, read_range


def sampled_bytes(chunks: DataFrame, start: int = 16, stride: int = 8, count: int = 125,
                  keep_empty: bool = False) -> DataFrame:
    """``(file_id, step, byte_offset, value)`` for each sampled position present.

    ``value`` is the byte as a signed 8-bit integer; ``step`` is 1-based.
    With ``keep_empty`` every chunk without a sampled byte still yields one
    row with NULLs, so files with no sampled byte keep a row.
    """
    off = F.col("byte_offset")
    length = F.octet_length("chunk").cast("bigint")
    first_i = F.greatest(F.lit(0), F.ceil((off - start) / F.lit(stride)).cast("bigint"))
    last_i = F.least(F.lit(count - 1), F.floor((off + length - 1 - start) / F.lit(stride)).cast("bigint"))
    steps = F.when(first_i <= last_i, F.sequence(first_i, last_i)).otherwise(F.array().cast("array<bigint>"))
    explode = F.explode_outer if keep_empty else F.explode
    picked = chunks.select("file_id", "byte_offset", "chunk", explode(steps).alias("i"))
    pos = F.lit(start) + F.lit(stride) * F.col("i")
    one = F.substr(F.col("chunk"), (pos - F.col("byte_offset") + 1).cast("int"), F.lit(1))
    return picked.select(
        "file_id",
        (F.col("i") + 1).cast("int").alias("step"),
        F.when(F.col("i").isNotNull(), pos).cast("bigint").alias("byte_offset"),
        F.when(F.col("i").isNotNull(), signed_byte(one)).alias("value"))


def xor_checksum(chunks: DataFrame, start: int = 16, stride: int = 8, count: int = 125) -> DataFrame:
    """``(file_id, n_bytes, checksum)``: signed XOR of the sampled bytes; 0 when none."""
    sampled = sampled_bytes(chunks, start, stride, count, keep_empty=True)
    return sampled.groupBy("file_id").agg(
        F.count("value").cast("int").alias("n_bytes"),
        F.coalesce(F.bit_xor("value"), F.lit(0)).cast("int").alias("checksum"))


def running_xor(chunks: DataFrame, start: int = 16, stride: int = 8, count: int = 125) -> DataFrame:
    """``(file_id, step, byte_offset, value, running)``: the checksum's trace.

    The window per file covers at most ``count`` rows, so it stays small
    however large the file is.
    """
    sampled = sampled_bytes(chunks, start, stride, count)
    w = Window.partitionBy("file_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return sampled.withColumn("running", F.bit_xor("value").over(w).cast("int"))


def block_checksums(spark: SparkSession, path: str, start: int = 0, stride: int = 8, count: int = 125,
                    blocks_per_task: int = 8_000) -> DataFrame:
    """``(file_id, block, n_bytes, checksum)``: a checksum for every block of ``stride * count`` bytes from ``start`` on.

    Each takes every ``stride``-th byte of its block, the first included. Files
    are read in ranges of whole blocks, so their size doesn't matter and the
    way they are divided changes nothing. Only the last block can be shorter.
    """
    width = stride * count

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for file_id, offset, length in zip(b["file_id"], b["byte_offset"], b["length"]):
                picked = np.frombuffer(read_range(file_id, offset, length), np.int8)[::stride]
                firsts = np.arange(0, len(picked), count)
                if len(firsts):
                    yield pd.DataFrame({"file_id": file_id, "block": (offset - start) // width + np.arange(len(firsts)),
                                        "n_bytes": np.diff(np.append(firsts, len(picked))),
                                        "checksum": np.bitwise_xor.reduceat(picked, firsts)})

    return file_ranges(spark, path, start, blocks_per_task * width).mapInPandas(
        sums, "file_id string, block long, n_bytes int, checksum int")
