"""Byte-level inputs: whole binary files, and byte strings built from text.

Sampling bytes at positions (the XOR checksum) needs each byte's offset in
its file. Files are read in ranges, whose offsets are known. For text
held as rows of lines, a line's offset is the total UTF-8 size of the file's
earlier lines (each plus its line feed), which ``operators.ordering``
computes as a distributed prefix sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import grouped_prefix_sum


def file_ranges(spark: SparkSession, path: str, start: int = 0, size: int = 8_000_000) -> DataFrame:
    """``(file_id, byte_offset, length)``: the files under ``path`` from byte ``start`` on, cut into ranges.

    Only names and lengths are read, so a file may have any size. A file that
    ends before ``start`` has one empty range.
    """
    end = F.greatest(F.col("length"), F.lit(start))
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file_id"), end.alias("end"))
    last = F.greatest(F.col("end") - 1, F.lit(start))
    cut = files.select("file_id", "end", F.explode(F.sequence(F.lit(start).cast("bigint"), last, F.lit(size).cast("bigint"))).alias("byte_offset"))
    return (cut.select("file_id", "byte_offset", F.least(F.lit(size), F.col("end") - F.col("byte_offset")).alias("length"))
            .repartition("file_id", "byte_offset"))


def read_range(file_id: str, offset: int, length: int) -> bytes:
    """Bytes of one file in any store that Arrow can open."""
    store, name = fs.FileSystem.from_uri(re.sub("^file:/*", "/", file_id))
    with store.open_input_file(name) as f:
        return f.read_at(length, offset)


def read_binary_chunks(spark: SparkSession, path: str, size: int = 8_000_000) -> DataFrame:
    """``(file_id, byte_offset, chunk)``: whole files of any size in chunks of ``size`` bytes."""
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for file_id, offset, length in zip(b["file_id"], b["byte_offset"], b["length"]):
                yield pd.DataFrame({"file_id": [file_id], "byte_offset": [offset], "chunk": [read_range(file_id, offset, length)]})

    return file_ranges(spark, path, size=size).mapInPandas(chunks, "file_id string, byte_offset long, chunk binary")


def lines_as_chunks(lines: DataFrame, file_col: str = "file_name", order_col: str = "line_no",
                    line_col: str = "line", byte_range: tuple[int, int] | None = None) -> DataFrame:
    """Treat each file's lines, in order, as one byte string.

    Each line becomes a chunk of its UTF-8 bytes plus one line feed, placed at
    the byte offset where it starts in its file. Returns
    ``(file_id, byte_offset, chunk)``; no file is ever gathered into one row.

    Offsets are computed on narrow rows (file, order, byte length). With
    ``byte_range=(lo, hi)`` only lines overlapping bytes lo..hi, and each file's
    first line (so every file keeps a chunk), are kept before their text is
    joined back, so only those lines' text is moved.
    """
    line_bytes = F.encode(F.concat(F.col(line_col), F.lit("\n")), "UTF-8")
    sized = lines.select(F.col(file_col).alias("file_id"), F.col(order_col).alias("_order"),
                         F.octet_length(line_bytes).cast("bigint").alias("_len"))
    offsets = grouped_prefix_sum(sized, ["file_id"], ["_order"], "_len", "byte_offset")
    if byte_range is not None:
        lo, hi = byte_range
        overlaps = (F.col("byte_offset") <= hi) & (F.col("byte_offset") + F.col("_len") > lo)
        offsets = offsets.where(overlaps | (F.col("byte_offset") == 0))
    text = lines.select(F.col(file_col).alias("file_id"), F.col(order_col).alias("_order"),
                        line_bytes.alias("chunk"))
    return (offsets.join(text, ["file_id", "_order"])
            .select("file_id", F.col("byte_offset").cast("bigint").alias("byte_offset"), "chunk"))
