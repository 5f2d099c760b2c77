"""Small helpers shared by the text-preparation operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.session import scratch_path

SPACE = r"[\x20\x09-\x0D]+"


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """The words of a text: runs of anything but ASCII white space; none for NULL."""
    return F.array_remove(F.split(text_or_empty(text), SPACE), "")


def count_words(text: str | Column) -> Column:
    return F.size(words(text)).cast("bigint")


def ascii_lower(text: str | Column) -> Column:
    """Lower-case A-Z only, so that length and other letters never change."""
    return F.translate(text_or_empty(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body`` as a variable.

    Spark may otherwise copy an expensive expression into a lambda and
    evaluate it again for every element.
    """
    return F.transform(F.array(value), body)[0]


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Later steps read the same rows whatever executors are lost meanwhile, and
    nothing is computed twice.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def portions(batches: Iterator[pd.DataFrame], letters: int) -> Iterator[pd.DataFrame]:
    """Cut batches with a ``text`` column into parts of about ``letters`` characters.

    A task's memory then follows the longest text, not the number of rows.
    """
    for b in batches:
        if len(b):
            part = np.cumsum(b["text"].str.len().fillna(0).to_numpy(np.int64)) // letters
            for _, rows in b.groupby(part, sort=False):
                yield rows


def arrow_portions(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """As ``portions``, for Arrow batches with a ``text`` column of about ``size`` bytes each."""
    for b in batches:
        if b.num_rows:
            part = np.cumsum(pc.fill_null(pc.binary_length(b.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), b.num_rows]
            for i, j in zip(cuts, cuts[1:]):
                yield b.slice(i, j - i)
