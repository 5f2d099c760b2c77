"""Readers for raw text inputs: lines, delimited records and JSON arrays.

All readers declare their schema; nothing is inferred. A field that does not
parse becomes NULL (PERMISSIVE mode), so dirty rows surface as nulls that the
jobs handle explicitly instead of failing a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line: ``(line string)``. Splits follow the file blocks."""
    return spark.read.schema("value string").text(path).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file and a position that follows file order.

    ``block_start`` is the byte offset of the split a line was read from and
    ``line_pos`` grows with the line's position inside that split, so ordering
    by ``(file_name, block_start, line_pos)`` reproduces file order without
    reading any file in one task.
    """
    return (spark.read.schema("value string").text(path)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block_start"),
                    F.monotonically_increasing_id().alias("line_pos"),
                    F.col("value").alias("line")))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str,
                   sep: str = "\t", header: bool = False) -> DataFrame:
    """Typed scan of a delimited file with no quoting.

    Fields that do not parse as their declared type become NULL; a header line,
    if ``header`` is False, is read like any other row.
    """
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", header)
            .option("quote", "").option("escape", "")
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records of a pretty-printed JSON array, one row per object, in parallel.

    A record ends at a line that is exactly ``}`` or ``},`` (the array's
    objects are not indented). Splitting the text on that boundary lets every
    file block be parsed by its own task, unlike ``multiLine`` JSON which
    reads each file in one task. Each fragment is trimmed of the array
    brackets and separators and parsed with ``from_json``.
    """
    raw = spark.read.option("lineSep", "\n}").schema("value string").text(path)
    fragment = F.regexp_replace(F.col("value"), r"^[\s,\[\]]+", "")
    # The separator consumed each record's closing brace; put it back.
    body = (raw.select(fragment.alias("frag"))
            .where(F.length("frag") > 0)  # what follows the last record is only brackets and white space
            .select(F.concat(F.col("frag"), F.lit("}")).alias("doc")))
    return body.select(F.from_json("doc", schema).alias("r")).select("r.*")


def read_fields(spark: SparkSession, path: str, **fields: tuple[int, str]) -> DataFrame:
    """Columns picked by position from lines split on runs of white space.

    ``read_fields(spark, path, citing=(0, "bigint"), cited=(1, "bigint"))``.
    Leading white space is ignored. Lines with too few fields are dropped; a
    field that does not parse as its type becomes NULL.
    """
    parts = F.split(F.regexp_replace("value", r"^\s+", ""), r"\s+")
    need = max(position for position, _ in fields.values()) + 1
    full = F.size(F.array_remove(F.slice("parts", 1, need), "")) == need
    return (spark.read.schema("value string").text(path).select(parts.alias("parts")).where(full)
            .select(*[F.get("parts", F.lit(i)).try_cast(kind).alias(name) for name, (i, kind) in fields.items()]))


def read_edges(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(edges, quarantined)`` of files whose lines name a citing and a cited node.

    Fields are separated by runs of white space; white space at either end
    makes no field, and fields after the second are ignored. A line whose first
    two fields aren't both 64-bit integers is quarantined as it is.
    """
    fields = F.array_remove(F.split("value", r"\s+"), "")
    ends = [F.get(fields, F.lit(i)).try_cast("bigint").alias(name) for i, name in enumerate(("citing", "cited"))]
    rows = spark.read.schema("value string").text(path).select("value", *ends)
    whole = F.col("citing").isNotNull() & F.col("cited").isNotNull()
    return rows.where(whole).select("citing", "cited"), rows.where(~whole).select("value")
