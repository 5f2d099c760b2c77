"""Declared schemas of the input tables and a typed reader.

Every table is one Parquet file ``<data_dir>/<name>.parquet``. Reading with a
declared schema (instead of trusting the file footer) pins column types, so a
job fails loudly if an upstream writer changes them; Parquet still prunes
columns and takes pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _F, _D = T.StringType(), T.LongType(), T.IntegerType(), T.FloatType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "corpus_lines": _schema(("line_id", _L), ("file_name", _S), ("line_no", _I), ("line", _S)),
    "sort_records": _schema(("rec_id", _L), ("line", _S)),
    "citations": _schema(("citing", _L), ("cited", _L)),
    "tweets": _schema(
        ("tweet_id", _L), ("created_at", T.TimestampType()),
        ("user", _schema(("screen_name", _S), ("followers_count", _I))),
        ("entities", _schema(("hashtags", T.ArrayType(_schema(("text", _S)))))),
        ("text", _S)),
    "net_trace": _schema(("cid", _L), ("time", _S), ("word", _S), ("src", _S), ("sign", _S),
                         ("dst", _S), ("protocol", _S), ("extra", _S)),
    "fw_verdicts": _schema(("cid", _L), ("status", _S)),
    "tracts": _schema(("state", _S), ("geoid", _L), ("pop10", _L), ("hu10", _L), ("aland", _L),
                      ("awater", _L), ("alandsqmi", _F), ("awatersqmi", _F), ("lat", _F), ("lon", _F)),
    "stock_prices": _schema(("ticker", _S), ("date", _L), ("open", _F), ("high", _F), ("low", _F),
                            ("close", _F), ("volume", _L)),
    "repos": _schema(("repository", _S), ("language", _S), ("description", _S), ("homepage", _S),
                     ("size_kb", _L), ("forks", _I), ("open_issues", _I), ("watchers", _I),
                     ("default_branch", _S), ("license", _S), ("created_at", T.TimestampType()),
                     ("pushed_at", T.TimestampType()), ("stars", _I)),
    "purchases": _schema(("id", _S), ("first_name", _S), ("last_name", _S), ("amount", _D)),
    "child_registrations": _schema(("line_no", _L), ("time", _S), ("child_id", _S),
                                   ("parent_name", _S), ("child_name", _S), ("phone", _S)),
    "door_sensors": _schema(("line_no", _L), ("time", _S), ("sensor_id", _S), ("child_id", _S),
                            ("from_room", _S), ("to_room", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
