from __future__ import annotations

import json
import os

from pyspark.sql import types as T

from sparkloom.operators import reports
from sparkloom.sources.sinks import joined_line, write_delimited, write_lines
from sparkloom.sources.tables import SCHEMAS
from sparkloom.sources.text import read_delimited, read_json_records, read_lines

TWEET = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType()),
                                        T.StructField("followers_count", T.IntegerType())])),
    T.StructField("entities", T.StructType([T.StructField("hashtags", T.ArrayType(
        T.StructType([T.StructField("text", T.StringType())])))]))])


def test_delimited_tracts_with_header_rows(spark, scratch):
    path = os.path.join(scratch, "tracts.tsv")
    with open(path, "w") as fh:
        fh.write("USPS\tGEOID\tPOP10\tHU10\tALAND\tAWATER\tALANDSQMI\tAWATERSQMI\tLAT\tLON\n")
        fh.write("IA\t1\t2\t3\t5\t0\t0.1\t0\t41.4\t-94.4\n")
        fh.write("IA\t2\t2\t3\t7\t0\t0.1\t0\t41.4\t-94.4\n")
        fh.write("TX\t3\t2\t3\t20\t0\t0.1\t0\t31.0\t-97.0\n")
    tracts = read_delimited(spark, path, SCHEMAS["tracts"], sep="\t")
    got = [tuple(r) for r in reports.top_land_area(tracts).collect()]
    assert got == [("TX", 20), ("IA", 12), ("USPS", None)]


def test_line_round_trip_and_writers(spark, scratch):
    src = os.path.join(scratch, "lines.txt")
    with open(src, "w") as fh:
        fh.write("a b\n\n  c\n")
    lines = read_lines(spark, src)
    assert [r.line for r in lines.collect()] == ["a b", "", "  c"]
    out = os.path.join(scratch, "lines_out")
    write_delimited(spark.createDataFrame([("x", 1), (None, 2)], "k string, n long"), out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["\t2", "x\t1"]
    out2 = os.path.join(scratch, "lines_out2")
    write_lines(spark.createDataFrame([("b", 2), ("a", 1)], "k string, n long"), out2,
                joined_line("\t\t", "k", "n"), sort_by=["n"], single_file=True)
    assert [r.value for r in spark.read.text(out2).collect()] == ["a\t\t1", "b\t\t2"]


def test_numbered_lines_keep_file_order_across_splits(spark, scratch):
    from pyspark.sql import functions as F
    from sparkloom.sources.text import read_numbered_lines
    path = os.path.join(scratch, "ordered.txt")
    with open(path, "w") as fh:
        fh.write("".join(f"line {i:05d}\n" for i in range(3000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = read_numbered_lines(spark, path).orderBy("file_name", "block_start", "line_pos").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in rows] == [f"line {i:05d}" for i in range(3000)]


def test_delimited_output_keeps_values(spark, tmp_path):
    from sparkloom.sources.sinks import write_delimited
    rows = [(" a ", 1), ("", 2), ("#x", 3), ("t\tb", 4), (None, 5)]
    write_delimited(spark.createDataFrame(rows, "w string, n int"), str(tmp_path / "out"))
    got = {r.value for r in spark.read.text(str(tmp_path / "out")).collect()}
    assert got == {" a \t1", "\t2", "#x\t3", "t\\tb\t4", "\t5"}


def test_json_record_may_end_in_an_array(spark, tmp_path):
    from sparkloom.sources.text import read_json_records
    (tmp_path / "a.json").write_text('[\n{\n  "a": 1,\n  "b": [2, 3]\n},\n{\n  "a": 4,\n  "b": []\n}\n]\n')
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.ArrayType(T.LongType()))])
    got = sorted((r.a, r.b) for r in read_json_records(spark, str(tmp_path / "a.json"), schema).collect())
    assert got == [(1, [2, 3]), (4, [])]


def test_fields_by_position_drop_short_lines(spark, tmp_path):
    from sparkloom.sources.text import read_fields
    (tmp_path / "e.txt").write_text("1   2\n\n 3\t4  x\n5\nx 6\n")
    got = read_fields(spark, str(tmp_path / "e.txt"), citing=(0, "bigint"), cited=(1, "bigint")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2), (3, 4), (None, 6)]


def test_results_follow_replaced_input(spark, tmp_path):
    from sparkloom.plans import text
    schema = "line_id long, file_name string, line_no int, line string"
    for word in ("old", "new"):
        spark.createDataFrame([(1, "f", 1, word)], schema).write.mode("overwrite").parquet(str(tmp_path / "corpus_lines.parquet"))
        assert [r.word for r in text.ranked_word_count(spark, str(tmp_path)).collect()] == [word]
