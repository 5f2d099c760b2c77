from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from sparkloom.operators import binary
from sparkloom.plans import records as jobs
from sparkloom.sources.binary import lines_as_chunks, read_binary_chunks


def test_prefix_sort_matches_sql(spark, mid_dir):
    assert_same_rows(jobs.prefix_sort(spark, mid_dir), duck(jobs.PREFIX_SORT_SQL, mid_dir))


def test_prefix_sort_writes_four_ordered_files(spark, mid_dir, scratch):
    out = os.path.join(scratch, "prefix_sort")
    jobs.run_prefix_sort(spark, mid_dir, out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(parts) == 4
    keys = []
    for f in parts:
        with open(os.path.join(out, f), encoding="utf-8", newline="\n") as fh:
            rows = [line.rstrip("\n").split("\t", 1) for line in fh]
        file_keys = [r[0].encode("utf-8") for r in rows]
        assert file_keys == sorted(file_keys)
        keys.append(file_keys)
    for a, b in zip(keys, keys[1:]):
        assert a[-1] <= b[0]
    assert sum(len(k) for k in keys) == spark.read.parquet(f"{mid_dir}/sort_records.parquet").count()


def test_xor_checksum_matches_sql(spark, mid_dir):
    assert_same_rows(jobs.xor_checksum(spark, mid_dir), duck(jobs.XOR_CHECKSUM_SQL, mid_dir))


def test_running_xor_matches_sql(spark, odd_dir):
    assert_same_rows(jobs.running_xor(spark, odd_dir), duck(jobs.RUNNING_XOR_SQL, odd_dir))


def test_signed_xor_and_empty_files(spark):
    chunks = spark.createDataFrame([("a", 0, bytes([0x80, 0x01])), ("b", 0, b"")],
                                   "file_id string, byte_offset long, chunk binary")
    got = {r.file_id: (r.n_bytes, r.checksum) for r in binary.xor_checksum(chunks, start=0, stride=1, count=2).collect()}
    assert got == {"a": (2, -127), "b": (0, 0)}


def test_running_xor_trace(spark):
    # bytes 86, 59, 109, 116 give running values 86, 109, 0, 116
    chunks = spark.createDataFrame([("f", 0, bytes([86, 59])), ("f", 2, bytes([109, 116]))],
                                   "file_id string, byte_offset long, chunk binary")
    rows = binary.running_xor(chunks, start=0, stride=1, count=4).orderBy("step").collect()
    assert [r.running for r in rows] == [86, 109, 0, 116]


def test_chunk_offsets_survive_small_partitions(spark):
    lines = spark.createDataFrame([("f", i, "x" * (i % 3)) for i in range(1, 200)] + [("g", 1, "é")],
                                  "file_name string, line_no int, line string")
    chunks = lines_as_chunks(lines).toPandas()
    f = chunks[chunks.file_id == "f"].sort_values("byte_offset")
    expected = 0
    for off, chunk in zip(f.byte_offset, f.chunk):
        assert off == expected
        expected += len(chunk)
    assert expected == sum(i % 3 + 1 for i in range(1, 200))


def test_binary_file_round_trip(spark, scratch):
    folder = os.path.join(scratch, "blobs")
    os.makedirs(folder, exist_ok=True)
    data = bytes(range(256)) * 3
    with open(os.path.join(folder, "one.bin"), "wb") as fh:
        fh.write(data)
    chunks = read_binary_chunks(spark, folder)
    got = binary.xor_checksum(chunks, start=5, stride=8, count=50).first()
    expected = 0
    n = 0
    for i in range(50):
        p = 5 + 8 * i
        if p < len(data):
            b = data[p]
            expected ^= b - 256 if b > 127 else b
            n += 1
    assert (got.n_bytes, got.checksum) == (n, expected)


def test_xor_checksum_matches_sql_on_odd_rows(spark, odd_dir):
    assert_same_rows(jobs.xor_checksum(spark, odd_dir), duck(jobs.XOR_CHECKSUM_SQL, odd_dir))


def test_short_file_reads_no_bytes(spark):
    lines = spark.createDataFrame([("short", 1, "tiny"), ("long", 1, "x" * 40)],
                                  "file_name string, line_no int, line string")
    chunks = lines_as_chunks(lines, byte_range=(16, 16 + 8 * 124))
    sums = {r.file_id: (r.n_bytes, r.checksum) for r in binary.xor_checksum(chunks).collect()}
    assert sums == {"short": (0, 0), "long": (4, sums["long"][1])}
