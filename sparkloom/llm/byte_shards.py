"""Cut a table into shards of near equal bytes with a histogram sort.

Rows are ordered by a key made from their text. Splitters between the shards
are found by counting the exact bytes below candidate boundaries over all
partitions and refining the candidates, so only counts travel while
searching; the rows themselves are exchanged once, into their final places.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkloom.llm.common import fresh, store, text_or_empty
from sparkloom.sources.tables import read_table

_LOW = 1 << 32


def sort_key(text: Column, ident: Column) -> Column:
    """Equal texts are neighbours: 32 bits of the text's hash, then 32 of the row's identity."""
    high = F.xxhash64(text).bitwiseAND(F.lit(-_LOW))
    return high.bitwiseOR(F.xxhash64(ident, text).bitwiseAND(F.lit(_LOW - 1)))


def bytes_between(keyed: DataFrame, probes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows in each interval that the sorted ``probes`` cut from ``(key, size)`` rows."""
    edges = np.array(probes, dtype=np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for b in batches:
            at = np.searchsorted(edges, b["key"].to_numpy(), side="right")
            np.add.at(total, at, b["size"].to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        full = np.flatnonzero(rows)
        yield pd.DataFrame({"bin": full, "bytes": total[full], "rows": rows[full]})

    sums = (keyed.mapInPandas(count, "bin long, bytes long, rows long")
            .groupBy("bin").agg(F.sum("bytes"), F.sum("rows")).collect())  # a row for each interval at most
    total, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
    for b, n_bytes, n_rows in sums:
        total[b], rows[b] = n_bytes, n_rows
    return total, rows


def find_splitters(keyed: DataFrame, pieces: int, share: float, tolerance: float, group_slack: float,
                   probes_each: int = 16) -> list[int]:
    """Keys that cut ``(key, size)`` rows into ``pieces`` of near equal bytes.

    Every wanted cut keeps an interval of keys with the exact bytes below
    both ends. Each round splits all open intervals at evenly spaced probes,
    counts once, and keeps the part that holds the cut. An interval closes
    when its bytes are within ``tolerance`` of a shard's ``share``. While an
    interval spans several texts, probes fall between texts; one that is down
    to a single text is split further only if it outweighs ``group_slack``.
    """
    total = int(keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])
    goals = [total * i / pieces for i in range(1, pieces)]
    lows, highs = [-(1 << 63)] * len(goals), [(1 << 63) - _LOW] * len(goals)
    below, upto = [0] * len(goals), [total] * len(goals)

    def is_open(i: int) -> bool:
        width, weight = highs[i] - lows[i], upto[i] - below[i]
        return width > 1 and weight > (tolerance if width > _LOW else group_slack) * share

    while still := [i for i in range(len(goals)) if is_open(i)]:
        probes: set[int] = set()
        for i in still:
            step = _LOW if highs[i] - lows[i] > _LOW else 1
            span = (highs[i] - lows[i]) // step
            probes |= {lows[i] + step * (span * k // (probes_each + 1)) for k in range(1, probes_each + 1)}
            probes |= {lows[i], highs[i]}
        order = sorted(probes)
        under = np.cumsum(bytes_between(keyed, order)[0])  # under[k]: bytes of keys below order[k]
        for i in still:
            k = min(max(int(np.searchsorted(under[:-1], goals[i], side="right")) - 1, bisect_left(order, lows[i])),
                    bisect_left(order, highs[i]) - 1)
            lows[i], highs[i], below[i], upto[i] = order[k], order[k + 1], int(under[k]), int(under[k + 1])
    return [lo if goal - b <= u - goal else hi for lo, hi, b, u, goal in zip(lows, highs, below, upto, goals)]


def shard_by_bytes(rows: DataFrame, text_hash: Column, ident: Column, size: Column, shards: int = 16,
                   rows_per_piece: int = 50_000, tolerance: float = 0.005, group_slack: float = 0.1) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    The shards' sums of ``size`` are equal up to ``tolerance`` of a share, or
    one row or text where those weigh more. Rows with the same ``text_hash``
    stay in one shard unless they weigh more than ``group_slack`` of a share
    together; then they are split like any others. Every row is placed,
    repeated ones and NULLs included; an empty table stays empty. Input
    columns named ``shard`` or ``slot`` are replaced.

    A shard is exchanged as several pieces of about ``rows_per_piece`` rows,
    so neither it nor a hot text is ever one task's work.
    """
    key, piece, at, place = (fresh(rows, n) for n in ("_key", "_piece", "_at", "_place"))
    keyed = store(rows.select(sort_key(text_hash, ident).alias("key"), size.cast("bigint").alias("size")), "shard-keys")
    n, total = keyed.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    share = total / shards
    cuts = find_splitters(keyed, shards, share, tolerance, group_slack)
    inner = -(-n // (shards * rows_per_piece))
    finer = find_splitters(keyed, shards * inner, share / inner, 0.5, 0.5) if inner > 1 else []
    edges = sorted({*cuts, *finer})
    counts = bytes_between(keyed, edges)[1]
    # The shard of a piece, and the rows before it in that shard.
    shard = np.searchsorted(np.sort(np.array(cuts, np.int64)), np.array([-(1 << 63), *edges], np.int64), side="right")
    shard[0] = 0
    before = np.concatenate([[0], np.cumsum(counts)[:-1]])
    first = np.array([before[np.searchsorted(shard, s)] for s in shard])
    places = rows.sparkSession.createDataFrame(
        [(int(p), (int(s), int(b))) for p, (s, b) in enumerate(zip(shard, before - first))],
        f"{piece} int, {place} struct<shard:int,before:long>")
    bounds = np.array(edges, np.int64)

    @F.pandas_udf("int")
    def piece_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right").astype("int32"))

    order = Window.partitionBy(piece).orderBy(key, ident)
    placed = (rows.withColumn(key, sort_key(text_hash, ident)).withColumn(piece, piece_of(key))
              .withColumn(at, F.row_number().over(order)))
    # places has one row for each piece: rows / rows_per_piece + shards in all.
    return (placed.join(F.broadcast(places), piece)
            .withColumns({"shard": F.col(place)["shard"], "slot": F.col(place)["before"] + F.col(at) - 1})
            .drop(key, piece, at, place))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document; the text stays behind while shards are planned."""
    text = text_or_empty("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return (shard_by_bytes(docs, F.col("text_hash"), F.col("doc_id"), F.col("size"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
