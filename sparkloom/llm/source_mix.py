"""Mix sources to target weights and deal the mix to output shards.

Targets are met by whole documents: every document is taken as often as the
whole part of its source's target asks, and a random part of the source once
more. The source's documents lie in equal random blocks; a tree of
multivariate hypergeometric draws splits the blocks of all sources among the
output shards, as one great shuffle would, and every shard shuffles locally.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm.common import count_words, fresh, store
from sparkloom.sources.tables import read_table

BLOCKS = 256  # blocks of one pass over a source; also the fan-out of the threshold search


def fill_targets(sizes: dict, weights: dict, budget: float, most: float) -> dict:
    """Share ``budget`` by weight; no source gets over ``most`` times its size.

    What a capped source can't take is shared again among the others.
    """
    caps = {s: float(most * n) for s, n in sizes.items()}
    done: dict = {}
    while rest := [s for s in sizes if s not in done]:
        left, of = budget - sum(done.values()), sum(weights[s] for s in rest)
        shares = {s: left * weights[s] / of for s in rest}
        over = {s: caps[s] for s in rest if shares[s] > caps[s]}
        if not over:
            return done | shares
        done |= over
    return done


def split_quotas(blocks: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """How many of each source's blocks each shard gets, by recursive halving.

    Shards get equal numbers of blocks (one more or less); which sources they
    come from is drawn without replacement at every node of the tree.
    """
    rng = np.random.Generator(np.random.PCG64(seed))
    out = np.zeros((shards, len(blocks)), np.int64)

    def split(lo: int, hi: int, quota: np.ndarray) -> None:
        if hi - lo == 1:
            out[lo] = quota
            return
        mid = (lo + hi) // 2
        n = int(quota.sum()) * (mid - lo) // (hi - lo)
        left = rng.multivariate_hypergeometric(quota, n) if quota.sum() else quota
        split(lo, mid, left)
        split(mid, hi, quota - left)

    split(0, shards, np.array(blocks, np.int64))
    return out


def part_thresholds(rows: DataFrame, wanted: dict[int, float], bits: int = 8, levels: int = 6) -> dict[int, int]:
    """For each source the rank below which its documents weigh about ``wanted`` words.

    ``rows`` has ``source_no``, ``rank`` (48 random bits) and ``size``. Each
    level counts the words in 256 parts of the interval that still holds the
    threshold, so only counts reach the driver; it ends with single documents.
    """
    start, left = dict.fromkeys(wanted, 0), dict(wanted)
    open_ = {s for s, w in wanted.items() if w > 0}
    for level in range(levels):
        if not open_:
            break
        width = 1 << (8 * (levels - level - 1))
        frm = rows.sparkSession.createDataFrame([(s, start[s]) for s in sorted(open_)], "source_no int, start long")
        parts = (rows.join(F.broadcast(frm), "source_no")  # a row for each source
                 .where((F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("start") + (width << bits)))
                 .groupBy("source_no", F.expr(f"(rank - start) div {width}").alias("part"))
                 .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect())
        by: dict[int, dict] = {s: {} for s in open_}
        for s, part, n_words, n in parts:
            by[s][part] = (n_words, n)
        for s in sorted(open_):
            for part in sorted(by[s]):
                n_words, n = by[s][part]
                if n_words <= left[s]:
                    left[s] -= n_words
                    continue
                start[s] += part * width
                if n == 1 or level == levels - 1:  # nothing left to split: take it if that is nearer
                    start[s] += width if 2 * left[s] > n_words else 0
                    open_.discard(s)
                break
            else:
                start[s] += width << bits
                open_.discard(s)
    return start


def mix_sources(rows: DataFrame, source: Column, ident: Column, size: Column, weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, most: float = 2.0, shards: int = 16, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``mix_shards``: the output shard of each copy taken.

    Sources in code point order, NULL last, take the ``weights`` in turn and
    share ``share`` times all words; see ``fill_targets``. The mix takes a row
    ``size(mix_shards)`` times. Rows with the same ``ident`` are taken alike.
    A row without words weighs nothing and follows its source. An empty table
    stays empty; input columns with the added names are replaced.

    The driver holds numbers for each source (names, sums, 256 blocks), never
    rows. Counts are pre-aggregated, so a source of any size is no hot key.
    """
    spark = rows.sparkSession
    rank = F.xxhash64(F.lit(seed), ident).bitwiseAND(F.lit((1 << 48) - 1))
    slim = store(rows.select(source.alias("source"), rank.alias("rank"), size.cast("bigint").alias("size")), "mix-sizes")
    sums = slim.groupBy("source").agg(F.sum("size").alias("size")).collect()  # a row for each source
    sizes = {r["source"]: r["size"] for r in sorted(sums, key=lambda r: (r["source"] is None, r["source"] or ""))}
    goals = fill_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(sizes)},
                         share * sum(sizes.values()), most)
    names = list(sizes)
    whole = [int(goals[s] // sizes[s]) if sizes[s] else 1 for s in names]
    rest = {i: goals[s] - whole[i] * sizes[s] for i, s in enumerate(names)}
    known = spark.createDataFrame([(s, i) for i, s in enumerate(names)], "source string, source_no int")
    numbered = slim.join(F.broadcast(known), slim["source"].eqNullSafe(known["source"])).select("source_no", "rank", "size")
    ends = part_thresholds(numbered, rest)

    width = (1 << 48) // BLOCKS
    units = [[(turn, b) for turn in range(whole[i] + 1) for b in range(BLOCKS if turn < whole[i] else -(-ends[i] // width))]
             for i in range(len(names))]
    quotas = split_quotas([len(u) for u in units], shards, seed)
    rng = np.random.Generator(np.random.PCG64(seed + 1))
    dealt_blocks = []
    for i, s in enumerate(names):
        dealt = dict(zip([units[i][k] for k in rng.permutation(len(units[i]))], np.repeat(np.arange(shards), quotas[:, i]).tolist()))
        dealt_blocks += [(s, b, (sizes[s], float(goals[s]), ends[i], [dealt[t, b] for t in range(whole[i])], dealt.get((whole[i], b))))
                         for b in range(BLOCKS)]
    of, rk, at, src, blk, plan = (fresh(rows, n) for n in ("_of", "_rank", "_at", "_source", "_block", "_plan"))
    table = spark.createDataFrame(
        dealt_blocks, f"{src} string, {blk} int, {plan} struct<size:long,goal:double,end:long,turns:array<int>,part:int>")
    out = rows.withColumns({rk: rank, of: source}).withColumn(at, F.expr(f"cast({rk} div {width} as int)"))
    # The plan has 256 short rows for each source.
    out = out.join(F.broadcast(table), out[of].eqNullSafe(table[src]) & (out[at] == table[blk]))
    p = F.col(plan)
    copies = F.when(F.col(rk) < p["end"], F.concat(p["turns"], F.array(p["part"]))).otherwise(p["turns"])
    return (out.withColumns({"source_size": p["size"], "target": p["goal"], "mix_shards": copies})
            .drop(of, rk, at, src, blk, plan))


def draw(mixed: DataFrame, ident: Column, seed: int = 17) -> DataFrame:
    """One row for each copy the mix takes, with ``mix_shard`` and ``mix_order``, a random
    place inside the shard: sort by it when a shard is written."""
    turn = fresh(mixed, "_turn")
    out = mixed.select("*", F.posexplode("mix_shards").alias(turn, "mix_shard"))
    return out.withColumn("mix_order", F.xxhash64(F.lit(seed + 2), turn, ident)).drop(turn, "mix_shards")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", count_words("text").alias("size"))
    mixed = mix_sources(docs, F.col("source"), F.col("doc_id"), F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.size("mix_shards") * F.col("size")).cast("bigint").alias("taken"),
                        "mix_shards")
