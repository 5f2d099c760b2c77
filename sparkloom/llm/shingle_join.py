"""Join documents whose sets of word shingles are similar, without any loss.

The join works on inverted lists of shingles, rarest first, and skips along
both relations between sets:

* Lists: a set's place in a list (how many of its shingles are left from
  there on) bounds what it can share, so only the front of each set is
  listed, sets whose shingles are mostly their own are skipped whole, and
  blocks of a list that are too short or too long for a partner are too.
* Answers: sets that are highly similar to one leader get their answers from
  the leader's. Jaccard distance obeys the triangle inequality, so two
  clusters whose leaders are too far apart hold no link, and only the rest
  is looked at set by set. Sets already connected need no more answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm.common import portions, store
from sparkloom.operators.graph import connected_components
from sparkloom.session import shuffle_partitions
from sparkloom.sources.tables import read_table

SHINGLE = 5
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word runs, A-Z in lower case.

    A text of one to four words is one shingle; an empty one has none.
    """
    split = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not split:
        return np.empty(0, np.uint64)
    w = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    runs = max(1, len(w) - SHINGLE + 1)
    mixed = np.full(runs, min(len(w), SHINGLE), np.uint64)
    for k in range(min(len(w), SHINGLE)):
        mixed += w[k:k + runs] * _FACTORS[k]
    mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * _FACTORS[0])


def _listed(buckets: int):
    """Deal a batch's shingles to buckets, packed, and send its documents along."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = count()
        for b in portions(batches, 16_000_000):
            for part in range(0, len(b), 60_000):  # documents are numbered with two bytes
                yield deal(b.iloc[part:part + 60_000], (TaskContext.get().partitionId() << 32) + next(number))

    def deal(b: pd.DataFrame, place: int) -> pd.DataFrame:
        sets = [shingle_set(t) for t in b["text"]]
        ids = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).astype(np.int64)
        sizes = np.array([len(s) for s in sets], np.int64)
        docs = b["doc_id"].to_numpy(np.int64)
        batch = xxhash.xxh3_64_intdigest(docs.tobytes() + ids.tobytes(), place) >> 1  # equal batches have names of their own
        _, first = np.unique(ids, return_index=True)  # a text repeated in the batch is listed once
        keys = np.concatenate([sets[i] for i in first] or [np.empty(0, np.uint64)])
        owner = np.repeat(first.astype(np.uint16), sizes[first])
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        low = keys.astype(np.uint32)[order]
        owner = owner[order]
        rows = [(k, batch, owner[i:j].tobytes(), low[i:j].tobytes(), None) for k, (i, j) in enumerate(zip(ends, ends[1:])) if i < j]
        rows.append((batch % buckets, batch, None, None, np.stack([docs, ids, sizes]).tobytes()))
        return pd.DataFrame(rows, columns=["bucket", "batch", "owner", "low", "docs"])

    return run


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket, the shingles that more than one listed set has, with how many do."""
    out = rows[rows["docs"].notna()].assign(often=None)
    lists = rows[rows["docs"].isna()]
    if len(lists):
        low = [np.frombuffer(x, np.uint32) for x in lists["low"]]
        _, at, count = np.unique(np.concatenate(low), return_inverse=True, return_counts=True)
        often, start, found = np.minimum(count, 65_535).astype(np.uint16)[at], 0, []
        for bucket, batch, owner, keys in zip(lists["bucket"], lists["batch"], lists["owner"], low):
            n = often[start:start + len(keys)]
            start += len(keys)
            if (keep := n > 1).any():
                found.append((bucket, batch, np.frombuffer(owner, np.uint16)[keep].tobytes(), keys[keep].tobytes(), None, n[keep].tobytes()))
        out = pd.concat([out, pd.DataFrame(found, columns=["bucket", "batch", "owner", "low", "docs", "often"])]) if found else out
    return out[["bucket", "batch", "owner", "low", "docs", "often"]]


def _gathered(percent: int):
    """Back to documents: each one's set, and the shared shingles of sets that can have a partner."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        docs, ids, sizes = np.frombuffer(rows["docs"].dropna().iloc[0], np.int64).reshape(3, -1)
        tokens: list = [None] * len(docs)
        weight = np.zeros(len(docs))
        lists = rows[rows["docs"].isna()]
        if len(lists):
            join = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in lists[name]])
            owner, low, often = join("owner", np.uint16), join("low", np.uint32), join("often", np.uint16)
            high = np.repeat(lists["bucket"].to_numpy(np.int64), [len(x) // 4 for x in lists["low"]])
            token = (high << 32) | low
            order = np.lexsort((token, often, owner))  # rarest first
            ends = np.searchsorted(owner[order], np.arange(len(docs) + 1))
            token, often = token[order], often[order]
            for i, (a, b) in enumerate(zip(ends, ends[1:])):
                if 100 * (b - a) >= percent * sizes[i] and a < b:
                    tokens[i], weight[i] = token[a:b], often[a:b].sum() / sizes[i]
        return pd.DataFrame({"doc_id": docs, "set_id": ids, "n": sizes, "weight": weight, "tokens": tokens})

    return run


def shingle_sets(docs: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, set_id, n, weight, tokens)``: equal sets have equal ids. ``tokens`` are
    the shingles that other documents have too, rarest first, on one row of each set and
    batch, and only if they are ``percent`` of the set; no smaller share can find a partner.
    ``weight`` is how many documents have a shingle of the set, on average."""
    buckets = max(1024, 4 * shuffle_partitions(docs.sparkSession))
    packed = "bucket long, batch long, owner binary, low binary, docs binary"
    return (docs.select("doc_id", "text").mapInPandas(_listed(buckets), packed)
            .groupBy("bucket").applyInPandas(_shared, packed + ", often binary")
            .groupBy("batch").applyInPandas(_gathered(percent), "doc_id long, set_id long, n long, weight double, tokens array<long>"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``common`` and ``total``, the exact sizes of intersection and union, to pairs ``(a, b)``."""
    one = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("tokens").alias("t_a"))
    two = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("tokens").alias("t_b"))
    return (pairs.join(one, "a").join(two, "b").withColumn("common", F.size(F.array_intersect("t_a", "t_b")))
            .withColumn("total", F.col("n_a") + F.col("n_b") - F.col("common")).drop("n_a", "n_b", "t_a", "t_b"))


def similar_links(sets: DataFrame, percent: int = 75) -> DataFrame:
    """Links ``(a, b)`` between similar sets whose components are those of all links.

    ``sets`` has ``set_id`` (unique), ``n``, ``weight`` and ``tokens`` as ``shingle_sets``
    gives them. A pair is similar when 100 * intersection >= ``percent`` *
    union. Links inside a component that is already connected are left out.
    """
    linked = F.col("common") * 100 >= F.col("total") * percent
    far = lambda c, t: 1 - F.col(c) / F.col(t)
    limit = 1 - percent / 100 + 1e-9
    front = F.size("tokens") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    lists = (sets.select("set_id", "n", "weight", F.size("tokens").alias("k"), F.posexplode(F.slice("tokens", F.lit(1), front)).alias("i", "token"))
             .select("set_id", "n", "weight", "token", (F.col("k") - F.col("i")).alias("left")))
    lists = store(lists, "shingle-lists")

    def can_link(left_a: str, n_a: str, left_b: str, n_b: str):
        """From the first shingle two sets share, neither may have fewer left than a link takes."""
        return F.least(left_a, left_b) * (100 + percent) >= (F.col(n_a) + F.col(n_b)) * percent


    # The set with the most common shingles leads a list: of edited copies that is the original, which links them all.
    # Every set meets the leader it shares most lists with. Whoever has followers leads; the others follow.
    leaders = lists.groupBy("token").agg(F.max_by("set_id", F.struct("weight", "set_id")).alias("b"), F.count(F.lit(1)).alias("k")).where("k > 1")
    best = (lists.join(leaders, "token").where("set_id <> b").groupBy(F.col("set_id").alias("a"), "b").count()
            .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))
    met = store(_compared(best, sets).where(linked).select("a", "b", far("common", "total").alias("d")), "leader-links")
    follows = met.join(met.select(F.col("b").alias("a")), "a", "left_anti")
    parts = store(connected_components(met, "a", "b"), "first-components")
    part = parts.select(F.col("node").alias("set_id"), F.col("component").alias("part"))
    clusters = store(sets.select("set_id").join(follows.withColumnRenamed("a", "set_id"), "set_id", "left").join(part, "set_id", "left")
                     .select("set_id", F.coalesce("b", "set_id").alias("leader"), F.coalesce("d", F.lit(0.0)).alias("d"),
                             F.coalesce("part", "set_id").alias("part")), "clusters")

    # Clusters that meet in a list, whose sizes allow a link and that aren't connected yet, are compared through their leaders.
    member = store(lists.join(clusters, "set_id"), "clustered-lists")
    mixed = member.groupBy("token").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q").select("token")
    met_in = member.join(mixed, "token", "left_semi").groupBy("token", "part", "leader").agg(F.min("n").alias("lo"), F.max("n").alias("hi"), F.max("left").alias("left"))
    other = met_in.select("token", *[F.col(c).alias(n) for c, n in (("part", "part_b"), ("leader", "b"), ("lo", "lo_b"), ("hi", "hi_b"), ("left", "left_b"))])
    pairs = (met_in.withColumnRenamed("leader", "a").join(other, "token")
             .where((F.col("a") < F.col("b")) & (F.col("part") != F.col("part_b")) & can_link("left", "lo", "left_b", "lo_b")
                    & (F.col("hi") * 100 >= F.col("lo_b") * percent) & (F.col("hi_b") * 100 >= F.col("lo") * percent))
             .select("a", "b", "token"))
    pairs = store(pairs, "leader-meetings")
    compared = store(_compared(pairs.select("a", "b").distinct(), sets), "leader-pairs")
    links = met.select("a", "b").unionByName(compared.where(linked).select("a", "b"))

    # What the leaders leave open: clusters near enough to hold a link are compared set by set, in the lists where they meet.
    reach = clusters.groupBy("leader").agg(F.max("d").alias("r"))
    near = compared.where(~linked)
    for side in ("a", "b"):
        near = near.join(reach.select(F.col("leader").alias(side), F.col("r").alias(f"r_{side}")), side)
    near = (near.where((F.col("r_a") + F.col("r_b") > 0) & (far("common", "total") <= limit + F.col("r_a") + F.col("r_b")))
            .select("a", "b", far("common", "total").alias("apart")))
    sides = [member.select("token", F.col("leader").alias(s), F.col("set_id").alias(f"set_{s}"), F.col("n").alias(f"n_{s}"), F.col("left").alias(f"left_{s}"), F.col("d").alias(f"d_{s}"))
             for s in ("a", "b")]
    open_pairs = (near.join(pairs, ["a", "b"]).join(sides[0], ["a", "token"]).join(sides[1], ["b", "token"])
                  .where((F.col("apart") <= limit + F.col("d_a") + F.col("d_b")) & can_link("left_a", "n_a", "left_b", "n_b")
                         & (F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent))
                  .select(F.col("set_a").alias("a"), F.col("set_b").alias("b")).distinct())
    return links.unionByName(_compared(open_pairs, sets).where(linked).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id a document reaches over links between
    documents with similar shingle sets, itself included; see
    ``similar_links``. Empty and NULL texts have no shingles and stand alone.
    Equal texts are one set throughout, however many there are. A row without
    an id can't be named by others: it is returned alone, with NULLs.
    """
    found = store(shingle_sets(docs.where("doc_id is not null"), percent), "shingle-sets")
    sets = store(found.where("tokens is not null").dropDuplicates(["set_id"]).select("set_id", "n", "weight", "tokens"), "joinable-sets")
    links = store(similar_links(sets, percent), "set-links")
    parts = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), "component")
    members = found.select("doc_id", "set_id", "n").join(parts, "set_id", "left")
    empty = F.col("n") == 0
    group = F.struct(empty.alias("empty"), F.when(empty, F.col("doc_id")).otherwise(F.coalesce("component", "set_id")).alias("of"))
    members = store(members.select("doc_id", F.col("n").alias("n_shingles"), group.alias("part")), "set-members")
    smallest = members.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    nameless = docs.where("doc_id is null").select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("n_shingles"),
                                                   F.lit(None).cast("long").alias("component_id"))
    return members.join(smallest, "part").select("doc_id", "n_shingles", "component_id").unionByName(nameless)


def keep_first(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays."""
    dropped = near_duplicates(docs, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shingle count and the group of near duplicates of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
