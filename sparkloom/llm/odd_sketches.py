"""Group near duplicates with MinHash bands and odd sketches.

Each document's set of word shingles gives a number of MinHash samples. Bands of
samples bring similar sets into one bucket; at the default settings two sets at
the limit miss each other in all bands once in a billion. The samples are also
folded into a bitmap in which each flips one bit. Samples that two sets share
cancel out when their bitmaps are XORed, so the bits left tell how many
differ, and most precisely where few do. Only pairs that pass this estimate are
compared by their whole sets.

No bucket is paired out. The set that shares most buckets leads each of its
buckets, and every other member comes to the leader once. Around a leader, sets
that are connected already aren't compared again, so a cluster of copies costs
one comparison each. What can't be connected is compared by bitmaps, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm.common import arrow_portions, store, text_or_empty
from sparkloom.llm.shingle_join import shingle_set
from sparkloom.operators.graph import connected_components
from sparkloom.sources.tables import read_table

BAND = 5  # samples that must agree for two sets to meet
BANDS = 35
BITS = 512
MARGIN = 0.2  # six standard deviations of the estimated similarity


def _numbers(n: int, seed: int) -> np.ndarray:
    """Fixed pseudo-random numbers of 64 bits (splitmix)."""
    x = (np.arange(n, dtype=np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def samples(sets: list[np.ndarray], number: int = BAND * BANDS) -> np.ndarray:
    """``number`` MinHash samples of each set, one row a set; no set may be empty."""
    keys, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), number), np.uint64)
    for k, (flip, factor) in enumerate(zip(_numbers(number, 1), _numbers(number, 1 << 20) | np.uint64(1))):
        out[:, k] = np.minimum.reduceat((keys ^ flip) * factor, starts)
    return out


def fold(sampled: np.ndarray) -> np.ndarray:
    """The odd sketch of each row of samples: a bit is set if an odd number of samples fall on it."""
    place = ((sampled ^ _numbers(sampled.shape[1], 1 << 40)) * _numbers(1, 1 << 41)) >> np.uint64(32)
    place = (place % np.uint64(BITS)).astype(np.int64) + np.arange(len(sampled))[:, None] * BITS
    odd = np.bincount(place.ravel(), minlength=len(sampled) * BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, BITS), axis=1)


def bits_apart(similarity: float, number: int = BAND * BANDS) -> float:
    """How many bits differ on average between the odd sketches of two sets of this similarity."""
    return BITS / 2 * (1 - (1 - 2 / BITS) ** (2 * number * (1 - similarity)))


def _band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each document's set of shingles, and give one key for each band of its samples."""
    for b in arrow_portions(batches, 2_000_000):
        sets = [shingle_set(t) for t in b.column("text").to_pylist()]
        ids = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).astype(np.int64)
        _, first = np.unique(ids, return_index=True)  # a set repeated in the portion needs its bands once
        first = [i for i in first if len(sets[i])]
        bands = [None] * len(sets)
        if first:
            sampled = samples([sets[i] for i in first])
            keys = np.tile(_numbers(BANDS, 1 << 42), (len(first), 1))
            for k in range(BAND):
                keys = (keys ^ sampled[:, k::BAND]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(29)
            for i, band in zip(first, keys.astype(np.int64)):
                bands[i] = band
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id"), b.column("row_key"), pa.array(ids), pa.array([len(s) for s in sets], pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "row_key", "set_id", "n", "bands"])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The odd sketch and the whole set of each text; none is empty."""
    for b in arrow_portions(batches, 2_000_000):
        sets = [shingle_set(t) for t in b.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([b.column("set_id"), pa.array([x.tobytes() for x in fold(samples(sets))]), pa.array([s.tobytes() for s in sets])],
                                         ["set_id", "sketch", "shingles"])


def _connect(percent: int):
    """Links that connect all similar sets around one leader, or between two blocks of them."""
    limit = bits_apart(percent / 100 - MARGIN)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort((rows["set_id"] != rows["leader"]).to_numpy(), kind="stable")]
        ids, block = rows["set_id"].to_numpy(np.int64), rows["block"].to_numpy(np.int64)
        across = rows["low"].iloc[0] != rows["high"].iloc[0]
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        size = np.array([len(s) for s in sets])
        bitmaps = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
        # Shingles that no other set here has can't be shared, which bounds the intersection.
        _, at, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        most = np.add.reduceat((often[at] > 1).astype(np.int64), np.cumsum(size) - size)
        part, links = np.arange(len(ids)), []
        for i in range(len(ids) - 1):
            open_ = part[i + 1:] != part[i]
            if across:
                open_ &= block[i + 1:] != block[i]
            other = i + 1 + np.flatnonzero(open_)
            other = other[np.minimum(most[i], most[other]) * (100 + percent) >= (size[i] + size[other]) * percent]
            other = other[np.bitwise_count(bitmaps[other] ^ bitmaps[i]).sum(axis=1) <= limit]
            for j in other:
                if part[j] != part[i]:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if common * (100 + percent) >= (size[i] + size[j]) * percent:
                        part[part == part[j]] = part[i]
                        links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return run


def meet(banded: DataFrame) -> DataFrame:
    """``(leader, set_id)``: every set that shares a band, with the leader of each of its buckets. ``banded`` has ``set_id`` and ``bands``."""
    met = banded.select(F.explode("bands").alias("band"), "set_id").distinct()
    met = store(met.join(met.groupBy("band").agg(F.count(F.lit(1)).alias("k")).where("k > 1"), "band"), "shared-bands")
    weight = met.groupBy("set_id").agg(F.sum("k").alias("weight"))
    leaders = met.join(weight, "set_id").groupBy("band").agg(F.max_by("set_id", F.struct("weight", "set_id")).alias("leader"))
    return met.join(leaders, "band").select("leader", "set_id").distinct()


def connect(around: DataFrame, sets: DataFrame, percent: int, block: int = 4_000) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets with a common leader.

    ``around`` has ``leader`` and ``set_id``, ``sets`` has ``set_id``, ``sketch``
    and ``shingles``. A member of a group of more than ``block`` meets each of its
    blocks in a task of its own.
    """
    blocks = around.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = (around.join(blocks, "leader").withColumn("block", F.pmod("set_id", F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("leader", "set_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return dealt.join(sets, "set_id").groupBy("leader", "low", "high").applyInPandas(_connect(percent), "a long, b long")


def group_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``, which has ``doc_id`` and ``text``.

    Two documents are linked when their sets of five-word shingles, A-Z in lower
    case, have 100 * intersection >= ``percent`` * union. ``component_id`` is the
    smallest id reached over links, and the document with that id is ``kept``.

    A text of one to four words is one shingle. Empty and NULL texts have none
    and stand alone. Repeated rows are linked and share ``kept``. A row without an id
    takes its group's; where no row of a group has one, all stay.

    Memory in a task follows the longest text and blocks of at most some
    thousand sets. Where very many sets around one leader are just too
    different to be linked, their bitmaps are all compared, which takes time
    with the square of their number.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), text_or_empty("text").alias("text"))
    banded = store(docs.mapInArrow(_band, f"doc_id {id_type}, row_key long, set_id long, n long, bands array<long>"), "minhash-bands")
    around = store(meet(banded), "leader-members")
    # Whole sets are made again from one text each, only for those that met another.
    wanted = around.select("set_id").distinct().join(banded.groupBy("set_id").agg(F.min("row_key").alias("row_key")), "set_id")
    sets = docs.join(wanted, "row_key").select("set_id", "text").mapInArrow(_sketch, "set_id long, sketch binary, shingles binary")
    links = store(connect(around, sets.dropDuplicates(["set_id"]), percent), "sketch-links")
    parts = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), "component")
    members = store(banded.where("n > 0").select("doc_id", "set_id", "n").join(parts, "set_id", "left")
                    .select("doc_id", "n", F.coalesce("component", "set_id").alias("part")), "sketched-members")
    grouped = members.join(members.groupBy("part").agg(F.min("doc_id").alias("component_id")), "part").select("doc_id", "n", "component_id")
    alone = banded.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                                             F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one to keep."""
    return group_copies(read_table(spark, data_dir, "documents"))
