"""Remove long byte strings that occur more than once, with suffix arrays.

The suffixes of a shard are sorted by the difference-cover method: triples at
two of every three places are sorted and named, the names are sorted the same
way, the remaining suffixes follow from one symbol and a known rank, and both
lists are merged. Equal windows are then neighbours in suffix order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm.repeats import Alphabet, remove_repeats
from sparkloom.sources.tables import read_table


def suffix_order(s: np.ndarray) -> np.ndarray:
    """Places of ``s`` (numbers from 1 on) in the order of their suffixes."""
    n = len(s)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    t = np.concatenate([s.astype(np.int64), np.zeros(3, np.int64)])
    top = int(t.max()) + 1
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)  # a place past the end parts the two halves
    sample = np.concatenate([one, two])
    if top < 1 << 21:
        key = (t[sample] * top + t[sample + 1]) * top + t[sample + 2]
    else:
        pair = np.unique(t[sample] * top + t[sample + 1], return_inverse=True)[1]
        key = pair * top + t[sample + 2]
    values, names = np.unique(key, return_inverse=True)
    order = np.argsort(names) if len(values) == len(sample) else suffix_order(names + 1)
    by_rank = sample[order]
    rank = np.zeros(n + 4, np.int64)
    rank[by_rank] = np.arange(1, len(sample) + 1)
    by_rank = by_rank[by_rank < n]
    base = len(sample) + 2
    rest = np.arange(0, n, 3)
    near = t[rest] * base + rank[rest + 1]
    rest = rest[np.argsort(near, kind="stable")]
    # How many sampled suffixes come before each remaining one.
    ones, twos = by_rank[by_rank % 3 == 1], by_rank[by_rank % 3 == 2]
    before = np.searchsorted(t[ones] * base + rank[ones + 1], t[rest] * base + rank[rest + 1])
    pairs = np.unique(np.concatenate([t[twos] * top + t[twos + 1], t[rest] * top + t[rest + 1]]), return_inverse=True)[1]
    before += np.searchsorted(pairs[:len(twos)] * base + rank[twos + 2], pairs[len(twos):] * base + rank[rest + 2])
    out = np.empty(n, np.int64)
    place = before + np.arange(len(rest))
    free = np.ones(n, bool)
    free[place] = False
    out[place], out[free] = rest, by_rank
    return out


def equal_windows(s: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Number the windows at ``starts`` so that equal ones have equal numbers."""
    number = np.full(len(s), -1, np.int64)
    number[starts] = np.arange(len(starts))
    order = suffix_order(s.astype(np.int64) + 1)
    order = order[number[order] >= 0]
    a, b = order[:-1], order[1:]
    wide = np.ndarray((len(s) - 7,), "<u8", s.data, 0, (1,))
    same = np.arange(len(a))
    for k in [*range(0, window - 7, 8), window - 8]:  # eight bytes of each neighbour at a time
        same = same[wide[a[same] + k] == wide[b[same] + k]]
    fresh = np.ones(len(order), np.int64)
    fresh[same + 1] = 0
    out = np.empty(len(starts), np.int64)
    out[number[order]] = np.cumsum(fresh) - 1
    return out


def drop_repeated_bytes(docs: DataFrame, length: int = 400, **options) -> DataFrame:
    """Take out every byte covered by a ``length``-byte string that also starts anywhere else.

    See ``remove_repeats`` for the result and for NULLs, short texts and
    repeated rows. A cut may part a character; ``kept`` shows a replacement
    character there, ``kept_sha256`` is of the exact bytes.
    """
    return remove_repeats(docs, Alphabet(length, 32, True), equal_windows, keep_first=False, **options)


def document_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings."""
    out = drop_repeated_bytes(read_table(spark, data_dir, "documents"), with_text=False)
    return out.select("doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")
