"""Remove passages that an earlier document has, by searching compressed indexes.

Each shard's word sequences become an FM-index: the Burrows-Wheeler transform,
kept as a wavelet matrix of bit planes. Documents are matched against it word
by word from the right; the range of suffixes that still match is never empty
as long as the passage occurs, and its members tell which documents have it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm.repeats import Alphabet, remove_repeats
from sparkloom.llm.suffix_array import suffix_order
from sparkloom.sources.tables import read_table


class FMIndex:
    """Counts and locates word sequences in ``s`` (numbers from 1 on)."""

    def __init__(self, s: np.ndarray) -> None:
        end = np.append(s, 0)  # smaller than any word, so its suffix is the first
        self.suffixes = np.append(len(s), suffix_order(s))
        column = end[self.suffixes - 1]
        self.bits = max(1, int(s.max()).bit_length())
        self.first = np.searchsorted(np.sort(end), np.arange(int(s.max()) + 2))
        self.planes, self.zeros = [], []
        words = np.arange(int(s.max()) + 1)
        origin = np.zeros(len(words), np.int64)  # where each word's occurrences begin after the last partition
        for bit in reversed(range(self.bits)):  # stable partition by one bit after the other
            one = (column >> bit) & 1
            self.planes.append(np.append(0, np.cumsum(one, dtype=np.int32)).astype(np.int32))
            self.zeros.append(len(column) - int(one.sum()))
            column = np.concatenate([column[one == 0], column[one == 1]])
            ranks = self.planes[-1][origin]
            origin = np.where((words >> bit) & 1, self.zeros[-1] + ranks, origin - ranks)
        self.shift = self.first[:-1] - origin

    def extend(self, word: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that begin with ``word`` and go on as those in ``lo`` to ``hi``."""
        for plane, zeros, bit in zip(self.planes, self.zeros, reversed(range(self.bits))):
            one = ((word >> bit) & 1).astype(bool)
            a, b = plane[lo], plane[hi]
            lo, hi = np.where(one, zeros + a, lo - a), np.where(one, zeros + b, hi - b)
        return lo + self.shift[word], hi + self.shift[word]

    def search(self, s: np.ndarray, stops: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of the ``length`` words before each of ``stops`` in the stream ``s``."""
        lo, hi = np.zeros(len(stops), np.int64), np.full(len(stops), len(self.suffixes), np.int64)
        for k in range(1, length + 1):
            lo, hi = self.extend(s[stops - k], lo, hi)
        return lo, hi


def matching_windows(s: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Number the windows at ``starts`` by the suffix range that backward search gives them."""
    words = np.unique(s, return_inverse=True)[1].astype(np.int64) + 1
    lo, _ = FMIndex(words).search(words, starts + window, window)
    return np.unique(lo, return_inverse=True)[1]


def drop_repeated_passages(docs: DataFrame, length: int = 50, **options) -> DataFrame:
    """Take out every word covered by ``length`` words that a document with a smaller id has too.

    The first document keeps the passage. See ``remove_repeats`` for the
    result and for NULLs, short texts and repeated rows.
    """
    return remove_repeats(docs, Alphabet(length, 8, False), matching_windows, keep_first=True, **options)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-word passages of earlier ones."""
    out = drop_repeated_passages(read_table(spark, data_dir, "documents"), with_text=False)
    return out.select("doc_id", F.col("n_symbols").alias("n_words"), "n_removed", "kept_sha256")
