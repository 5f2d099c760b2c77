"""Find stretches of words that repeat with a period, and collapse them.

A text is compared with itself along diagonals: on the diagonal of lag d every
word meets the one d words before it. Only diagonals that an earlier occurrence
opens are followed. Each keeps its place from the first match to the first
word that differs; there it closes, its match length is known, and if it is long
enough the run is emitted at once.

A run of period q matches at least q words, so lags from g to 2g are opened by
equal sequences of g words only, for g doubling from half the shortest run.
There are at most a constant number of such openings a word, so even a text
of one repeated word costs no more than its length times a logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.llm.common import arrow_portions, text_or_empty

PORTION = 4_000_000  # bytes of text looked at together; a longer text is looked at alone
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def extend(names: np.ndarray, by: int) -> np.ndarray:
    """Name longer sequences: from names of k words at each place to those of k + ``by``, for ``by`` <= k.

    Equal sequences get equal names. Those that pass the end have names of their own.
    """
    if len(names) <= by:
        return np.arange(len(names))
    pairs = np.unique(names[:-by] * (names.max() + 1) + names[by:], return_inverse=True)[1]
    return np.concatenate([pairs, pairs.max() + 1 + np.arange(by)])


def meetings(names: np.ndarray, beside: np.ndarray, nearest: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """``(lag, place)`` of all pairs of places with equal names, different ``beside`` and ``nearest`` <= lag < ``end``.

    ``beside`` is the word before or after each named sequence, so these are
    the places where a diagonal opens or closes. Sorted by lag and place.
    """
    order = np.argsort(names, kind="stable")
    name, word = names[order], beside[order]
    new_name = np.concatenate([[True], name[1:] != name[:-1]])
    places = np.arange(len(order))
    first = np.maximum.accumulate(np.where(new_name, places, 0))
    block = np.maximum.accumulate(np.where(new_name | np.concatenate([[True], word[1:] != word[:-1]]), places, 0))
    now = np.flatnonzero(first < places)
    ordered = name * len(order) + order
    other = np.searchsorted(ordered, ordered[now] - nearest, side="right") - 1  # the latest occurrence that is far enough
    lags, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while True:
        inside = other >= first[now]
        now, other = now[inside], other[inside]
        if not len(now):
            break
        other = np.where(word[other] == word[now], block[other] - 1, other)  # a block with the same word beside it holds no end
        inside = other >= first[now]
        now, other = now[inside], other[inside]
        lag = order[now] - order[other]
        inside = lag < end
        now, other = now[inside], other[inside]
        lags.append(lag[inside])
        found.append(order[now])
        other = other - 1
    lag, place = np.concatenate(lags), np.concatenate(found)
    order = np.lexsort((place, lag))
    return lag[order], place[order]


def word_runs(numbers: np.ndarray, min_length: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of the runs of a sequence of numbered words, by start and period.

    Texts may follow each other, each closed by a number found nowhere else; no run passes it.
    """
    size, known = 1, numbers.astype(np.int64)
    shortest = max(1, (min_length + 1) // 2)
    while size < shortest:
        by = min(size, shortest - size)
        known, size = extend(known, by), size + by
    words, at = numbers.astype(np.int64), np.arange(len(numbers))
    alone = np.bincount(words, minlength=len(words)) == 1
    out = []
    nearest = 1
    while len(known) >= 2 * size:
        before = np.concatenate([[-1], words[:-1]])
        after = np.concatenate([words[size:], np.full(min(size, len(words)), -1)])
        lag, opened = meetings(known, before, nearest, 2 * size)
        _, closed = meetings(known, after, nearest, 2 * size)
        matched = closed - opened + size
        good = (matched >= lag) & (matched + lag >= min_length)
        out.append(np.stack([at[opened[good]] - lag[good], matched[good] + lag[good], lag[good]]))
        # Only texts in which a sequence of this size occurs again can hold longer periods.
        text = np.concatenate([[0], np.cumsum(alone[words])[:-1]])
        order = np.lexsort((known, text))
        again = (known[order][1:] == known[order][:-1]) & (text[order][1:] == text[order][:-1])
        stays = np.isin(text, text[order][1:][again])
        known, words, at = known[stays], words[stays], at[stays]
        known, nearest, size = extend(known, size) if len(known) else known, 2 * size, 2 * size
    start, length, period = np.concatenate(out, axis=1) if out else np.empty((3, 0), np.int64)
    order = np.lexsort((period, length, start))  # a multiple of a run's period gives the same stretch
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _find(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in arrow_portions(batches, PORTION):
            texts = [t.split() for t in b.column("text").cast(pa.binary()).to_pylist()]
            sizes = np.array([len(t) for t in texts])
            begins = np.concatenate([[0], np.cumsum(sizes + 1)])
            # A word's number is the place where it is first seen; the end of a text is a word of its own.
            known: dict = {}
            numbers = np.fromiter(map(known.setdefault, chain.from_iterable((*t, i) for i, t in enumerate(texts)), count()), np.int64, begins[-1])
            start, length, period = word_runs(numbers, min_length)
            edge = np.zeros(begins[-1] + 1, np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, start + length, -1)
            gone = np.cumsum(edge) > 0
            offsets = np.searchsorted(start, begins)
            kept = [b" ".join(t if i == j else [w for w, g in zip(t, gone[a:]) if not g])
                    for t, a, i, j in zip(texts, begins, offsets, offsets[1:])]
            start = start - begins[np.searchsorted(begins, start, side="right") - 1]
            runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(x, pa.int64()) for x in (start, length, period)], fields=list(_RUN)))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(sizes, pa.int64()), runs, pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "runs", "collapsed"])

    return run


def find_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row of ``docs``, which has ``doc_id`` and ``text``.

    A run is a stretch of at least ``min_length`` words, and at least two
    periods, in which words one period apart are equal and which can't be made
    longer; its period is the smallest there is. ``runs`` lists each one's
    ``start``, ``length`` and ``period`` in words, by start, then period.
    ``collapsed`` is the text with only the first period of every run, its
    words joined by single spaces.

    An empty or NULL text has no runs. Repeated rows and rows without an id are
    treated as any other; further columns are left out. Work follows a text's
    length, whatever repeats in it, and no rows are exchanged.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(
        _find(min_length), f"doc_id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shorter
    period; without a run its columns are NULL. ``exponent_milli`` is how often
    the period fits, in thousandths. ``runs_sha256`` is of one line
    ``start,length,period`` for each run, so two versions of a corpus can be
    compared without their texts.
    """
    key = lambda r: F.struct(-r["length"], r["start"], r["period"])
    longest = F.array_min(F.transform("runs", key))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    length, period = -longest["col1"], longest["period"]
    return find_runs(docs, min_length).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest["start"].alias("start"), length.alias("length"), period.alias("period"),
        F.floor(F.lit(1000) * length / period).alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
