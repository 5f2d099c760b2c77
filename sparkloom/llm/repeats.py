"""Remove long passages that occur elsewhere.

Texts are sequences of symbols, words or bytes. Every window of a fixed
length belongs to an anchor, the smallest hash of its short grams, so equal
windows meet at equal anchors wherever they stand. Neighbouring windows with
one anchor form a run. Only runs whose anchor occurs again are looked at, each
distinct one once, however often it is copied. Where runs with one anchor
differ, they are dealt to shards by anchor, and a suffix structure finds the
windows they share. Where an anchor's runs would overfill a shard, they are cut
into parts and dealt by longer stretches that their windows must have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.llm.common import arrow_portions, store, text_or_empty

PORTION = 1 << 22  # bytes of text that a task turns into rows at once
_RUN = "anchor long, content long, times long, doc long, n int, lo int, symbols binary"
_PART = _RUN + ", core long, part long"
_SEARCHED = ("content", "times", "doc", "n", "lo", "symbols")

_FACTORS = [np.uint64(x | 1) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                                       0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]
_PLACE = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class Alphabet:
    """How a text becomes symbols and is put together again."""
    window: int
    gram: int  # symbols hashed for an anchor
    of_bytes: bool

    def pieces(self, text: bytes):
        return text if self.of_bytes else text.split()

    def symbols(self, pieces) -> np.ndarray:
        if self.of_bytes:
            return np.frombuffer(pieces, np.uint8)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))

    def joined(self, pieces, keep: np.ndarray) -> bytes:
        if self.of_bytes:
            return np.frombuffer(pieces, np.uint8)[keep].tobytes()
        return b" ".join(pieces if keep.all() else [pieces[i] for i in np.flatnonzero(keep)])


def gram_hashes(s: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` symbols from each place on; eight bytes are taken at once."""
    step = 8 if s.dtype == np.uint8 else 1
    n = len(s) - gram + 1
    wide = np.ndarray((len(s) - 7,), "<u8", np.ascontiguousarray(s).data, 0, (1,)) if step == 8 else s
    out = np.zeros(n, np.uint64)
    for k in range(gram // step):
        out += wide[k * step:k * step + n] * _FACTORS[k]
        out ^= out >> np.uint64(29)
    return out * _FACTORS[0]


def runs_of(s: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, counts, anchors)`` of the runs of windows of ``s``."""
    windows = len(s) - window + 1
    if windows < 1:
        return (np.empty(0, np.int64),) * 3
    g = gram_hashes(s, gram)
    # The place in the low bits finds the smallest hash, the first of equal ones, with plain minima.
    low = (g & ~_PLACE) | (np.arange(len(g), dtype=np.uint64) & _PLACE)
    width, span = window - gram + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:windows], low[width - span:width - span + windows])
    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    at = starts + (((low[starts] & _PLACE).astype(np.int64) - starts) & int(_PLACE))
    return starts, np.diff(np.append(starts, windows)), g[at].astype(np.int64)


def _texts(b: pa.RecordBatch) -> list[bytes]:
    return b.column("text").cast(pa.binary()).to_pylist()


def _digests(parts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts)).astype(np.int64)


def _find_runs(kind: Alphabet):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in arrow_portions(batches, PORTION):
            found, sizes, content = [], [], []
            for text in _texts(b):
                s = kind.symbols(kind.pieces(text))
                runs = runs_of(s, kind.window, kind.gram)
                found.append(runs)
                sizes.append(len(runs[0]))
                data, wide = s.tobytes(), s.itemsize
                ends = (runs[0] + runs[1] + (kind.window - 1)) * wide
                content += [data[i:j] for i, j in zip((runs[0] * wide).tolist(), ends.tolist())]
            of = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            start, n, anchor = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [b.column("row_key").take(of), b.column("doc").take(of), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
                 pa.array(anchor), pa.array(_digests(content))], ["row_key", "doc", "start", "n", "anchor", "content"])

    return run


def _cut_runs(kind: Alphabet):
    """The symbols of each text's wanted runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in arrow_portions(batches, PORTION):
            wanted = b.column("wanted")
            runs = wanted.flatten()
            column = dict(zip((f.name for f in runs.type), runs.flatten()))
            start = column["start"].to_numpy().astype(np.int64)
            end = start + column["n"].to_numpy() + kind.window - 1
            stops = np.cumsum(wanted.value_lengths().to_numpy()).tolist()
            symbols, at = [], 0
            for text, stop in zip(_texts(b), stops):
                s = kind.symbols(kind.pieces(text))
                data, wide = s.tobytes(), s.itemsize
                symbols += [data[i:j] for i, j in zip((start[at:stop] * wide).tolist(), (end[at:stop] * wide).tolist())]
                at = stop
            names = ["crowded", "anchor", "content", "times", "doc", "n"]
            yield pa.RecordBatch.from_arrays([*[column[c] for c in names], pa.array(np.zeros(len(start), np.int32)), pa.array(symbols, pa.binary())],
                                             [*names, "lo", "symbols"])

    return run


def _split_runs(kind: Alphabet, width: int):
    """Cut runs where the distance from a window's start to its anchor passes a multiple of ``width``.

    Windows of one part have some symbols in common, the part's core. Equal
    windows are as far from their anchors and so have equal cores.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            of, lo, n, core, symbols = [], [], [], [], []
            rows = zip(b.column("symbols").to_pylist(), b.column("anchor").to_pylist(), b.column("lo").to_pylist(), b.column("n").to_pylist())
            for row, (data, anchor, first, windows) in enumerate(rows):
                s = np.frombuffer(data, np.uint8 if kind.of_bytes else np.uint64)
                wide = s.itemsize
                far = int(np.argmax(gram_hashes(s, kind.gram).astype(np.int64) == anchor))  # from the first window to the anchor
                for part in range((far - windows + 1) // width, far // width + 1):
                    near, most = part * width, min((part + 1) * width - 1, kind.window - kind.gram)
                    i, j = max(0, far - most), min(windows - 1, far - near)
                    of.append(row)
                    lo.append(first + i)
                    n.append(j - i + 1)
                    core.append(b"%d " % part + data[(far - near) * wide:(far - most + kind.window) * wide])
                    symbols.append(data[i * wide:(j + kind.window) * wide])
            at = pa.array(of, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*[b.column(c).take(at) for c in ("anchor", "content", "times", "doc")], pa.array(n, pa.int32()), pa.array(lo, pa.int32()),
                 pa.array(symbols, pa.binary()), pa.array(_digests(core)), pa.array(_digests(symbols))],
                ["anchor", "content", "times", "doc", "n", "lo", "symbols", "core", "part"])

    return run


def _split_crowded(runs: DataFrame, kind: Alphabet, shard_symbols: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split the runs of crowded anchors until those with one core fit a shard or are all equal.

    Returns the parts to search, by core, and the repeated stretches already
    known. A passage in many texts leaves only the parts at its two ends to be
    split again, so the rows follow the number of runs, not of windows. Parts
    of one window are equal when their cores are.
    """
    search, known, width = [], [], kind.window - kind.gram + 1
    while width > 1 and not runs.isEmpty():
        width = -(-width // 4)
        parts = store(runs.mapInArrow(_split_runs(kind, width), _PART), "run-parts")
        cores = parts.groupBy("core").agg(F.sum("times").alias("k"), F.min("doc").alias("first"), (F.min("part") != F.max("part")).alias("mixed"),
                                          F.sum(F.col("n") + kind.window - 1).alias("symbols_in_all")).where("k > 1")
        parts = store(parts.join(cores, "core"), "repeated-parts")
        known.append(parts.where("not mixed").select("content", "lo", (F.col("lo") + F.col("n") - 1).alias("hi"), "first"))
        fits = F.col("symbols_in_all") <= shard_symbols
        search.append(parts.where(F.col("mixed") & fits).select(F.col("core").alias("anchor"), *_SEARCHED))
        runs = parts.where(F.col("mixed") & ~fits)
    return search, known


Search = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def _search_shard(kind: Alphabet, classes: Search):
    """Stretches of each run's windows with the number of times they occur and the first document that has them."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        s = np.frombuffer(b"".join(rows["symbols"]), np.uint8 if kind.of_bytes else np.uint64)
        n = rows["n"].to_numpy(np.int64)
        ends = np.cumsum(n + kind.window - 1)
        of = np.repeat(np.arange(len(rows)), n)
        offset = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        starts = (ends - n - kind.window + 1)[of] + offset
        group = classes(s, starts, ends, kind.window)
        times = np.zeros(group.max() + 1, np.int64)
        np.add.at(times, group, rows["times"].to_numpy(np.int64)[of])
        first = np.full(len(times), np.iinfo(np.int64).max)
        np.minimum.at(first, group, rows["doc"].to_numpy(np.int64)[of])
        times, first = np.minimum(times, 2)[group], first[group]
        new = np.flatnonzero((offset == 0) | np.concatenate([[True], (times[1:] != times[:-1]) | (first[1:] != first[:-1])]))
        last = np.append(new[1:], len(of)) - 1
        found = times[new] > 1
        new, last = new[found], last[found]
        base = rows["lo"].to_numpy(np.int64)[of[new]]
        return pd.DataFrame({"content": rows["content"].to_numpy(np.int64)[of[new]], "lo": base + offset[new], "hi": base + offset[last],
                             "first": first[new]})

    return run


def _rewrite(kind: Alphabet, with_text: bool):
    """Digest of each text after its repeated windows are taken out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in arrow_portions(batches, PORTION):
            spans = b.column("spans")
            lo, hi = (x.to_numpy() for x in spans.flatten().flatten())
            stops = np.cumsum(pc.fill_null(spans.value_lengths(), 0).to_numpy()).tolist()
            out, at = [], 0
            for text, stop in zip(_texts(b), stops):
                pieces = kind.pieces(text)
                edge = np.zeros(len(pieces) + 1, np.int64)
                np.add.at(edge, lo[at:stop], 1)
                np.add.at(edge, hi[at:stop], -1)
                gone = np.cumsum(edge)[:-1] > 0
                kept = kind.joined(pieces, ~gone)
                cuts = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                out.append((len(pieces), int(gone.sum()), cuts, hashlib.sha256(kept).hexdigest(), *[kept.decode("utf-8", "replace")] * with_text))
                at = stop
            names = ["n_symbols", "n_removed", "n_spans", "kept_sha256", *["kept"] * with_text]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *map(pa.array, zip(*out))], ["doc_id", *names])

    return run


def remove_repeats(docs: DataFrame, kind: Alphabet, classes: Search, keep_first: bool, with_text: bool = True,
                   shard_symbols: int = 250_000) -> DataFrame:
    """``(doc_id, n_symbols, n_removed, n_spans, kept_sha256, kept)`` for every row of ``docs``.

    A symbol goes when a repeated window covers it. With ``keep_first`` a
    window counts as repeated only if a document with a smaller id has it;
    otherwise any other occurrence does, also in the same text. Windows are
    judged on the input. A NULL text is empty; a row without an id comes after
    all others; repeated rows are separate documents with one id.

    ``classes`` numbers the windows of a shard so that equal ones get equal
    numbers. A shard holds about ``shard_symbols`` symbols, and no anchor brings
    more than that to one.
    """
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                       F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), text_or_empty("text").alias("text"))
    runs = store(docs.select("row_key", "doc", "text").mapInArrow(
        _find_runs(kind), "row_key long, doc long, start int, n int, anchor long, content long"), "window-runs")
    # Copies are counted before anchors are looked at, so a passage in a third of all texts is one row there.
    distinct = store(runs.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "row_key", "start", "n")).alias("at"))
                     .select("anchor", "content", "times", "at.*"), "distinct-runs")
    symbols = F.sum(F.col("n") + kind.window - 1)
    anchors = (distinct.groupBy("anchor").agg(F.sum("times").alias("k"), (F.count(F.lit(1)) > 1).alias("mixed"), symbols.alias("symbols"))
               .where("k > 1").select("anchor", "mixed", (F.col("mixed") & (F.col("symbols") > shard_symbols)).alias("crowded")))
    distinct = store(distinct.join(anchors, "anchor"), "repeated-anchors")
    wanted = distinct.where("mixed").groupBy("row_key").agg(
        F.collect_list(F.struct("crowded", "anchor", "content", "times", "doc", "n", "start")).alias("wanted"))
    cut = store(docs.select("row_key", "text").dropDuplicates(["row_key"]).join(wanted, "row_key").select("text", "wanted")
                .mapInArrow(_cut_runs(kind), "crowded boolean, " + _RUN), "cut-runs")
    split, known = _split_crowded(cut.where("crowded").drop("crowded"), kind, shard_symbols)
    search = reduce(DataFrame.unionByName, split, cut.where("not crowded").select("anchor", *_SEARCHED))
    total = search.agg(F.coalesce(symbols, F.lit(0))).first()[0]
    found = store(search.groupBy(F.pmod("anchor", F.lit(total // shard_symbols + 1))).applyInPandas(
        _search_shard(kind, classes), "content long, lo long, hi long, first long"), "repeated-windows")
    # Runs that all have one content share no window with any other: each of their windows occurs as often as they do.
    known.append(distinct.where("not mixed").select("content", F.lit(0).alias("lo"), (F.col("n") - 1).alias("hi"), F.col("doc").alias("first")))
    found = reduce(DataFrame.unionByName, known, found)
    spans = (runs.join(found, "content").where(F.col("first") < F.col("doc") if keep_first else F.lit(True))
             .groupBy("row_key").agg(F.collect_set(F.struct(
                 (F.col("start") + F.col("lo")).alias("lo"), (F.col("start") + F.col("hi") + kind.window).alias("hi"))).alias("spans")))
    return docs.join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _rewrite(kind, with_text), "doc_id long, n_symbols long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * with_text)
