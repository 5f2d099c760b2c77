"""Score texts with a probabilistic suffix tree.

The tree predicts a text letter by letter (bytes of the words, A-Z in lower
case, one space after each word and an end mark) from the longest context it
knows. A context stays in the tree only if it is frequent and what follows it
diverges from what follows its one shorter suffix. Distributions are smoothed
towards the shorter context's, so every text has a probability.

The tree grows with the texts: how often a context must occur doesn't depend on
how many there are. Contexts that end in the same letters form a branch, and
each branch is grown in one place, where it also answers for every portion of
the texts what follows the contexts found there. No process holds the whole tree.

The chance of all sequences of words sums to one, so a text's score can be
compared with that of a model of single words, which is given beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm.common import portions, text_or_empty
from sparkloom.session import shuffle_partitions
from sparkloom.sources.tables import read_table

DEPTH = 7  # letters of context; with the next one they fill the eight bytes of a key
NEAR = 4  # letters of context that name a branch; shorter contexts are the trunk
PORTION = 6_000_000  # letters read at once
END = 1  # the end mark; control characters in a text keep their own meaning only up to this clash
Levels = list[tuple[np.ndarray, np.ndarray]]


def contexts(stream: bytes, ends: np.ndarray) -> np.ndarray:
    """For each letter a number of eight bytes: the seven before it, oldest first, then itself.

    Places before a text's start are zero bytes.
    """
    data = np.frombuffer(bytes(DEPTH) + stream, np.uint8)
    key = np.ndarray((len(stream),), ">u8", data.data, 0, (1,)).astype(np.uint64)
    for k in range(DEPTH):  # hide the end of the text before
        at = np.concatenate([[0], ends[:-1]]) + k
        at = at[at < ends]
        key[at] &= np.uint64((1 << (8 * (k + 1))) - 1)
    return key


def _split(batch: pd.DataFrame) -> list[list[bytes]]:
    return [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in batch["text"]]


def _joined(texts: list[list[bytes]]) -> tuple[bytes, np.ndarray]:
    """The letters of all texts (every word and a space, then the end mark) and where each text ends."""
    streams = [b" ".join([*words, bytes([END])]) for words in texts]
    return b"".join(streams), np.cumsum([len(s) for s in streams])


class _Ids(dict):
    """Each word's hash, reckoned when the word is first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def _word_ids(texts: list[list[bytes]]) -> np.ndarray:
    return np.fromiter(map(_Ids().__getitem__, chain.from_iterable(texts)), np.uint64)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The values in order, each once. Sorting beats ``np.unique`` here, which hashes them first."""
    values, first = np.sort(values), np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def _low(letters: int) -> np.uint64:
    return np.uint64((1 << (8 * letters)) - 1)


def _packed(numbers: np.ndarray, level: int = 1) -> bytes:
    """Numbers as compressed bytes, the first byte of each, then the second and so on."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.Codec("zstd", compression_level=level).compress(planes, asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _rounded(logs: np.ndarray) -> np.ndarray:
    """Logarithms to 16 binary digits, a relative error under 1e-5: the digits beyond are noise that doesn't pack."""
    return ((logs.astype(np.float32).view(np.uint32) + np.uint32(128)) & np.uint32(0xFFFFFF00)).view(np.float32)


def grow(levels: Levels, keys: np.ndarray, n: np.ndarray, lengths: range, min_count: int = 2, min_bits: float = 0.25, backing: float = 4.0) -> Levels:
    """``levels`` and those of ``lengths``: sorted keys (context, next letter) and their log10 probabilities.

    ``n`` is how often each of ``keys`` occurs. A context stays if it occurs
    ``min_count`` times and if knowing it saves ``min_bits`` bits over all texts
    against its suffix, which must be in the tree too. ``backing`` is the weight
    of the shorter context's distribution in each one's.
    """
    levels = list(levels)
    for length in lengths:
        part, at = np.unique(keys & _low(length + 1), return_inverse=True)
        count = np.bincount(at, n, len(part))
        owner = np.unique(part >> np.uint64(8), return_inverse=True)[1]
        all_n = np.bincount(owner, count)[owner] if len(part) else count
        keep, shorter = all_n >= min_count, np.full(len(part), -np.log10(256.0))
        if length and len(levels[-1][0]):  # what follows a context follows its suffix too
            known, p = levels[-1]
            suffix = part & _low(length)
            up = np.minimum(np.searchsorted(known, suffix), len(known) - 1)
            keep, shorter = keep & (known[up] == suffix), p[up]
        elif length:
            keep = np.zeros(len(part), bool)
        part, count, all_n, shorter = part[keep], count[keep], all_n[keep], shorter[keep]
        p = (count + backing * 10 ** shorter) / (all_n + backing)
        if length and len(part):
            owner = np.unique(part >> np.uint64(8), return_inverse=True)[1]
            keep = (np.bincount(owner, count * (np.log2(count / all_n) - shorter * np.log2(10))) >= min_bits)[owner]
            part, p, all_n = part[keep], p[keep], all_n[keep]
        # The context alone, marked by a next letter of zero, holds the weight of what never followed it.
        own, first = np.unique(part >> np.uint64(8), return_index=True)
        part = np.concatenate([part, own << np.uint64(8)])
        p = np.concatenate([np.log10(p), np.log10(backing / (all_n[first] + backing))])
        order = np.argsort(part, kind="stable")
        levels.append((part[order], p[order]))
    return levels


def predict(levels: list[tuple[np.ndarray, np.ndarray]], keys: np.ndarray) -> np.ndarray:
    """log10 of the probability of each key's last letter after its longest context in the tree."""
    out = np.full(len(keys), -np.log10(256.0))
    rest = np.arange(len(keys))  # keys whose context is in the tree so far
    for length, (known, p) in enumerate(levels):
        if not len(known):
            break
        part = keys[rest] if length == DEPTH else keys[rest] & np.uint64((1 << (8 * (length + 1))) - 1)
        up = np.minimum(np.searchsorted(known, part & ~np.uint64(255)), len(known) - 1)
        inside = known[up] == part & ~np.uint64(255)
        rest, part, up = rest[inside], part[inside], up[inside]
        at = np.minimum(np.searchsorted(known, part), len(known) - 1)
        out[rest] = np.where(known[at] == part, p[at], out[rest] + p[up])
    return out


def _count_trunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in portions(batches, PORTION):
        keys, n = np.unique((contexts(*_joined(_split(b))) & _low(NEAR)).astype(np.uint32), return_counts=True)
        yield pd.DataFrame({"key": keys.astype(np.int64), "n": n})


def _near_first(keys: np.ndarray) -> np.ndarray:
    """Keys with the branch's letters in front: in this order neighbours share their first bytes, so they pack well."""
    far = np.uint64(8 * (NEAR + 1))
    return (((keys >> np.uint64(8)) & _low(NEAR)) << np.uint64(8 * (DEPTH - NEAR + 1))) | ((keys >> far) << np.uint64(8)) | (keys & _low(1))


def _near_last(keys: np.ndarray) -> np.ndarray:
    """Undo ``_near_first``."""
    near = np.uint64(8 * (DEPTH - NEAR + 1))
    return (((keys >> np.uint64(8)) & _low(DEPTH - NEAR)) << np.uint64(8 * (NEAR + 1))) | ((keys >> near) << np.uint64(8)) | (keys & _low(1))


def _steps(keys: np.ndarray) -> np.ndarray:
    return np.diff(keys, prepend=np.uint64(0))


def _from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _branch(keys: np.ndarray, branches: int) -> np.ndarray:
    """The branch of each key that ``_near_first`` gave."""
    near = keys >> np.uint64(8 * (DEPTH - NEAR + 1))
    return ((near * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(branches)


def _dealt(keys: np.ndarray, branch: np.ndarray, branches: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts keys of one branch together, and where each branch begins and ends."""
    order = np.argsort(branch.astype(np.uint16), kind="stable")
    return order, np.searchsorted(branch[order], np.arange(branches + 1, dtype=np.uint64))


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each portion of the texts, named by its place and content."""
    for i, b in enumerate(portions(batches, PORTION)):
        stream, ends = _joined(_split(b))
        name = xxhash.xxh3_64_intdigest(np.array([TaskContext.get().partitionId(), i, xxhash.xxh3_64_intdigest(stream)], np.uint64).tobytes()) >> 1
        yield pd.DataFrame({"portion": [name], "stream": [_packed(np.frombuffer(stream, np.uint8), 9)], "ends": [_packed(ends.astype(np.int64))],
                            "doc_ids": [b["doc_id"].tolist()], "held_out": [b["held_out"].to_numpy(bool).tobytes()]})


def _opened(portion: pd.Series) -> tuple[bytes, np.ndarray, list[list[bytes]], np.ndarray]:
    """A portion's letters, where its texts end, their words, and which are held out."""
    stream, ends = _unpacked(portion["stream"], np.uint8).tobytes(), _unpacked(portion["ends"], np.int64)
    words = [stream[a:b - 1].split() for a, b in zip([0, *ends[:-1]], ends)]
    return stream, ends, words, np.frombuffer(portion["held_out"], bool)


def _ask(branches: int):
    """Send a portion's distinct keys and words to their branches, with their counts in training texts."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        stream, ends, words, held_out = _opened(rows.iloc[0])
        sides = []
        for keys, sizes in ((_near_first(contexts(stream, ends)), np.diff(ends, prepend=0)), (_word_ids(words), np.array([len(w) for w in words]))):
            learned = np.unique(keys[np.repeat(~held_out, sizes)], return_counts=True)
            every = _distinct(keys)
            n = np.zeros(len(every), np.uint32)
            n[np.searchsorted(every, learned[0])] = learned[1]
            order, cuts = _dealt(every, _branch(every, branches) if not sides else every % np.uint64(branches), branches)
            sides.append((every[order], n[order], cuts))
        (keys, n, cuts), (ids, word_n, word_cuts) = sides
        asked = []
        for k in range(branches):
            at, word_at = slice(*cuts[k:k + 2]), slice(*word_cuts[k:k + 2])
            asked.append((k, rows["portion"].iloc[0], _packed(keys[at]), _packed(n[at]), _packed(_steps(ids[word_at])), _packed(word_n[word_at])))
        return pd.DataFrame(asked, columns=["branch", "portion", "keys", "n", "words", "word_n"])

    return run


def _answer(trunk):
    """Grow one branch and return to each portion the log10 probabilities of its keys and the counts of its words."""

    def summed(parts: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate(parts), return_inverse=True)
        return keys, np.bincount(at, np.concatenate(counts), len(keys)), at

    def run(asked: pd.DataFrame) -> pd.DataFrame:
        parts = [_near_last(_unpacked(x, np.uint64)) for x in asked["keys"]]
        keys, n, at = summed(parts, [_unpacked(x, np.uint32) for x in asked["n"]])
        logs = _rounded(predict(grow(trunk.value, keys[n > 0], n[n > 0], range(NEAR, DEPTH + 1)), keys))[at]
        logs = np.split(logs, np.cumsum([len(x) for x in parts])[:-1])
        parts = [_from_steps(x) for x in asked["words"]]
        words, n, at = summed(parts, [_unpacked(x, np.uint32) for x in asked["word_n"]])
        counts = np.split(n.astype(np.int64)[at], np.cumsum([len(x) for x in parts])[:-1])
        distinct, total = int(np.count_nonzero(n)), int(n.sum())
        return pd.DataFrame({"branch": asked["branch"], "portion": asked["portion"], "logs": [_packed(p) for p in logs], "counts": [_packed(c) for c in counts],
                             "distinct": distinct, "total": total})

    return run


def _score(branches: int, ends_learned: int):
    """Put the answers of all branches together and add them up for each text of a portion."""

    def run(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if texts.empty or answers.empty:
            raise ValueError("the texts came in another order when they were read again; store them before they are scored")
        answers = answers.sort_values("branch")
        stream, ends, words, held_out = _opened(texts.iloc[0])
        starts = np.concatenate([[0], ends[:-1]])

        def each(keys: np.ndarray, column: str, kind: type) -> np.ndarray:
            every, at = np.unique(keys, return_inverse=True)
            order, _ = _dealt(every, _branch(every, branches) if column == "logs" else every % np.uint64(branches), branches)
            found = np.empty(len(every), kind)
            found[order] = np.concatenate([_unpacked(x, kind) for x in answers[column]])
            return found[at]

        score = np.add.reduceat(each(_near_first(contexts(stream, ends)), "logs", np.float32).astype(float), starts)
        sizes = np.array([len(w) for w in words])
        n, owner = each(_word_ids(words), "counts", np.int64), np.repeat(np.arange(len(words)), sizes)
        total, kinds = int(answers["total"].sum()) + ends_learned, int(answers["distinct"].sum()) + (ends_learned > 0)
        base = np.bincount(owner, np.log10(n + 0.1), len(words)) + np.log10(ends_learned + 0.1) - (sizes + 1) * np.log10(total + 0.1 * (kinds + 1))
        return pd.DataFrame({"doc_id": texts["doc_ids"].iloc[0], "held_out": held_out, "n_tokens": sizes + 1,
                             "n_known": np.bincount(owner[n > 0], minlength=len(words)) + (ends_learned > 0), "train_tokens": total, "base_score": base, "score": score})

    return run


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    Both models learn from the rows that aren't ``held_out``. Tokens are the
    words and one end of text; ``n_known`` of them occur in training texts.
    ``base_score`` is log10 of the text's probability by single tokens, with
    0.1 added to each count. A NULL text is empty: it has only its end.
    Repeated rows are scored and learned from each; an empty table stays empty.
    Each letter's logarithm is rounded to 16 binary digits before they are added up.
    """
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       text_or_empty("text").alias("text"))
    training = rows.where("not held_out")
    # The trunk has a few letters a context, so the alphabet bounds it, not the number of texts.
    short = training.select("text").mapInPandas(_count_trunk, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    trunk = grow([], short["key"].to_numpy().astype(np.uint64), short["n"].to_numpy().astype(float), range(NEAR))
    branches = max(256, 4 * shuffle_partitions(docs.sparkSession))
    # Both uses of the packed texts read the same shuffle, so the texts travel once.
    texts = rows.mapInPandas(_pack, "portion long, stream binary, ends binary, doc_ids array<string>, held_out binary").groupBy("portion")
    asked = texts.applyInPandas(_ask(branches), "branch long, portion long, keys binary, n binary, words binary, word_n binary")
    answers = asked.groupBy("branch").applyInPandas(
        _answer(docs.sparkSession.sparkContext.broadcast(trunk)), "branch long, portion long, logs binary, counts binary, distinct long, total long")
    scored = texts.cogroup(answers.groupBy("portion")).applyInPandas(
        _score(branches, training.count()),
        "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, having learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(read_table(spark, data_dir, "documents"), held_out)
