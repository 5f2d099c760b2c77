"""Near copies against all pairs, on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sparkloom.llm.odd_sketches import _numbers, bits_apart, connect, fold, group_copies, samples
from sparkloom.llm.shingle_join import shingle_set


def brute_force(rows: list[tuple], percent: int = 85) -> set[tuple]:
    sets = [set(shingle_set(t).tolist()) for _, t in rows]
    group = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {(i, len(s), g, i == g) for (i, _), s, g in zip(rows, sets, group)}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("aeioustn") for _ in range(5))
    out = []
    for size in (12, 60, 150, 400):
        base = [word() for _ in range(size)]
        for edits in range(0, max(2, size // 12)):
            for _ in range(3):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = word()
                out.append(" ".join(copy[:size - rng.choice([0, 0, edits])]))
    out += ["", None, " \t", "one two", "ONE  two", out[5].upper(), "x " * 500, "x " * 400]
    rng.shuffle(out)
    return list(enumerate(out, 10))


def test_groups_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(*r, 1, "s") for r in texts], "doc_id long, text string, n int, set_id string").repartition(5)
    assert {tuple(r) for r in group_copies(docs).collect()} == brute_force(texts)


def test_large_groups_are_compared_in_blocks_without_loss(spark, texts):
    sets = [s for s in {shingle_set(t).tobytes(): shingle_set(t) for _, t in texts}.values() if len(s)]
    around = spark.createDataFrame([(0, i) for i in range(len(sets))], "leader long, set_id long")
    rows = [(i, b.tobytes(), s.tobytes()) for i, (s, b) in enumerate(zip(sets, fold(samples(sets))))]
    whole = spark.createDataFrame(rows, "set_id long, sketch binary, shingles binary")

    def parts(block: int) -> list[int]:
        group = list(range(len(sets)))
        for a, b in connect(around, whole, 85, block).collect():
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
        return [group.index(g) for g in group]

    assert parts(10) == parts(1000)


def test_bitmaps_estimate_high_similarities():
    for share in (0.7, 0.85, 0.95):
        bits = []
        for i in range(100):
            keys = _numbers(2000, 10_000 * i + int(share * 100) * 3_000_000)
            same = int(1000 * 2 * share / (1 + share))
            a, b = fold(samples([keys[:1000], keys[1000 - same:2000 - same]]))
            bits.append(int(np.bitwise_count(a ^ b).sum()))
        assert abs(np.mean(bits) - bits_apart(share)) < 0.06 * bits_apart(share) + 1


def test_rows_without_ids_and_repeated_rows(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (2, text), (None, "alone"), (None, None)], "doc_id long, text string").repartition(4)
    got = sorted(map(str, (tuple(r) for r in group_copies(docs).collect())))
    assert got == sorted(map(str, [(None, 3, 2, False), (4, 3, 2, False), (4, 3, 2, False), (2, 3, 2, True), (None, 1, None, True), (None, 0, None, True)]))


def test_empty_table(spark):
    assert group_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
