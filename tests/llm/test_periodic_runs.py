"""Periodic runs against a search of every start and period, on words made up for these tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from sparkloom.llm.periodic_runs import find_runs, run_report, word_runs


def brute_force(words: list, min_length: int) -> list[tuple[int, int, int]]:
    best: dict = {}
    n = len(words)
    for q in range(1, n // 2 + 1):
        i = q
        while i < n:
            j = i
            while j < n and words[j] == words[j - q]:
                j += 1
            if j - i >= q and j - i + q >= min_length:
                best.setdefault((i - q, j - i + q), q)
            i = max(j, i) + 1
    return sorted(((s, length, q) for (s, length), q in best.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_match_brute_force(min_length):
    rng = random.Random(min_length)
    for _ in range(400):
        kinds = rng.randint(1, 4)
        words = [rng.randrange(kinds) for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):  # repeat a piece of it
            if words:
                a = rng.randrange(len(words))
                words[a:a] = words[a:a + rng.randint(1, 12)] * rng.randint(1, 5)
        got = word_runs(np.array(words + [len(words) + 5], np.int64), min_length)
        assert list(zip(*(x.tolist() for x in got))) == brute_force(words, min_length), words


def test_many_texts_at_once_match_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for i in range(60):
        piece = [rng.choice("ab") for _ in range(rng.randint(1, 9))]
        texts.append(" ".join(rng.choice("abcd") for _ in range(rng.randint(0, 30))) + " \t" + "  ".join(piece * rng.randint(1, 6)) + "\n")
    texts += [None, "", " \x0b", "same " * 3000, "Same same " * 20, "é " * 12]
    rows = list(enumerate(texts)) + [(None, "x y " * 8), (3, texts[3])]
    got = find_runs(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    want = []
    for i, t in rows:
        words = (t or "").encode().split()
        runs = brute_force(words, 12)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        want.append((i, len(words), runs, b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=key) == sorted(want, key=key)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "end " + "x " * 12), (2, "no run here"), (3, None)], "doc_id long, text string")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert {tuple(r) for r in run_report(docs).collect()} == {
        (1, 2, 0, 12, 2, 6000, sha("0,12,2\n13,12,1\n"), sha("a b end x")),
        (2, 0, None, None, None, None, sha(""), sha("no run here")), (3, 0, None, None, None, None, sha(""), sha(""))}


def test_a_long_text_of_long_runs_is_quick():
    words = np.array(([1] * 2000 + [2]) * 100 + [3] * 100_000 + [7], np.int64)
    start, length, period = word_runs(words)
    assert (0, 200_100, 2001) in set(zip(start.tolist(), length.tolist(), period.tolist())) and len(start) == 102


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string, runs int")).count() == 0
