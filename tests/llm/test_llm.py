"""Text preparation against brute force, on small rows made up for these tests:
copies, edited copies, shared passages, empty, NULL and very short texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkloom.llm import (byte_shards, decontamination, fm_index, host_reputation, quality_rules, shingle_join, site_lines,
                           source_mix, suffix_array, suffix_tree_lm)
from sparkloom.llm.common import count_words
from sparkloom.llm.repeats import Alphabet, remove_repeats

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) + rng.choice("aeiou") for _ in range(n))
    base, passage = text(200), text(70)
    edited = base.split()
    edited[100] = "Changed"
    out = [base, base, " ".join(edited), text(50) + " " + passage + "\n" + text(30), passage + " " + text(90), text(120), "", None, " \t\n",
           "one two", "ONE  two", "same " * 300, base.upper(), text(60) + "é\x0b" + text(60)]
    return [(i, t, None if i % 5 == 4 else f"s{i % 3}") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


def rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, t, _ in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert rows(shingle_join.near_duplicates(docs)) == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_rows_in_separate_partitions_all_stay(spark):
    same = spark.range(0, 2, 1, 2).select(F.lit(1).cast("long").alias("doc_id"), F.lit("one two three four five six").alias("text"))
    assert [tuple(r) for r in shingle_join.near_duplicates(same).collect()] == [(1, 2, 1)] * 2


def _without(pieces, length, repeated):
    gone = np.zeros(len(pieces), bool)
    for i in range(len(pieces) - length + 1):
        if repeated(pieces[i:i + length]):
            gone[i:i + length] = True
    return gone


def test_passages_of_earlier_documents_go(docs, texts):
    words = {i: (t or "").encode().split() for i, t, _ in texts}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    got = rows(fm_index.drop_repeated_passages(docs).drop("kept"))
    for i, w in words.items():
        gone = _without(w, 50, lambda x, i=i: first[tuple(x)] < i)
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        assert (got[i][0], got[i][1], got[i][3]) == (len(w), gone.sum(), hashlib.sha256(kept).hexdigest())


def test_repeated_bytes_go_everywhere(docs, texts):
    data = {i: (t or "").encode() for i, t, _ in texts}
    times = Counter(b[k:k + 400] for b in data.values() for k in range(len(b) - 399))
    got = rows(suffix_array.drop_repeated_bytes(docs).drop("kept"))
    for i, b in data.items():
        gone = _without(b, 400, lambda x: times[x] > 1)
        assert got[i][:2] == (len(b), gone.sum())
        assert got[i][3] == hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()


@pytest.mark.parametrize("drop", [fm_index.drop_repeated_passages, suffix_array.drop_repeated_bytes])
def test_crowded_anchors_are_split_without_loss(docs, drop):
    assert rows(drop(docs, shard_symbols=500)) == rows(drop(docs, shard_symbols=10**9))


def test_no_shard_grows_with_the_texts_around_a_common_passage(spark):
    rng = random.Random(8)
    some = lambda n: " ".join(str(rng.random()) for _ in range(n))
    passage = some(52)
    docs = spark.createDataFrame([(i, f"{some(60)} {passage} {some(60)}") for i in range(60)], "doc_id long, text string")

    def bounded(s, starts, ends, window):
        assert len(s) <= 5_000
        return fm_index.matching_windows(s, starts, ends, window)

    out = remove_repeats(docs, Alphabet(50, 8, False), bounded, keep_first=True, shard_symbols=2_000)
    assert {k: v[1] for k, v in rows(out).items()} == {i: 52 * (i > 0) for i in range(60)}


def test_suffixes_are_sorted():
    rng = np.random.default_rng(3)
    for _ in range(100):
        s = rng.integers(1, rng.integers(2, 6), rng.integers(1, 50))
        assert suffix_array.suffix_order(s).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


def test_shards_are_even_and_slots_have_no_gaps(docs, texts):
    out = byte_shards.shard_by_bytes(docs, F.xxhash64("text"), F.col("doc_id"), F.octet_length(F.coalesce("text", F.lit(""))) + 1, shards=3)
    slots = {}
    for r in out.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_meets_targets_with_two_copies_at_most(docs):
    mixed = source_mix.mix_sources(docs, F.col("source"), F.col("doc_id"), count_words("text")).collect()
    assert all(len(r.mix_shards) <= 2 for r in mixed)
    assert source_mix.fill_targets({"a": 10, "b": 100}, {"a": 3, "b": 1}, 165, 2) == {"a": 20.0, "b": 145.0}


def test_benchmark_item_is_found_whatever_its_case(spark):
    item = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, "before " + item.upper() + " after"), (2, "word1 word2 word3 word4 word5 other"), (3, None), (4, "")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_leaks(docs, bench).collect()] == [(1, 7, 1, 1.0)]


def test_benchmark_item_is_found_with_its_end_replaced(spark):
    item = [f"word{i}" for i in range(300)]
    docs = spark.createDataFrame([(1, " ".join(item[:258] + ["again"] * 42)), (2, " ".join(item[:258] + [f"new{i}" for i in range(42)])),
                                  (3, " ".join(item[:250] + ["again"] * 50))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert rows(decontamination.find_leaks(docs, bench)) == {i: (7, 0, 254 / 338) for i in (1, 2)}


def test_benchmark_item_is_found_with_its_halves_swapped(spark):
    item = [f"word{i}" for i in range(100)]
    other = [f"other{i}" for i in range(300)]
    text = " ".join(other[:130] + item[50:] + item[:50] + other[130:])
    docs = spark.createDataFrame([(1, text), (2, " ".join(other + item[:60]))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert rows(decontamination.find_leaks(docs, bench)) == {1: (7, 130, 92 / 100)}


def test_short_items_are_found_word_for_word(spark):
    docs = spark.createDataFrame([(1, "so the Answer is forty two"), (2, "forty answer two"), (3, "forty TWO"), (4, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "forty two"), (8, "answer is forty two"), (9, "")], "item_id long, text string")
    assert {tuple(r) for r in decontamination.find_leaks(docs, bench).collect()} == {(1, 7, 4, 1.0), (1, 8, 2, 1.0), (3, 7, 0, 1.0)}


def test_leaks_match_a_search_of_all_windows(spark):
    # Texts made up of few words, so that items share shingles with documents in many places.
    rng = random.Random(21)
    word = lambda: rng.choice("abcdefghijklmnopqrst")
    bench = [(i, [word() for _ in range(rng.choice([3, 8, 16, 30]))]) for i in range(12)]
    texts = []
    for d in range(80):
        text = [word() for _ in range(rng.randint(0, 60))]
        piece = list(rng.choice(bench)[1])
        cut = rng.randrange(len(piece))
        piece = piece[cut:] + piece[:cut] if d % 3 == 0 else piece
        if d % 4 == 0:
            piece[rng.randrange(len(piece))] = "new"
        texts.append((d, text[:20] + piece + text[20:]))

    def shingles(w):
        return Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4)))

    want = set()
    for d, w in texts:
        for i, item in bench:
            a, n = shingles(item), len(item)
            for k in range(max(1, len(w) - n + 1)):
                b = shingles(w[k:k + n])
                if n < 5 and w[k:k + n] == item or n >= 5 and 100 * (a & b).total() >= 75 * (a | b).total():
                    want.add((d, i))
    docs = spark.createDataFrame([(d, " ".join(w)) for d, w in texts], "doc_id long, text string").repartition(3)
    got = decontamination.find_leaks(docs, spark.createDataFrame([(i, " ".join(w)) for i, w in bench], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_document_shorter_than_the_item_is_found(spark):
    item = [f"word{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, " ".join(item[:33])), (2, " ".join(item[:29]))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert rows(decontamination.find_leaks(docs, bench)) == {1: (7, 0, 29 / 36)}


def test_only_rows_with_an_item_go_whatever_their_ids(spark):
    item = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(None, item), (None, "clean"), (1, item), (1, "clean too"), (2, None)], "doc_id long, text string")
    kept = decontamination.drop_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(None, "clean"), (1, "clean too"), (2, None)}


def test_statistics_and_limits_without_labels(docs, spark, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()}
    assert {0, 1, 2, 3, 4, 5} <= kept and not kept & {6, 7, 8, 9, 10, 11}


def test_tree_gives_every_text_a_probability(docs):
    out = rows(suffix_tree_lm.score_documents(docs, F.col("doc_id") == 5))
    assert all(np.isfinite(r[5]) and r[5] < 0 for r in out.values()) and len(out) == 14
    assert out[1][5] > out[1][4]  # a text it has learned is likelier than its single words


def test_branches_answer_what_the_whole_tree_predicts(docs, texts):
    split = [[(t or "").encode().lower().split()] for _, t, _ in texts]
    keys = [suffix_tree_lm.contexts(*suffix_tree_lm._joined(t)) for t in split]
    known, n = np.unique(np.concatenate([k for i, k in enumerate(keys) if i != 5]), return_counts=True)
    tree = suffix_tree_lm.grow([], known, n, range(suffix_tree_lm.DEPTH + 1))
    got = rows(suffix_tree_lm.score_documents(docs, F.col("doc_id") == 5))
    assert np.allclose([got[i][5] for i in range(len(keys))], [suffix_tree_lm.predict(tree, k).sum() for k in keys], rtol=1e-5)


def test_scoring_shuffles_the_texts_once(docs):
    scored = suffix_tree_lm.score_documents(docs, F.lit(False))
    assert len(scored.collect()) == 14
    plan = scored._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert re.search(r"ReusedExchange \[[^]]*\bstream#", plan)  # read again, not sent again
    assert len(re.findall(r"\bMapInPandas", plan)) == 1


def test_a_context_stays_however_many_other_texts_there_are(spark):
    rare = "qzxj vkwq jxzk"
    some = spark.createDataFrame([(i, rare) for i in range(9)], "doc_id long, text string")
    many = some.unionByName(spark.range(9, 59).select(F.col("id").alias("doc_id"), F.expr("repeat('tea ate eat ', 10000)").alias("text")))
    score = rows(suffix_tree_lm.score_documents(many, F.col("doc_id") == 0).where("doc_id = 0"))[0][5]
    assert score > -12  # sixteen letters; most are certain from the letters before them


def test_site_lines_and_rules(spark):
    pages = spark.createDataFrame([(i, f"http://A.example.org/en/{i}", f"<nav>Menu</nav><p>text {i}</p>") for i in range(12)] + [(99, None, None)],
                                  "page_id long, url string, html string")
    got = rows(site_lines.drop_site_lines(pages, host_reputation.url_host("url"), site_lines.html_lines("html"))
               .select("page_id", "n_removed", "text"))
    assert got[3] == (1, "text 3") and got[99] == (0, "")
    labels = spark.createDataFrame([], "page_id long, good int")
    verdict = rows(host_reputation.judge_urls(pages, labels).select("page_id", "host", "rule", "verdict"))
    assert verdict[1] == ("a.example.org", "example.org/en/1", "block") and verdict[2][1:] == ("org/", "allow")


def test_a_host_is_blocked_on_the_texts_of_its_pages(spark):
    # Made-up pages: one host of good prose, one of symbols, one page of symbols on a host nobody knows.
    rng = random.Random(9)
    prose = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(60))
    junk = lambda: prose().replace(" ", " # ")
    docs = spark.createDataFrame([(i, junk() if i % 2 else prose()) for i in range(80)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] + [(3, None), (None, 0)], "doc_id long, quality int")
    hosts = ["http://good.net/a"] * 20 + ["http://bad.info/a"] * 20 + ["http://new.dev/a", None]
    pages = spark.createDataFrame([(i, url, f"<p>{junk() if 20 <= i else prose()}</p>") for i, url in enumerate(hosts)],
                                  "page_id long, url string, html string")
    outcomes = host_reputation.page_outcomes(pages, docs, labels)
    assert {i: r[0] for i, r in rows(outcomes).items()} == {i: int(i < 20) for i in range(42)}
    got = rows(host_reputation.judge_urls(pages, outcomes).select("page_id", "rule", "verdict"))
    assert {got[i] for i in range(20)} == {(None, "allow")} and {got[i] for i in range(20, 40)} == {(None, "block")}
    assert len(got) == 42


def test_columns_with_clashing_names_stay(docs, texts):
    names = ["_at", "_piece", "_place", "_key", "_size", "_part", "_plan", "_rank", "_block", "_turn", "_copy"]
    wide = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    sharded = byte_shards.shard_by_bytes(wide, F.xxhash64("text"), F.col("doc_id"), size, shards=3)
    mixed = source_mix.mix_sources(wide, F.col("source"), F.col("doc_id"), count_words("text"))
    for out in (sharded, mixed, source_mix.draw(mixed, F.col("doc_id")), shingle_join.keep_first(wide)):
        assert set(wide.columns) <= set(out.columns)
        assert all(r[n] == f"{n}{r.doc_id}" for r in out.collect() for n in names)
    assert sharded.count() == mixed.count() == len(texts)


def test_mix_and_shards_come_near_their_targets(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, "aaab"), F.lit("c")), (F.col("id") % 5 + 1).cast("int"))
                                    .alias("source"), (F.col("id") % 90 + 1).alias("size"))
    mixed = source_mix.mix_sources(docs, F.col("source"), F.col("doc_id"), F.col("size"))
    for r in mixed.groupBy("source").agg(F.sum(F.size("mix_shards") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 90  # one document
    shards = byte_shards.shard_by_bytes(docs, F.xxhash64("doc_id"), F.col("doc_id"), F.col("size"), shards=4).groupBy("shard").agg(F.sum("size").alias("n"))
    assert all(abs(r.n / (3000 * 45.4 / 4) - 1) < 0.02 for r in shards.collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert shingle_join.near_duplicates(none).count() == 0
    assert suffix_array.drop_repeated_bytes(none).count() == 0
    assert byte_shards.shard_by_bytes(none, F.xxhash64("text"), F.col("doc_id"), F.lit(1)).count() == 0
    assert source_mix.mix_sources(none, F.col("source"), F.col("doc_id"), F.lit(1)).count() == 0
    assert suffix_tree_lm.score_documents(none, F.lit(False)).count() == 0
