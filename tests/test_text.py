from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from sparkloom.operators import text
from sparkloom.plans import text as jobs


@pytest.mark.parametrize("name", ["word_count", "ranked_word_count", "bigram_count", "top_bigram_per_initial",
                                  "keyword_counts", "numbered_lines", "paired_lines", "approx_top_words"])
def test_text_query_matches_sql(spark, mid_dir, name):
    sql = getattr(jobs, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, mid_dir), duck(sql, mid_dir))


@pytest.mark.parametrize("name", ["word_count", "ranked_word_count", "bigram_count", "paired_lines"])
def test_text_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    sql = getattr(jobs, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck(sql, odd_dir))


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def test_word_count_hand_case(spark):
    got = {r.word: r.n for r in text.word_count(_lines(spark, ["a b  a", " A a.", ""])).collect()}
    assert got == {"a": 2, "b": 1, "A": 1, "a.": 1}


def test_java_split_keeps_leading_empty_token(spark):
    got = {r.word: r.n for r in text.java_split_word_count(_lines(spark, ["a b  a", " A a.", "", " \t "])).collect()}
    assert got == {"a": 2, "b": 1, "A": 1, "a.": 1, "": 2}


def test_bigrams_within_lines_and_deleted_punctuation(spark):
    lines = _lines(spark, ["I am, I am.", "ACT V.Scene I", "solo", "a -- b"])
    got = {r.bigram: r.n for r in text.bigram_count(lines).collect()}
    assert got == {"i am": 2, "am i": 1, "act vscene": 1, "vscene i": 1, "a b": 1}
    winners = {r.initial: (r.bigram, r.n) for r in text.top_per_initial(text.bigram_count(lines)).collect()}
    assert winners == {"i": ("i am", 2), "a": ("a b", 1), "v": ("vscene i", 1)}


def test_keyword_counts_once_per_token_and_zero_rows(spark):
    got = {r.word: r.n for r in text.keyword_counts(
        _lines(spark, ["prehistory History historyhistory", "a\thistory"]), ["history", "adventure"]).collect()}
    assert got == {"history": 3, "adventure": 0}


def test_numbering_and_pairing(spark):
    df = spark.createDataFrame([(10, "f", 1, "a"), (11, "f", 2, "b"), (12, "f", 3, "c"), (20, "g", 1, "")],
                               "line_id long, file_name string, line_no int, line string")
    assert [tuple(r) for r in text.numbered_lines(df).orderBy("line_number").collect()] == [
        (1, "1 a"), (2, "2 b"), (3, "3 c"), (4, "4 ")]
    pairs = sorted(tuple(r) for r in text.paired_lines(df).collect())
    assert pairs == [("f", 1, "ab"), ("f", 2, "c"), ("g", 1, "")]


def test_rank_is_partition_invariant(spark, mid_dir):
    from sparkloom.operators.ordering import sequential_index
    from pyspark.sql import functions as F
    counts = jobs.word_count(spark, mid_dir)
    a = sequential_index(counts, [F.col("n").desc(), F.col("word")], "p", partitions=1).toPandas()
    b = sequential_index(counts, [F.col("n").desc(), F.col("word")], "p", partitions=13).toPandas()
    key = lambda df: df.sort_values("p").reset_index(drop=True)
    assert key(a).equals(key(b))
    assert sorted(b["p"]) == list(range(1, len(b) + 1))


def test_approx_distinct_words_within_tolerance(spark, mid_dir):
    exact = jobs.word_count(spark, mid_dir).count()
    est = jobs.approx_distinct_words(spark, mid_dir).first().distinct_est
    assert abs(est - exact) <= 0.03 * exact
