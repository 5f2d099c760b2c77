"""Text statistics over line tables: word and bigram counts, rankings, keyword
counts, line numbering and line pairing.

Tokenizing is a column expression evaluated inside the scan's stage, and every
count is a ``groupBy().count()``, which Spark runs as a partial aggregate per
task followed by a shuffle of distinct keys only. No line or file is ever
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import (adjacent_pairs, first_code_point, java_split_tokens,
                              space_tokens, strip_ascii_punctuation_lower, word_tokens)
from .ordering import sequential_index
from .sketches import frequent_items


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of each whitespace-separated token, kept as written."""
    return (lines.select(F.explode(word_tokens(line_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def java_split_word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, n)`` over tokens of Java's whitespace split, the empty token included."""
    return (lines.select(F.explode(java_split_tokens(line_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def rank_by_count(counts: DataFrame, key: str = "word", count_col: str = "n",
                  out_col: str = "position") -> DataFrame:
    """Add a gap-free 1-based rank: count descending, then key ascending."""
    return sequential_index(counts, [F.col(count_col).desc(), F.col(key).asc()], out_col)


def bigram_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(bigram, n)``: adjacent token pairs within each line after deleting
    ASCII punctuation and lower-casing."""
    tokens = word_tokens(strip_ascii_punctuation_lower(line_col))
    return (lines.select(F.explode(adjacent_pairs(tokens)).alias("bigram"))
            .groupBy("bigram").agg(F.count(F.lit(1)).alias("n")))


def top_per_initial(counts: DataFrame, key: str = "bigram", count_col: str = "n") -> DataFrame:
    """``(initial, key, n)``: per first character, the most frequent key; a tie
    goes to the smaller key. One winner per initial, however the work is split,
    because the minimum of ``(-n, key)`` is an exact, mergeable aggregate."""
    best = F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(key).alias("k")))
    return (counts.groupBy(first_code_point(key).alias("initial"))
            .agg(best.alias("best"))
            .select("initial", F.col("best.k").alias(key), (-F.col("best.neg")).alias(count_col)))


def keyword_counts(lines: DataFrame, keywords: list[str], line_col: str = "line") -> DataFrame:
    """``(word, n)``: per keyword, the space-separated tokens containing it
    (once per token). Every keyword gets a row, zero included."""
    tokens = space_tokens(line_col)

    def containing(word: str):
        return F.size(F.filter(tokens, lambda t: t.contains(word)))

    sums = [F.coalesce(F.sum(containing(w)), F.lit(0)).cast("bigint").alias(f"k{i}")
            for i, w in enumerate(keywords)]
    totals = lines.agg(*sums)
    pairs = F.array(*[F.struct(F.lit(w).alias("word"), F.col(f"k{i}").alias("n"))
                      for i, w in enumerate(keywords)])
    return totals.select(F.inline(pairs))


def numbered_lines(lines: DataFrame, order_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``(line_number, contents)``: 1-based number in ``order_col`` order, a
    space, then the line as stored."""
    numbered = sequential_index(lines.select(order_col, line_col), [F.col(order_col)], "line_number")
    return numbered.select("line_number",
                           F.concat(F.col("line_number").cast("string"), F.lit(" "), F.col(line_col)).alias("contents"))


def paired_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                 line_col: str = "line") -> DataFrame:
    """``(file_name, record_no, text)``: lines 2r-1 and 2r of a file joined with
    no separator; a final odd line stands alone.

    ``line_no`` is the line's 1-based position in its file, so a record is a
    group of at most two rows keyed by ``(file, (line_no + 1) div 2)``: no
    per-file ordering pass is needed and a huge file spreads over all tasks.
    """
    record_no = F.floor((F.col(line_no_col) + 1) / 2).cast("bigint")
    odd = F.max(F.when(F.col(line_no_col) % 2 == 1, F.col(line_col)))
    even = F.max(F.when(F.col(line_no_col) % 2 == 0, F.col(line_col)))
    return (lines.groupBy(F.col(file_col).alias("file_name"), record_no.alias("record_no"))
            .agg(F.concat(F.coalesce(odd, F.lit("")), F.coalesce(even, F.lit(""))).alias("text")))


def top_words(lines: DataFrame, k: int = 100, line_col: str = "line", tracked: int = 50_000) -> DataFrame:
    """``(word, n_est)``: the ``k`` most frequent tokens by their estimated counts, ties by word.

    Each task keeps one sketch of bounded size instead of all distinct tokens;
    see ``frequent_items`` for the error.
    """
    counts = frequent_items(lines, F.explode(word_tokens(line_col)), tracked)
    return counts.select(F.col("item").alias("word"), "n_est").orderBy(F.col("n_est").desc(), F.col("word").asc()).limit(k)


def approx_distinct_words(lines: DataFrame, line_col: str = "line", rsd: float = 0.005) -> DataFrame:
    """``(distinct_est)``: HyperLogLog++ estimate of distinct tokens (fixed memory per task)."""
    return (lines.select(F.explode(word_tokens(line_col)).alias("word"))
            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_est")))


def tfidf_index(lines: DataFrame, file_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """``(file_name, word, n, weight)``: each file's words with how characteristic they are of it.

    ``weight`` is n * ln(files / files with the word). Words are lower-cased
    and free of ASCII punctuation. Files without words count as files.
    """
    files = lines.agg(F.count_distinct(file_col)).scalar()
    words = F.explode(word_tokens(strip_ascii_punctuation_lower(line_col)))
    counts = lines.select(F.col(file_col).alias("file_name"), words.alias("word")).groupBy("file_name", "word").agg(
        F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    return counts.join(spread, "word").select("file_name", "word", "n", (F.col("n") * F.log(files / F.col("having"))).alias("weight"))
