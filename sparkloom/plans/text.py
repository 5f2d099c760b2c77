"""Corpus jobs over the ``corpus_lines`` table (``line_id, file_name, line_no, line``).

Query functions take ``(spark, data_dir)`` and return a DataFrame; ``run_*``
functions also write the job's output. ``*_SQL`` constants state the results
in plain SQL over tables named like the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import text
from ..sources.sinks import joined_line, pair_line, write_delimited, write_lines
from ..sources.tables import read_table

# Keywords counted by default.
DEFAULT_KEYWORDS = ["history", "adventure"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated token, case and punctuation kept."""
    return text.word_count(_lines(spark, data_dir).select("line"))


def ranked_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of Java's whitespace split ranked by count, with gap-free positions."""
    counts = text.java_split_word_count(_lines(spark, data_dir).select("line"))
    return text.rank_by_count(counts).select("word", "n", "position")


def bigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word pairs per line after deleting ASCII punctuation and lower-casing."""
    return text.bigram_count(_lines(spark, data_dir).select("line"))


def tfidf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search index: every word of every file with its count and weight."""
    return text.tfidf_index(_lines(spark, data_dir))


def top_bigram_per_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent bigram for each first character."""
    return text.top_per_initial(bigram_count(spark, data_dir))


def keyword_counts(spark: SparkSession, data_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """Space-separated tokens containing each keyword, zero counts included."""
    return text.keyword_counts(_lines(spark, data_dir).select("line"), keywords or DEFAULT_KEYWORDS)


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line prefixed by its 1-based number in ``line_id`` order and a space."""
    return text.numbered_lines(_lines(spark, data_dir))


def paired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two consecutive lines of a file joined into one record."""
    return text.paired_lines(_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens with their counts."""
    return text.top_words(_lines(spark, data_dir).select("line"), k)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens."""
    return text.approx_distinct_words(_lines(spark, data_dir).select("line"))


# Complete jobs -------------------------------------------------------------

def run_word_count(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Read lines with a one-column schema and write ``word<TAB>n`` part files."""
    lines = spark.read.schema("line string").parquet(f"{data_dir.rstrip('/')}/corpus_lines.parquet")
    write_delimited(text.word_count(lines), out_dir)


def run_ranked_word_count(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ``(word,n)`` lines in rank order across ordered part files."""
    ranked = ranked_word_count(spark, data_dir)
    write_lines(ranked, out_dir, pair_line("word", "n"), sort_by=[F.col("position")])


def run_bigram_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Count bigrams, then write the per-initial winners as tab-separated text."""
    counts = bigram_count(spark, data_dir)
    counts.write.mode("errorifexists").parquet(f"{out_dir}/bigram_counts")
    winners = text.top_per_initial(spark.read.parquet(f"{out_dir}/bigram_counts"))
    write_lines(winners, f"{out_dir}/winners", joined_line("\t", "initial", "bigram", "n"),
                sort_by=[F.col("initial")])


# Plain-SQL statements of the results --------------------------------------

_WS = r"[ \t\n\r\f]+"
_JAVA_WS = r"[ \t\n\x0B\f\r]+"
_PUNCT = r"[!-/:-@\[-`{-~]"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(line, '{_WS}')) AS word FROM corpus_lines)
WHERE word <> ''
GROUP BY word
"""

RANKED_WORD_COUNT_SQL = f"""
WITH pieces AS (SELECT line, regexp_split_to_array(line, '{_JAVA_WS}') AS p FROM corpus_lines),
toks AS (
  SELECT CASE WHEN regexp_full_match(line, '{_JAVA_WS}') THEN []::VARCHAR[]
              WHEN len(p) > 1 AND p[len(p)] = '' THEN p[1:len(p) - 1]
              ELSE p END AS t
  FROM pieces),
counts AS (SELECT word, count(*) AS n FROM (SELECT unnest(t) AS word FROM toks) GROUP BY word)
SELECT word, n, row_number() OVER (ORDER BY n DESC, word ASC) AS position FROM counts
"""

# Root-locale lower case maps capital I with dot above to i plus a combining
# dot above (U+0307), so the SQL spells that mapping out.
BIGRAM_COUNT_SQL = f"""
WITH toks AS (
  SELECT list_filter(regexp_split_to_array(lower(replace(regexp_replace(line, '{_PUNCT}', '', 'g'),
                                                         'İ', 'i' || chr(775))), '{_WS}'),
                     lambda x: x <> '') AS t
  FROM corpus_lines)
SELECT bigram, count(*) AS n
FROM (SELECT unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS bigram
      FROM toks WHERE len(t) >= 2)
GROUP BY bigram
"""

TFIDF_INDEX_SQL = f"""
WITH toks AS (
  SELECT file_name, unnest(regexp_split_to_array(lower(replace(regexp_replace(line, '{_PUNCT}', '', 'g'),
                                                               'İ', 'i' || chr(775))), '{_WS}')) AS word
  FROM corpus_lines),
counts AS (SELECT file_name, word, count(*) AS n FROM toks WHERE word <> '' GROUP BY file_name, word)
SELECT file_name, word, n, n * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts
"""

TOP_BIGRAM_PER_INITIAL_SQL = f"""
WITH counts AS ({BIGRAM_COUNT_SQL}),
ranked AS (
  SELECT substring(bigram, 1, 1) AS initial, bigram, n,
         row_number() OVER (PARTITION BY substring(bigram, 1, 1) ORDER BY n DESC, bigram ASC) AS r
  FROM counts)
SELECT initial, bigram, n FROM ranked WHERE r = 1
"""

KEYWORD_COUNTS_SQL = """
WITH toks AS (SELECT unnest(string_split(line, ' ')) AS tok FROM corpus_lines)
SELECT 'history' AS word, count(*) FILTER (WHERE contains(tok, 'history')) AS n FROM toks
UNION ALL
SELECT 'adventure' AS word, count(*) FILTER (WHERE contains(tok, 'adventure')) AS n FROM toks
"""

NUMBERED_LINES_SQL = """
SELECT row_number() OVER (ORDER BY line_id) AS line_number,
       CAST(row_number() OVER (ORDER BY line_id) AS VARCHAR) || ' ' || line AS contents
FROM corpus_lines
"""

PAIRED_LINES_SQL = """
SELECT file_name, CAST((line_no + 1) // 2 AS BIGINT) AS record_no,
       string_agg(line, '' ORDER BY line_no) AS text
FROM corpus_lines
GROUP BY 1, 2
"""

APPROX_TOP_WORDS_SQL = f"""
SELECT word, n AS n_est FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word ASC LIMIT 100
"""
