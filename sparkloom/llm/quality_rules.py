"""Judge documents by a learned decision list over their text statistics.

Sequential covering: a rule for bad documents grows one threshold at a time,
is pruned on labelled documents it has not seen, and joins the list if it is
still precise there; the documents it covers are set aside and the next rule
is learned. The list is a chain of Spark conditional expressions. Everything,
learning included, is DataFrame aggregates; the driver sees histograms only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm.common import fresh, let, store, text_or_empty, words
from sparkloom.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
RATIOS = ("symbol_ratio", "dup_line_ratio", "repeat_ratio", "distinct_ratio", "mean_word", "upper_ratio", "mark_ratio",
          "digit_ratio", "n_words")


def _repeat_words(w: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur at least twice in the array ``w``."""

    def covered(hashes: Column) -> Column:
        # Sorted by hash, equal windows are neighbours; their starts, in order, give the covered words.
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda s: F.array_sort(F.filter(F.transform(s, lambda e, k: F.when(
            (F.get(s, k - 1)["h"] == e["h"]) | (F.get(s, k + 1)["h"] == e["h"]), e["i"])), lambda i: i.isNotNull())))
        widths = let(starts, lambda p: F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(widths, F.lit(0), lambda total, n: total + n)

    windows = let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    return F.when(F.size(w) <= WINDOW, 0).otherwise(
        let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_stats(text: str | Column) -> Column:
    """A struct of counts over the whole text; all zero for NULL or an empty text."""
    t = text_or_empty(text)
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    count = lambda pattern: F.regexp_count(t, F.lit(pattern)).cast("bigint")
    return let(words(t), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _repeat_words(w).cast("bigint").alias("n_repeat_words"),
        F.size(F.array_distinct(w)).cast("bigint").alias("n_distinct"),
        F.char_length(F.regexp_replace(t, "[^\n]+", "")).cast("bigint").alias("n_breaks"),
        count("[A-Z]").alias("n_upper"), count("[!?]").alias("n_marks"), count("[0-9]").alias("n_digits")))


def ratios(stats: str) -> dict[str, Column]:
    """The list's features: the counts of ``text_stats`` as shares of the text."""
    s = lambda name: F.col(stats)[name]
    per = lambda a, b: a / F.greatest(b, F.lit(1))
    return {"symbol_ratio": per(s("n_symbols"), s("word_chars")), "dup_line_ratio": per(s("n_dup_lines"), s("n_breaks") + 1),
            "repeat_ratio": per(s("n_repeat_words"), s("n_words")), "distinct_ratio": per(s("n_distinct"), s("n_words")),
            "mean_word": per(s("word_chars"), s("n_words")), "upper_ratio": per(s("n_upper"), s("word_chars")),
            "mark_ratio": per(s("n_marks"), s("word_chars")), "digit_ratio": per(s("n_digits"), s("word_chars")),
            "n_words": s("n_words").cast("double")}


@dataclass(frozen=True)
class Test:
    """``feature`` is at least, or below, ``edge``."""
    feature: str
    at_least: bool
    edge: float

    def holds(self, value: Column) -> Column:
        return value >= F.lit(self.edge) if self.at_least else value < F.lit(self.edge)


Rule = tuple[Test, ...]


def fires(rule: Sequence[Test], features: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a & b, (t.holds(features[t.feature]) for t in rule), F.lit(True))


def _edges(labelled: DataFrame, features: Sequence[str], parts: int) -> dict[str, list[float]]:
    """Candidate thresholds: the quantiles of good and of bad documents."""
    at = F.lit([i / parts for i in range(parts + 1)])
    found = labelled.groupBy("bad").agg(*[F.percentile_approx(f, at, 1000).alias(f) for f in features]).collect()
    return {f: sorted({x for row in found for x in row[f] or ()}) for f in features}


def _grow(seen: DataFrame, edges: dict[str, list[float]], rule: Rule, min_rows: int) -> Test | None:
    """The test that adds most information about bad documents to the rule (FOIL gain)."""
    bin_of = lambda f: F.size(F.filter(F.lit(edges[f]), lambda edge: edge <= F.col(f)))
    pairs = F.array(*[F.struct(F.lit(f).alias("f"), bin_of(f).alias("b")) for f in edges if edges[f]])
    counts = (seen.where(fires(rule, {f: F.col(f) for f in edges})).select("bad", F.inline(pairs))
              .groupBy("f", "b").agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")).collect())
    best, choice = 0.0, None
    for f, e in edges.items():
        bins = {r["b"]: (r["bad"], r["n"]) for r in counts if r["f"] == f}
        bad, n = (sum(x[k] for x in bins.values()) for k in (0, 1))
        if not bad:
            continue
        low_bad = low_n = 0
        for i, edge in enumerate(e):  # rows in bins up to i are below edge i
            low_bad, low_n = low_bad + bins.get(i, (0, 0))[0], low_n + bins.get(i, (0, 0))[1]
            for at_least, b, m in ((False, low_bad, low_n), (True, bad - low_bad, n - low_n)):
                gain = b * (math.log2(b / m) - math.log2(bad / n)) if b and m >= min_rows else 0.0
                if gain > best + 1e-9:
                    best, choice = gain, Test(f, at_least, edge)
    return choice


def learn_rules(labelled: DataFrame, features: Sequence[str] = RATIOS, max_rules: int = 12, max_tests: int = 4,
                min_precision: float = 0.95, min_rows: int = 5, parts: int = 24) -> list[Rule]:
    """An ordered list of rules for bad documents.

    ``labelled`` has the features, ``bad`` (1 or 0) and ``held``, which marks
    the third of the rows that rules are pruned and judged on. All labelled
    rows count. Without bad rows, or without a precise rule, the list is empty.
    """
    edges, rules = _edges(labelled, features, parts), []
    cols = {f: F.col(f) for f in features}
    rest = labelled
    while any(edges.values()) and len(rules) < max_rules:
        rule: Rule = ()
        while len(rule) < max_tests and (test := _grow(rest.where("not held"), edges, rule, min_rows)):
            rule += (test,)
        if not rule:
            break
        tried = [rule[:k] for k in range(1, len(rule) + 1)]
        held = rest.where("held").agg(*[F.struct(F.coalesce(F.sum(F.when(fires(r, cols), F.col("bad"))), F.lit(0)),
                                                 F.count(F.when(fires(r, cols), 1))) for r in tried]).first()
        # Of the rule's beginnings, the one that separates the held rows best; the shorter on a tie.
        score = lambda k: (held[k][0] - (held[k][1] - held[k][0]) / (1 - min_precision) * min_precision, -k)
        k = max(range(len(tried)), key=score)
        bad, n = held[k]
        if n < min_rows or bad < min_precision * n:
            break
        rules.append(tried[k])
        rest = rest.where(~F.coalesce(fires(tried[k], cols), F.lit(False)))
    return rules


def decision_list(rules: Sequence[Rule], features: dict[str, Column]) -> Column:
    """The number (from 1) of the first rule that fires, as one conditional expression; NULL if none does."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(fires(rule, features), i).otherwise(out)
    return out


def judge_documents(measured: DataFrame, labels: DataFrame, stats: str = "stats", ident: str = "doc_id",
                    min_words: int = 20, max_repeat_pct: int = 30) -> DataFrame:
    """Add ``base_failed``, ``rule`` (the rule that rejected the document) and ``kept``.

    ``measured`` holds ``text_stats`` in the column ``stats``; ``labels`` has
    ``ident`` and ``quality`` (0 is bad). Texts under ``min_words`` words or
    with over ``max_repeat_pct`` percent repeated words always fail. Labels
    that are NULL or name no document teach nothing; without labels only the
    fixed limits apply. Rows with equal ids are judged each by its own text.
    """
    known = labels.where("quality is not null").groupBy(ident).agg(F.min("quality").alias("_quality"))
    labelled = (measured.join(known, ident).select(
        (F.col("_quality") == 0).cast("int").alias("bad"), (F.pmod(F.xxhash64(ident), F.lit(3)) == 0).alias("held"),
        *[c.alias(f) for f, c in ratios(stats).items()]))
    rules = learn_rules(store(labelled, "labelled-stats"))
    s = F.col(stats)
    failed = (s["n_words"] < min_words) | (100 * s["n_repeat_words"] > max_repeat_pct * s["n_words"])
    return (measured.withColumn("base_failed", failed).withColumn("rule", decision_list(rules, ratios(stats)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the fixed limits and the learned list accept, with their own columns only."""
    stats = fresh(docs, "_stats")
    names = [fresh(docs, f"_in_{i}") for i in range(len(docs.columns))]  # free of clashes with added columns
    inner = docs.select(*[F.col(c).alias(n) for c, n in zip(docs.columns, names)], F.col("doc_id").alias("doc_id"),
                        text_stats("text").alias(stats))
    judged = judge_documents(store(inner, "measured-documents"), labels, stats)
    return judged.where("kept").select(*[F.col(n).alias(c) for c, n in zip(docs.columns, names)])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text statistics and the verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", text_stats("text").alias("stats"))
    judged = judge_documents(store(docs, "document-stats"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *[F.col("stats")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept", "rule")
