"""Find documents that hold benchmark items.

A document is compared with an item through windows of the item's length. One
equi-join counts the shingles that both share, which are runs of five words,
and lines the windows up with the item. Only pairs that share enough to be
similar at all have windows cut out, which are verified by the exact similarity
of their shingles, each weighted by how often it occurs. Where no window in line
with the item is similar, its parts may stand in another order: then every
window that begins with a shared shingle is tried. A window gains nothing from
beginning elsewhere, unless it ends the document, so no similar one is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm.common import ascii_lower, count_words, fresh, let, store, words
from sparkloom.sources.tables import read_table

SHINGLE = 5


def word_hashes(text: str | Column) -> Column:
    return F.transform(words(ascii_lower(text)), lambda w: F.xxhash64(w))


def shingles(hashes: Column) -> Column:
    """Hashes of all runs of five words, in order; a shorter text is one shingle, an empty one has none."""
    runs = lambda h: F.transform(F.sequence(F.lit(1), F.greatest(F.size(h) - (SHINGLE - 1), F.lit(1))),
                                 lambda i: F.xxhash64(F.slice(h, i, SHINGLE)))
    return let(hashes, lambda h: F.when(F.size(h) > 0, runs(h)).otherwise(F.array().cast("array<bigint>")))


def candidate_windows(docs: DataFrame, items: DataFrame, similarity: float, broadcast_rows: int) -> DataFrame:
    """``(doc_id, item_id, start, n)`` of item-sized windows that shared shingles line up with the item."""
    known = items.select("item_id", "n", F.posexplode(shingles(F.col("hashes"))).alias("at", "shingle"))
    if known.count() <= broadcast_rows:  # otherwise Spark shuffles both sides
        known = F.broadcast(known)
    runs = docs.select("doc_id", "text", count_words("text").alias("size")).select("doc_id", "size", F.posexplode(shingles(word_hashes("text"))).alias("p", "shingle"))
    lined = (runs.join(known, "shingle").groupBy("doc_id", "item_id", "n", F.greatest(F.col("p") - F.col("at"), F.lit(0)).alias("start"))
             .agg(F.count(F.lit(1)).alias("shared"), F.min("size").alias("size")))
    # Two windows must have a share t / (1 + t) of all their shingles in common for a similarity of t. A shorter document is one window.
    in_words = lambda n: F.greatest(n - (SHINGLE - 1), F.lit(1))
    need = similarity / (1 + similarity) * (in_words(F.col("n")) + in_words(F.least("n", "size")))
    pairs = lined.groupBy("doc_id", "item_id", "n").agg(F.sum("shared").alias("shared"), F.min("size").alias("size"), F.collect_list("start").alias("starts"))
    return pairs.where(F.col("shared") >= need - 1e-6).select("doc_id", "item_id", "n", F.explode("starts").alias("start"))


def unordered_windows(docs: DataFrame, items: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(doc_id, item_id, n, start)`` of the windows that begin with one of the item's shingles, for ``pairs`` of document and item."""
    known = items.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list(shingles(F.col("hashes"))))).alias("known"))
    texts = docs.select(F.col("doc_id").alias("id"), shingles(word_hashes("text")).alias("runs"))
    begins = F.filter(F.transform("runs", lambda x, i: F.when(F.array_contains("known", x), i)), lambda i: i.isNotNull())
    return (texts.join(pairs, texts["id"].eqNullSafe(pairs["doc_id"])).join(known, "item_id")
            .select("doc_id", "item_id", "n", F.explode(begins).alias("start")))


def score_windows(docs: DataFrame, items: DataFrame, windows: DataFrame, similarity: float) -> DataFrame:
    """``(doc_id, item_id, start, similarity)``: the best of the ``windows`` of each document and item, if it is similar enough."""
    wanted = windows.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "n", "start")).alias("wanted"))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    cut = (texts.join(wanted, texts["id"].eqNullSafe(wanted["doc_id"]))
           .select("doc_id", "wanted", word_hashes("text").alias("all"))
           .select("doc_id", "all", F.explode("wanted").alias("w"))
           .select("doc_id", "all", "w.item_id", "w.n", F.expr("least(w.start, greatest(size(all) - w.n, 0))").alias("start"))  # none passes the end
           .select("doc_id", "item_id", "start", F.expr("slice(all, start + 1, n)").alias("hashes"))
           .where(F.size("hashes") > 0).dropDuplicates()
           .withColumn("window", F.xxhash64("doc_id", "start", "hashes")))
    cut = store(cut, "cut-windows")

    def counted(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        return rows.select(*keys, F.explode(shingles(F.col("hashes"))).alias("shingle")).groupBy(*keys, "shingle").agg(F.count(F.lit(1)).alias(name))

    in_window = counted(cut, ["item_id", "window"], "a")
    common = (in_window.join(counted(items, ["item_id"], "b"), ["item_id", "shingle"])
              .groupBy("item_id", "window").agg(F.sum(F.least("a", "b")).alias("common")))
    sizes = in_window.groupBy("item_id", "window").agg(F.sum("a").alias("a"))
    of_item = items.groupBy("item_id").agg(F.max(F.size(shingles(F.col("hashes")))).alias("b"))
    score = F.col("common") / (F.col("a") + F.col("b") - F.col("common"))
    return (cut.select("doc_id", "item_id", "start", "window").join(common, ["item_id", "window"]).join(sizes, ["item_id", "window"]).join(of_item, "item_id")
            .withColumn("similarity", score).where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id").agg(F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start"))).alias("best"))
            .select("doc_id", "item_id", "best.start", "best.similarity"))


def short_items(docs: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """The same rows for items of under five words, which must occur word for word; the first place counts."""
    phrases = items.where(F.col("n") < SHINGLE).select("item_id", "n", F.xxhash64("hashes").alias("phrase"))

    def runs(h: Column, n: int) -> Column:
        places = F.when(F.size(h) >= n, F.sequence(F.lit(0), F.size(h) - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.struct(F.lit(n).alias("n"), i.alias("start"), F.xxhash64(F.slice(h, i + 1, n)).alias("phrase")))

    found = docs.select("doc_id", F.explode(let(word_hashes("text"), lambda h: F.concat(*[runs(h, n) for n in lengths]))).alias("run")).select("doc_id", "run.*").join(phrases, ["n", "phrase"])
    return found.groupBy("doc_id", "item_id").agg(F.min("start").alias("start")).withColumn("similarity", F.lit(1.0))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.75, broadcast_rows: int = 500_000) -> DataFrame:
    """``(doc_id, item_id, start, similarity)``: each document and item it holds, with its best window.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. A-Z match in either case. Windows of the item's length in words
    count as holding it from a weighted Jaccard similarity of ``similarity``
    on, whatever the order of its parts; a shorter document is one window. Items
    under five words must occur as they are. Of equally similar windows in line with the item the first is given.

    Empty and NULL texts hold nothing and are held by nothing. Rows
    that share an id, or have none, are taken as parts of one document.
    """
    items = (benchmark.select("item_id", word_hashes("text").alias("hashes"))
             .withColumn("n", F.size("hashes")).where("n > 0").dropDuplicates(["item_id", "hashes"]))
    long_items = items.where(F.col("n") >= SHINGLE)
    windows = store(candidate_windows(docs, long_items, similarity, broadcast_rows), "leak-windows")
    leaks = store(score_windows(docs, long_items, windows, similarity), "ordered-leaks")
    pairs = windows.select("doc_id", "item_id", "n").distinct()
    done = leaks.select(F.col("doc_id").alias("d"), F.col("item_id").alias("i"))
    open_pairs = pairs.join(done, pairs["doc_id"].eqNullSafe(done["d"]) & pairs["item_id"].eqNullSafe(done["i"]), "left_anti")
    leaks = leaks.unionByName(score_windows(docs, long_items, unordered_windows(docs, long_items, open_pairs), similarity))
    lengths = sorted(r.n for r in items.where(F.col("n") < SHINGLE).select("n").distinct().collect())  # at most four
    return leaks.unionByName(short_items(docs, items, lengths)) if lengths else leaks


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    key = fresh(docs, "row_key")  # ids may be missing or repeated
    keyed = store(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    leaks = find_leaks(keyed.select(F.col(key).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(leaks, key, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it starts."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
