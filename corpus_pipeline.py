"""From raw documents to training shards.

Bad documents go, one document of each group of near duplicates stays,
documents that hold benchmark items go, sources are mixed to their targets,
and the mix is cut into shards of equal bytes. Every stage works on all that
the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm import byte_shards, decontamination, quality_rules, shingle_join, source_mix
from sparkloom.llm.common import count_words, store, text_or_empty
from sparkloom.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs, read_table(spark, data_dir, "labels"))


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return shingle_join.keep_first(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A document appears as often as the mix takes it, up to twice."""
    mixed = source_mix.mix_sources(docs, F.col("source"), F.col("doc_id"), count_words("text"))
    return source_mix.draw(mixed, F.col("doc_id")).select(*docs.columns)


def training_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    text = text_or_empty("text")
    return byte_shards.shard_by_bytes(docs, F.xxhash64(text), F.col("doc_id"), F.octet_length(text) + 1)


STAGES = [("quality rules", good_documents), ("near duplicates", first_of_near_duplicates),
          ("benchmark decontamination", without_benchmark_items), ("source mix", mixed_sources), ("shards", training_shards)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents; each one's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
