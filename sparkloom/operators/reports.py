"""Grouped reports: land area per state and language summaries of repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_area_by_state(tracts: DataFrame) -> DataFrame:
    """``(state, land_area)``: sum of non-null ``aland`` per state as stored (NULL if none)."""
    return tracts.groupBy("state").agg(F.sum("aland").cast("bigint").alias("land_area"))


def top_land_area(tracts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the greatest land area, NULL totals last, ties by state."""
    return (land_area_by_state(tracts)
            .orderBy(F.col("land_area").desc_nulls_last(), F.col("state").asc()).limit(k))


def language_summary(repos: DataFrame) -> DataFrame:
    """``(language, n, top_repository, max_stars)`` per language as stored.

    NULL language is the empty string; missing or negative stars are 0. The
    top repository has the most stars, ties to the smaller name, and is the
    empty string when no repository has a positive count. One aggregate
    computes all four columns (the arg-max is a minimum over
    ``(-stars, name)``, which merges across partial aggregates).
    """
    lang = F.coalesce(F.col("language"), F.lit(""))
    stars = F.greatest(F.coalesce(F.col("stars"), F.lit(0)), F.lit(0))
    rows = repos.select(lang.alias("language"), "repository", stars.alias("stars"))
    agg = rows.groupBy("language").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("stars").alias("max_stars"),
        F.min(F.struct((-F.col("stars")).alias("neg"), F.col("repository").alias("name"))).alias("best"))
    return agg.select(
        "language", "n",
        F.when(F.col("max_stars") > 0, F.col("best.name")).otherwise(F.lit("")).alias("top_repository"),
        F.col("max_stars").cast("int").alias("max_stars"))


def order_language_summary(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.col("n").desc(), F.col("language").asc())
