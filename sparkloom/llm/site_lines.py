"""Remove lines that a web site repeats over its pages.

Menus, notices and footers are judged per site: a line counts as boilerplate
when the share of the site's pages that hold it exceeds a ratio. A line common
to many sites but rare on each of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm.common import fresh, store
from sparkloom.llm.host_reputation import url_host
from sparkloom.llm.html import html_lines
from sparkloom.sources.tables import read_table


def drop_site_lines(pages: DataFrame, host: Column, lines: Column, max_ratio: float = 0.2,
                    min_pages: int = 3) -> DataFrame:
    """Add ``host``, ``n_lines``, ``n_removed`` and ``text`` (the kept lines).

    A line is dropped from a host's pages when more than ``max_ratio`` of the
    host's pages hold it, and at least ``min_pages`` do, so a site of one or
    two pages loses nothing. A line repeated on one page counts once. Pages
    without a host belong to no site and keep every line; a NULL page has no
    lines. Input columns with the names of the added ones are replaced.

    Per host at most (mean lines a page) / ``max_ratio`` lines can exceed the
    ratio, so the list attached to a host's pages stays small whatever the
    host's size. Counts are pre-aggregated before the shuffle.
    """
    site, hashes, lost = (fresh(pages, n) for n in ("_site", "_lines", "_boilerplate"))
    known = pages.select(host.alias(site), F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x))).alias("h"))
    known = known.where(F.col(site) != "")
    totals = known.groupBy(site).agg(F.count(F.lit(1)).alias("pages"))
    common = (known.select(site, F.explode("h").alias("h")).groupBy(site, "h").agg(F.count(F.lit(1)).alias("n"))
              .join(totals, site).where((F.col("n") > max_ratio * F.col("pages")) & (F.col("n") >= min_pages))
              .groupBy(site).agg(F.collect_list("h").alias(lost)))
    out = pages.withColumns({site: host, hashes: lines}).join(common, site, "left")
    kept = F.when(F.col(lost).isNull(), F.col(hashes)).otherwise(
        F.filter(hashes, lambda x: ~F.array_contains(F.col(lost), F.xxhash64(x))))
    out = out.withColumn(lost, kept)
    return out.withColumns({"host": F.col(site), "n_lines": F.size(hashes).cast("bigint"),
                            "n_removed": (F.size(hashes) - F.size(lost)).cast("bigint"),
                            "text": F.array_join(lost, "\n")}).drop(site, hashes, lost)


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's visible text without the lines its site repeats."""
    pages = read_table(spark, data_dir, "pages").select("page_id", url_host("url").alias("site"), html_lines("html").alias("lines"))
    pages = store(pages, "page-lines")  # the lines are read twice, the HTML once
    return drop_site_lines(pages, F.col("site"), F.col("lines")).select("page_id", "host", "n_lines", "n_removed", "text")
