"""Filter urls by explicit rules and by the reputation of their host.

A host's reputation is the share of good pages among its labelled ones,
shrunk towards its registered domain, which is shrunk towards its suffix,
which is shrunk towards all pages. Each level's beta prior gets its strength
from how much the groups of that level really differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.llm.common import ascii_lower, let, store
from sparkloom.llm.html import html_lines
from sparkloom.llm.quality_rules import judge_documents, text_stats
from sparkloom.sources.tables import read_table

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
# Public suffixes of more than one label under which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.in", "co.nz", "com.cn")


def _after_scheme(url: str | Column) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: str | Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case.
    Empty for NULL and for an url without ``://``."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: str | Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: str | Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*long_suffixes), last_two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: str | Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    """The registered domain: the public suffix and one label before it."""
    return F.when(F.substring_index(host, ".", -2).isin(*long_suffixes), F.substring_index(host, ".", -3)
                  ).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: str, path: str, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its action; NULL where none does.

    A rule ``name/start`` fits the host ``name`` and its subdomains when the
    url's path begins with ``/start``.
    """
    rule, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for act, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, _, start = text.partition("/")
        fits = (((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith("/" + start))
        rule, action = F.when(fits, text).otherwise(rule), F.when(fits, act).otherwise(action)
    return rule, action


def _level(children: DataFrame, key: str, parent: str | None) -> DataFrame:
    """Sum labelled outcomes by ``key``, keeping the parent's name."""
    keep = [F.first(parent).alias(parent)] if parent else []
    return children.groupBy(key).agg(F.sum("good").alias("good"), F.sum("n").alias("n"), *keep)


def _shrink(groups: DataFrame, prior: Column, max_strength: float) -> DataFrame:
    """Add ``mean`` and ``strength``: the beta-binomial posterior under the parent's mean.

    The prior's strength comes from the method of moments. Under a
    beta-binomial the squared deviation n(rate - p)^2 has mean
    p(1-p)(1 + (n-1)r) with r = 1 / (strength + 1). Groups that differ no
    more than chance explains get the greatest strength allowed.
    """
    g = groups.withColumn("prior", prior)
    spread = F.col("prior") * (1 - F.col("prior"))
    deviation = F.col("n") * (F.col("good") / F.col("n") - F.col("prior")) ** 2
    r = F.sum(deviation - spread) / F.nullif(F.sum(spread * (F.col("n") - 1)), F.lit(0.0))
    m = g.where("n > 0").agg(F.coalesce(
        F.when(r > 0, F.least(F.lit(max_strength), F.greatest(F.lit(1.0), 1 / r - 1))), F.lit(max_strength))).scalar()
    return (g.withColumn("m", m).withColumn("strength", F.col("n") + F.col("m"))
            .withColumn("mean", (F.col("good") + F.col("m") * F.col("prior")) / F.col("strength")))


def host_posteriors(outcomes: DataFrame, max_strength: float = 1000.0) -> DataFrame:
    """``(host, mean, strength, n)`` from ``(host, good)`` rows, one per page.

    ``good`` is 1, 0 or NULL (no label). A host without labels gets its
    domain's posterior; without any label at all the mean is one half.
    """
    hosts = (outcomes.groupBy("host").agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("n"))
             .withColumns({"domain": domain_of("host"), "suffix": suffix_of("host")}))
    hosts = store(hosts, "host-outcomes")  # every level above reads it several times
    domains = _level(hosts, "domain", "suffix")
    suffixes = _level(domains, "suffix", None)
    overall = suffixes.agg(F.coalesce((F.sum("good") + 0.5) / (F.sum("n") + 1), F.lit(0.5))).scalar()
    suffixes = _shrink(suffixes, overall, max_strength)
    domains = _shrink(domains.join(suffixes.select("suffix", F.col("mean").alias("above")), "suffix"),
                      F.col("above"), max_strength)
    hosts = _shrink(hosts.join(domains.select("domain", F.col("mean").alias("above")), "domain"),
                    F.col("above"), max_strength)
    return hosts.select("host", "mean", "strength", "n")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               min_good: float = 0.5, z: float = 1.645) -> DataFrame:
    """``(page_id, host, path, rule, verdict, good_rate, upper_bound)`` for every row of ``pages``.

    ``pages`` has ``page_id`` and ``url``; ``labels`` has ``page_id`` and
    ``good`` (1 or 0), and repeated labels of a page count once, the worst
    one. Where no rule fits, a url is blocked when even the upper bound of
    its host's good rate (posterior mean plus ``z`` deviations) is below
    ``min_good``; a host is blocked on evidence, never for lack of it.
    Urls without a host share one entry, the empty host.
    """
    urls = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    one = labels.where(F.col("page_id").isNotNull()).groupBy("page_id").agg(F.min("good").alias("good"))
    rates = host_posteriors(urls.join(one, "page_id", "left").select("host", F.col("good").cast("bigint").alias("good")))
    bound = F.least(F.lit(1.0), F.col("mean") + z * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1)))
    rates = rates.select("host", F.col("mean").alias("good_rate"), bound.alias("upper_bound"))
    rule, action = matching_rule("host", "path", rules)
    learned = F.when(F.col("upper_bound") < min_good, "block").otherwise("allow")
    return (urls.join(rates, "host", "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(action, learned).alias("verdict"),
                    "good_rate", "upper_bound"))


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(page_id, good)`` for every page: 1 where its own text passes the quality rules.

    The rules are learned from the documents that ``labels`` names; without
    any, only their fixed limits apply. A page without text is bad.
    """
    text = F.array_join(html_lines("html"), "\n")
    # A page has no document's id, so it is judged but teaches nothing. All documents are
    # measured: picking the labelled ones first would shuffle whole texts instead of counts.
    measured = (docs.select("doc_id", F.lit(None).cast("bigint").alias("page_id"), F.lit(False).alias("is_page"), text_stats("text").alias("stats"))
                .unionByName(pages.select(F.lit(None).cast("bigint").alias("doc_id"), "page_id", F.lit(True).alias("is_page"),
                                          let(text, text_stats).alias("stats"))))
    judged = judge_documents(store(measured, "measured-pages"), labels)
    return judged.where("is_page").select("page_id", F.col("kept").cast("int").alias("good"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url by the rules, else by how good the texts of its host are."""
    docs, labels, pages = (read_table(spark, data_dir, name) for name in ("documents", "labels", "pages"))
    return judge_urls(pages, page_outcomes(pages, docs, labels))
