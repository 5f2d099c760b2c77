"""Daily price series: ingest, period endpoints, growth, look-back days,
trailing averages and calendar filling.

Prices arrive as ``(ticker, date yyyyMMdd, open, high, low, close, volume)``
with impossible dates, repeats and NULL prices. Per-ticker windows are
partitioned by ticker; a ticker contributes at most one row per trading day,
so each window partition is bounded by the calendar span, not by data volume.
Date filters are applied on the stored ``yyyyMMdd`` number where possible so
they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import yyyymmdd_date

PRICE_COLUMNS = ["open", "high", "low", "close"]


def _ymd(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def with_day(prices: DataFrame) -> DataFrame:
    """Add ``day``: the stored ``yyyyMMdd`` as a date, NULL when not a real day."""
    return prices.withColumn("day", yyyymmdd_date("date"))


def ingest(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: one row per (ticker, day) with exact double
    prices; rows with impossible dates are set aside with a reason."""
    dated = with_day(prices)
    clean = (dated.where(F.col("day").isNotNull())
             .dropDuplicates(["ticker", "day"])
             .select("ticker", "day", *[F.col(c).cast("double").alias(c) for c in PRICE_COLUMNS], "volume"))
    quarantined = dated.where(F.col("day").isNull()).drop("day").withColumn("reason", F.lit("not a calendar date"))
    return clean, quarantined


def trading_days(prices: DataFrame, upto: dt.date | None = None, since: dt.date | None = None) -> DataFrame:
    """``(ticker, day, open)``: one row per real trading day with an open price."""
    rows = prices.where(F.col("open").isNotNull())
    if upto is not None:
        rows = rows.where(F.col("date") <= _ymd(upto))
    if since is not None:
        rows = rows.where(F.col("date") >= _ymd(since))
    rows = with_day(rows).where(F.col("day").isNotNull())
    return rows.select("ticker", "day", F.col("open").cast("double").alias("open")).dropDuplicates(["ticker", "day"])


def period_endpoints(prices: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``(ticker, first_open, last_open)``: opens on the first and last day in [start, end]."""
    days = trading_days(prices, upto=end, since=start)
    return days.groupBy("ticker").agg(F.min_by("open", "day").alias("first_open"),
                                      F.max_by("open", "day").alias("last_open"))


def _days_in(prices: DataFrame, periods: list[tuple[str, dt.date, dt.date]]) -> DataFrame:
    """``(ticker, day, open, period)``: each trading day once for every period it lies in."""
    days = trading_days(prices, upto=max(p[2] for p in periods), since=min(p[1] for p in periods))
    tags = F.array(*[F.when(F.col("day").between(F.lit(s), F.lit(e)), F.lit(label)) for label, s, e in periods])
    return days.select("ticker", "day", "open", F.explode(tags).alias("period")).where(F.col("period").isNotNull())


def drawdown(prices: DataFrame, periods: list[tuple[str, dt.date, dt.date]]) -> DataFrame:
    """``(period, ticker, drawdown, peak_day, trough_day)``: the largest fall of the open between two days.

    Of equal falls the earliest counts. Days without a price above 0 are
    missing, not falls. Without any fall the drawdown is 0 and has no days.
    """
    priced = prices.where((F.col("open") > 0) & (F.col("open") < float("inf")))
    ago = lambda day: -F.unix_date(day)  # greater for earlier days
    before = Window.partitionBy("period", "ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    falls = _days_in(priced, periods).withColumn("peak", F.max(F.struct("open", ago("day").alias("ago"))).over(before))
    fall = F.struct((1 - F.col("open") / F.col("peak.open")).alias("drawdown"), ago("day").alias("trough"), F.col("peak.ago").alias("peak"))
    day = lambda name: F.when(F.col("worst.drawdown") > 0, F.date_from_unix_date(-F.col(f"worst.{name}")))
    return (falls.groupBy("period", "ticker").agg(F.max(fall).alias("worst"))
            .select("period", "ticker", "worst.drawdown", day("peak").alias("peak_day"), day("trough").alias("trough_day")))


def growth(prices: DataFrame, periods: list[tuple[str, dt.date, dt.date]]) -> DataFrame:
    """``(period, ticker, first_open, last_open, growth)`` for every period a ticker trades in.

    Rows are tagged with their periods in one scan; growth is last/first,
    NULL when the first open is 0.
    """
    ends = _days_in(prices, periods).groupBy("period", "ticker").agg(F.min_by("open", "day").alias("first_open"),
                                                  F.max_by("open", "day").alias("last_open"))
    return ends.withColumn("growth", F.try_divide(F.col("last_open"), F.col("first_open")))


def order_growth(g: DataFrame) -> DataFrame:
    return g.orderBy("period", F.col("growth").desc_nulls_last(), "ticker")


def lookback_start(prices: DataFrame, as_of: dt.date, n: int = 20) -> DataFrame:
    """``(ticker, first_day)``: the n-th most recent trading day on or before ``as_of``."""
    days = trading_days(prices, upto=as_of)
    w = Window.partitionBy("ticker").orderBy(F.col("day").desc())
    return (days.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == n)
            .select("ticker", F.col("day").alias("first_day")))


def moving_average(prices: DataFrame, start: dt.date, end: dt.date, n: int = 19) -> DataFrame:
    """``(ticker, day, open, avg)``: for trading days in [start, end] with at
    least ``n`` earlier trading days, the mean open of the ``n`` preceding days.

    The window runs over every earlier day (the frame may reach before
    ``start``); the range filter is applied after it.
    """
    days = trading_days(prices, upto=end)
    frame = Window.partitionBy("ticker").orderBy("day").rowsBetween(-n, -1)
    averaged = days.select("ticker", "day", "open", F.avg("open").over(frame).alias("avg"),
                           F.count("open").over(frame).alias("_k"))
    return (averaged.where(F.col("day").between(F.lit(start), F.lit(end)) & (F.col("_k") == n))
            .select("ticker", "day", "open", "avg"))


def fill_calendar(averages: DataFrame, start: dt.date) -> DataFrame:
    """Every calendar day from ``start`` through each ticker's last row.

    A missing day takes the open of the ticker's next row and the avg of its
    previous row (0 when there is none). Each row expands into the days since
    its predecessor, so no per-ticker state is collected.
    """
    w = Window.partitionBy("ticker").orderBy("day")
    lagged = averages.select("ticker", "day", "open", "avg",
                             F.lag("day").over(w).alias("_pday"), F.lag("avg").over(w).alias("_pavg"))
    first = F.coalesce(F.date_add("_pday", 1), F.lit(start))
    span = F.when(first <= F.col("day"), F.sequence(first, F.col("day"))).otherwise(F.array(F.col("day")))
    filled = lagged.select("ticker", "day", "open", "avg", "_pavg", F.explode(span).alias("d"))
    return filled.select(
        "ticker", F.col("d").alias("day"), "open",
        F.when(F.col("d") == F.col("day"), F.col("avg"))
        .otherwise(F.coalesce(F.col("_pavg"), F.lit(0.0))).alias("avg"))


def open_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(ticker, p50, p90)``: approximate percentiles of each ticker's opens.

    The Greenwald-Khanna summary keeps rank error within 1/accuracy of the
    ticker's row count and merges across partial aggregates.
    """
    days = trading_days(prices)
    q = F.percentile_approx("open", [0.5, 0.9], accuracy)
    return days.groupBy("ticker").agg(q.alias("_q")).select(
        "ticker", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
