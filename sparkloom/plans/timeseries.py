"""Price jobs over the ``stock_prices`` table.

Query functions take ``(spark, data_dir)`` and return a DataFrame. ``*_SQL``
constants state the results in plain SQL over tables named like the inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import timeseries as ts
from ..sources.sinks import joined_line, write_lines
from ..sources.tables import SCHEMAS, read_table
from ..sources.text import read_delimited

# Default parameters of the price jobs.
ENDPOINT_START, ENDPOINT_END = dt.date(1990, 1, 1), dt.date(2000, 1, 3)
GROWTH_PERIODS = [("19900101-20000103", dt.date(1990, 1, 1), dt.date(2000, 1, 3)),
                  ("20050102-20140131", dt.date(2005, 1, 2), dt.date(2014, 1, 31))]
LOOKBACK_AS_OF, LOOKBACK_DAYS = dt.date(2013, 10, 1), 20
AVERAGE_START, AVERAGE_END, AVERAGE_DAYS = dt.date(2013, 10, 1), dt.date(2013, 10, 31), 19


def _prices(spark, data_dir):
    return read_table(spark, data_dir, "stock_prices")


def price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily prices: real dates, one row per (ticker, day), double prices."""
    clean, _ = ts.ingest(_prices(spark, data_dir))
    return clean


def period_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last open of each ticker between 1990-01-01 and 2000-01-03."""
    return ts.period_endpoints(_prices(spark, data_dir), ENDPOINT_START, ENDPOINT_END)


def growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening-price growth per ticker over the two fixed periods, best first."""
    return ts.order_growth(ts.growth(_prices(spark, data_dir), GROWTH_PERIODS))


def price_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's largest fall of the opening price within the two growth periods."""
    return ts.drawdown(_prices(spark, data_dir), GROWTH_PERIODS)


def lookback_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's 20th most recent trading day on or before 2013-10-01."""
    return ts.lookback_start(_prices(spark, data_dir), LOOKBACK_AS_OF, LOOKBACK_DAYS)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean open of the 19 previous trading days, for October 2013's trading days."""
    return ts.moving_average(_prices(spark, data_dir), AVERAGE_START, AVERAGE_END, AVERAGE_DAYS)


def filled_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The October 2013 moving averages with every calendar day filled in."""
    return ts.fill_calendar(moving_average(spark, data_dir), AVERAGE_START)


def approx_open_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each ticker's opens."""
    return ts.open_quantiles(_prices(spark, data_dir))


# Complete jobs -------------------------------------------------------------

def run_price_ingest(spark: SparkSession, csv_path: str, out_dir: str) -> None:
    """Read CSV prices with the declared schema, quarantine impossible dates, write the clean table."""
    prices = read_delimited(spark, csv_path, SCHEMAS["stock_prices"], sep=",")
    clean, quarantined = ts.ingest(prices)
    clean.write.mode("errorifexists").parquet(f"{out_dir}/prices")
    quarantined.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")


def run_growth_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write each period's ranking as tab-separated text, one folder per period."""
    g = ts.growth(_prices(spark, data_dir), GROWTH_PERIODS).persist()
    for label, _, _ in GROWTH_PERIODS:
        write_lines(g.where(F.col("period") == label), f"{out_dir}/{label}",
                    joined_line("\t", "ticker", "first_open", "last_open", "growth"),
                    sort_by=[F.col("growth").desc_nulls_last(), F.col("ticker")])
    g.unpersist()


def run_moving_average_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the calendar-filled moving averages as tab-separated text."""
    write_lines(filled_moving_average(spark, data_dir), out_dir,
                joined_line("\t", "ticker", "day", "open", "avg"), sort_by=[F.col("ticker"), F.col("day")])


# Plain-SQL statements of the results --------------------------------------

_DAYS = """p AS (
  SELECT DISTINCT ON (ticker, d) ticker, d AS day, CAST(open AS DOUBLE) AS open
  FROM (SELECT *, CAST(TRY_STRPTIME(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM stock_prices)
  WHERE d IS NOT NULL AND strftime(d, '%Y%m%d') = CAST(date AS VARCHAR) AND open IS NOT NULL)"""

PRICE_INGEST_SQL = """
SELECT DISTINCT ON (ticker, d) ticker, d AS day, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
       CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close, volume
FROM (SELECT *, CAST(TRY_STRPTIME(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM stock_prices)
WHERE d IS NOT NULL AND strftime(d, '%Y%m%d') = CAST(date AS VARCHAR)
"""

PERIOD_ENDPOINTS_SQL = f"""
WITH {_DAYS}
SELECT ticker, arg_min(open, day) AS first_open, arg_max(open, day) AS last_open
FROM p WHERE day BETWEEN DATE '1990-01-01' AND DATE '2000-01-03' GROUP BY ticker
"""

GROWTH_RANKING_SQL = f"""
WITH {_DAYS},
t AS (
  SELECT '19900101-20000103' AS period, * FROM p WHERE day BETWEEN DATE '1990-01-01' AND DATE '2000-01-03'
  UNION ALL
  SELECT '20050102-20140131', * FROM p WHERE day BETWEEN DATE '2005-01-02' AND DATE '2014-01-31'),
e AS (SELECT period, ticker, arg_min(open, day) AS first_open, arg_max(open, day) AS last_open
      FROM t GROUP BY period, ticker)
SELECT period, ticker, first_open, last_open,
       CASE WHEN first_open <> 0 THEN last_open / first_open END AS growth
FROM e
"""

LOOKBACK_START_SQL = f"""
WITH {_DAYS},
r AS (SELECT ticker, day, row_number() OVER (PARTITION BY ticker ORDER BY day DESC) AS k
      FROM p WHERE day <= DATE '2013-10-01')
SELECT ticker, day AS first_day FROM r WHERE k = 20
"""

MOVING_AVERAGE_SQL = f"""
WITH {_DAYS},
w AS (SELECT ticker, day, open,
             avg(open) OVER (PARTITION BY ticker ORDER BY day ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING) AS avg,
             count(open) OVER (PARTITION BY ticker ORDER BY day ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING) AS k
      FROM p)
SELECT ticker, day, open, avg FROM w
WHERE day BETWEEN DATE '2013-10-01' AND DATE '2013-10-31' AND k = 19
"""

FILLED_MOVING_AVERAGE_SQL = f"""
WITH ma AS ({MOVING_AVERAGE_SQL}),
l AS (SELECT *, lag(day) OVER (PARTITION BY ticker ORDER BY day) AS pday,
             lag(avg) OVER (PARTITION BY ticker ORDER BY day) AS pavg FROM ma),
x AS (SELECT ticker, day, open, avg, pavg,
             CAST(unnest(generate_series(coalesce(pday + 1, DATE '2013-10-01'), day, INTERVAL 1 DAY)) AS DATE) AS d
      FROM l)
SELECT ticker, d AS day, open, CASE WHEN d = day THEN avg ELSE coalesce(pavg, 0.0) END AS avg FROM x
"""

PRICE_DRAWDOWN_SQL = """
WITH days AS (
    SELECT DISTINCT ticker, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS day, CAST(open AS DOUBLE) AS open
    FROM stock_prices WHERE open > 0 AND isfinite(open)
), periods(period, lo, hi) AS (
    VALUES ('19900101-20000103', DATE '1990-01-01', DATE '2000-01-03'), ('20050102-20140131', DATE '2005-01-02', DATE '2014-01-31')
), inside AS (
    SELECT period, ticker, day, open FROM days JOIN periods ON day BETWEEN lo AND hi
), peaks AS (
    SELECT *, max(open) OVER (PARTITION BY period, ticker ORDER BY day) AS peak FROM inside
), falls AS (
    SELECT *, 1 - open / peak AS fall FROM peaks
), worst AS (
    SELECT period, ticker, max(fall) AS drawdown FROM falls GROUP BY period, ticker
), troughs AS (
    SELECT f.period, f.ticker, min(f.day) AS trough_day, arg_min(f.peak, f.day) AS peak
    FROM falls f JOIN worst w ON f.period = w.period AND f.ticker = w.ticker AND f.fall = w.drawdown AND w.drawdown > 0
    GROUP BY f.period, f.ticker
)
SELECT w.period, w.ticker, w.drawdown,
       (SELECT min(i.day) FROM inside i WHERE i.period = t.period AND i.ticker = t.ticker AND i.open = t.peak) AS peak_day, t.trough_day
FROM worst w LEFT JOIN troughs t ON w.period = t.period AND w.ticker = t.ticker
"""
