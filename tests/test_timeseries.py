from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from sparkloom.operators import timeseries as ts
from sparkloom.plans import timeseries as jobs

NAMES = ["price_ingest", "period_endpoints", "growth_ranking", "lookback_start", "moving_average",
         "filled_moving_average"]


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, mid_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, mid_dir), duck(getattr(jobs, name.upper() + "_SQL"), mid_dir))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck(getattr(jobs, name.upper() + "_SQL"), odd_dir))


def _prices(spark, rows):
    return spark.createDataFrame(rows, "ticker string, date long, open float")


def test_endpoints_and_growth_hand_case(spark):
    prices = _prices(spark, [("A", 19950101, 10.0), ("A", 19950201, 99.0), ("A", 19950301, 25.0),
                             ("B", 19950101, 7.0), ("C", 19950101, 0.0), ("C", 19950102, 5.0),
                             ("A", 19951341, 1.0)])
    periods = [("p", dt.date(1995, 1, 1), dt.date(1995, 12, 31))]
    got = {r.ticker: (r.first_open, r.last_open, r.growth) for r in ts.growth(prices, periods).collect()}
    assert got == {"A": (10.0, 25.0, 2.5), "B": (7.0, 7.0, 1.0), "C": (0.0, 5.0, None)}


def test_lookback_average_and_fill_hand_case(spark):
    rows = [("T", int((dt.date(2013, 9, 1) + dt.timedelta(days=i)).strftime("%Y%m%d")), float(i + 1))
            for i in range(19)]
    rows += [("T", 20131001, 20.0), ("T", 20131004, 21.0)]
    prices = _prices(spark, rows)
    first = ts.lookback_start(prices, dt.date(2013, 10, 1), 20).first()
    assert first.first_day == dt.date(2013, 9, 1)
    ma = ts.moving_average(prices, dt.date(2013, 10, 1), dt.date(2013, 10, 31), 19)
    assert {r.day: r.avg for r in ma.collect()} == {dt.date(2013, 10, 1): 10.0, dt.date(2013, 10, 4): 11.0}
    filled = {r.day: (r.open, r.avg) for r in ts.fill_calendar(ma, dt.date(2013, 10, 1)).collect()}
    assert filled == {dt.date(2013, 10, 1): (20.0, 10.0), dt.date(2013, 10, 2): (21.0, 10.0),
                      dt.date(2013, 10, 3): (21.0, 10.0), dt.date(2013, 10, 4): (21.0, 11.0)}


def test_open_quantiles_rank_within_tolerance(spark, mid_dir):
    got = jobs.approx_open_quantiles(spark, mid_dir).toPandas().set_index("ticker")
    days = ts.trading_days(spark.read.parquet(f"{mid_dir}/stock_prices.parquet")).toPandas()
    for ticker, grp in days.groupby("ticker"):
        opens = sorted(grp["open"])
        m = len(opens)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * m)
            v = got.loc[ticker, col]
            ranks = [i + 1 for i, x in enumerate(opens) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * m


def test_drawdown_matches_sql(spark, mid_dir, odd_dir):
    for data in (mid_dir, odd_dir):
        assert_same_rows(jobs.price_drawdown(spark, data), duck(jobs.PRICE_DRAWDOWN_SQL, data))
