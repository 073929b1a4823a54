"""Volatility and neighbouring trends against SQL and values worked out by hand."""

import datetime as dt

import pytest
from conftest import data_root
from oracle import assert_same_rows, duckdb_result

from equity_trends.plans import trend_groups, volatility
from equity_trends.schemas import PRICE_SCHEMA


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_volatility_matches_sql(spark, sf):
    want = duckdb_result(volatility.ROLLING_VOLATILITY_SQL, data_root(sf))
    assert_same_rows(volatility.run_rolling_volatility(spark, data_root(sf)).toPandas(), want)
    assert len(want) > 0


def test_volatility_of_a_few_days(spark):
    """Changes of +100%, -50% and +100% over days with repeats, zeros and values that are no price."""
    closes = [(1, 5.0), (1, 10.0), (2, 0.0), (3, 20.0), (3, 20.0), (4, float("nan")), (5, 10.0), (6, float("inf")), (9, 20.0)]
    rows = [("AAAA", c, c, c, c, c, 1, dt.date(2018, 1, day)) for day, c in closes]
    found = volatility.rolling_volatility(spark.createDataFrame(rows, PRICE_SCHEMA), days=2).collect()
    spread = pytest.approx(150 / 2**0.5)
    assert sorted((r.date.day, r.volatility) for r in found) == [(5, spread), (9, spread)]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_neighbouring_trends_match_sql(spark, sf):
    want = duckdb_result(trend_groups.NEAR_TREND_GROUPS_SQL, data_root(sf))
    assert_same_rows(trend_groups.run_near_trend_groups(spark, data_root(sf)).toPandas(), want)


def test_neighbouring_trends_of_a_few_companies(spark):
    trends = [("A", 0, 0, 0), ("B", 0, 0, 0), ("C", 1, -1, 1), ("D", 2, 0, 0), ("E", 0, 2, 0)]
    rows = spark.createDataFrame(trends, "name string, pct_2016 long, pct_2017 long, pct_2018 long")
    found = sorted(map(tuple, trend_groups.near_trend_groups(rows).collect()))
    assert found == [(0, 0, 0, 1, -1, 1, 2, 1), (1, -1, 1, 2, 0, 0, 1, 1)]
