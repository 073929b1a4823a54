"""Restated ranks against two full rankings, and sector correlations against hand-made values."""

import datetime as dt

import pytest
from conftest import data_root
from oracle import assert_same_rows, duckdb_result

from equity_trends.plans import drops, restatements, sector_correlation
from equity_trends.plans import ticker_stats as ts
from equity_trends.schemas import LISTING_SCHEMA, PRICE_SCHEMA
from equity_trends.sources import load_drops, load_prices


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_restatements_equal_two_full_rankings(spark, sf):
    root = data_root(sf)
    prices, landed = load_prices(spark, root), load_drops(spark, root, "price_drops")
    ranked = lambda rows: ts.rank_by_change(ts.ticker_stats(rows)).toPandas().set_index("ticker")
    old, new = ranked(prices), ranked(drops.merged_prices(prices, landed))
    valid = drops.valid_price_drops(landed).toPandas()
    valid = valid[(valid.date >= dt.date(2008, 1, 1)) & (valid.date <= dt.date(2018, 12, 31))]
    want = valid.groupby("ticker")["date"].nunique().rename("n_days").to_frame()
    for name in ("rank", "pct_change"):
        want[f"old_{name}"], want[f"new_{name}"] = old[name], new[name]
    want = want.astype({"old_rank": "Int64"}).reset_index()
    got = restatements.run_ranking_restatements(spark, root).toPandas().astype({"old_rank": "Int64"})
    assert_same_rows(got, want[list(got.columns)])
    assert len(want) > 0


def _price(ticker, day, close):
    return (ticker, close, close, close, close, close, 10, dt.date.fromisoformat(day))


def test_a_new_ticker_has_no_old_rank(spark):
    prices = [_price("AAAA", "2010-01-04", 10.0), _price("AAAA", "2011-01-04", 11.0), _price("ZERO", "2010-01-04", 0.0)]
    lines = ["BBBB,1,1.0,1,1,1,7,2010-01-05", "BBBB,1,3.0,1,1,1,7,2010-01-06", "AAAA,1,5.0,1,1,1,7,2011-01-04", "AAAA,1,9,1,1,1,7,2019-04-01"]
    landed = [("f", n, line, dt.datetime(2019, 4, 1)) for n, line in enumerate(lines)]
    landed = spark.createDataFrame(landed, "file_name string, line_no int, line string, landed_at timestamp")
    found = restatements.ranking_restatements(spark.createDataFrame(prices, PRICE_SCHEMA), landed).collect()
    assert sorted(map(tuple, found)) == [("AAAA", 1, 1, 2, 10.0, -50.0), ("BBBB", 2, None, 1, None, 200.0)]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_sector_correlation_matches_sql(spark, sf):
    want = duckdb_result(sector_correlation.SECTOR_CORRELATION_SQL, data_root(sf))
    assert_same_rows(sector_correlation.run_sector_correlation(spark, data_root(sf)).toPandas(), want)


def test_sector_correlation_of_few_months(spark):
    closes = {"UPUP": [1, 2, 1, 3], "DOWN": [4, 2, 4, 1], "FLAT": [5, 5, 5, 5], "ONCE": [1, 2], "NONE": [0, 2, 0, 3]}
    days = ["2010-01-04", "2010-01-05", "2010-02-04", "2010-02-05"]
    prices = [_price(t, day, float(c)) for t, values in closes.items() for day, c in zip(days, values)]
    listings = [(t, "NYSE", t, None if t == "NULL" else t, "x") for t in [*closes, "UPUP", "NULL"]]
    months = sector_correlation.sector_months(
        spark.createDataFrame(prices, PRICE_SCHEMA), spark.createDataFrame(listings, LISTING_SCHEMA)
    )
    found = {(r.sector_a, r.sector_b): (r.n_months, r.correlation) for r in sector_correlation.sector_correlation(months).collect()}
    assert found.pop(("DOWN", "UPUP")) == (2, pytest.approx(-1.0))
    assert found == {
        ("DOWN", "FLAT"): (2, None),
        ("DOWN", "ONCE"): (1, None),
        ("FLAT", "ONCE"): (1, None),
        ("FLAT", "UPUP"): (2, None),
        ("ONCE", "UPUP"): (1, None),
    }
