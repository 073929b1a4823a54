"""Sketch-based queries stay within their stated error of the exact answers."""

import math

import pytest
from conftest import data_root

from equity_trends.plans import sector_trends as st
from equity_trends.operators.summaries import summary_change
from equity_trends.sources import load_listings, load_prices


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ticker_count_within_five_percent(spark, sf):
    root = data_root(sf)
    exact = {(r["sector"], r["year"]): r["n_tickers"] for r in st.run_sector_year_counts(spark, root).collect()}
    approx = {(r["sector"], r["year"]): r["n_tickers"] for r in st.run_sector_ticker_count_approx(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert approx[key] >= 1
        assert abs(approx[key] - n) <= 0.05 * n


def test_ticker_count_of_a_large_sector(spark):
    # Made-up tickers, all in one sector.
    ids = spark.range(100_000).selectExpr("concat('T', id) AS ticker")
    prices = ids.selectExpr("ticker", "1.0D AS open", "1.0D AS close", "1.0D AS adj_close", "1.0D AS low",
                            "1.0D AS high", "1L AS volume", "DATE'2015-06-01' AS date")
    listings = ids.selectExpr("ticker", "'X' AS exchange", "ticker AS name", "'S' AS sector", "'I' AS industry")
    [row] = st.sector_ticker_count_approx(prices, listings).collect()
    assert abs(row["n_tickers"] - 100_000) <= 5_000


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_median_is_a_change_near_the_middle(spark, sf):
    root = data_root(sf)
    prices, listings = load_prices(spark, root), load_listings(spark, root)
    changes = st.sector_rollup(prices, listings).select("sector", "year", summary_change().alias("pct"))
    per_group = {}
    for r in changes.where("pct IS NOT NULL").collect():
        per_group.setdefault((r["sector"], r["year"]), []).append(r["pct"])
    got = {(r["sector"], r["year"]): r for r in st.run_sector_change_median_approx(spark, root).collect()}
    assert got.keys() == per_group.keys()
    for key, values in per_group.items():
        values.sort()
        n = len(values)
        assert got[key]["n_changes"] == n
        target = math.ceil(n / 2)
        positions = [i + 1 for i, v in enumerate(values) if v == got[key]["median_pct_change"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
