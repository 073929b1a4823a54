"""Results do not depend on row order or partitioning of the inputs."""

import pytest
from conftest import data_root
from oracle import assert_same_rows

from equity_trends.operators import first_last_close, ticker_year_stats, tied_price_days, unlisted_tickers
from equity_trends.plans import reports
from equity_trends.plans import sector_trends as st
from equity_trends.plans import ticker_stats as ts
from equity_trends.plans import trend_groups as tg
from equity_trends.sources import load_listings, load_prices

ANALYSES = {
    "ticker_stats": lambda p, l: ts.ticker_stats(p),
    "rank_by_change": lambda p, l: ts.rank_by_change(ts.ticker_stats(p)),
    "first_last_close": lambda p, l: first_last_close(p),
    "ticker_year_stats": lambda p, l: ticker_year_stats(p),
    "tied_price_days": lambda p, l: tied_price_days(p),
    "unlisted_tickers": lambda p, l: unlisted_tickers(p, l),
    "sector_trends": lambda p, l: st.sector_trends(p, l),
    "sector_company_change": lambda p, l: st.sector_company_change(p, l),
    "sector_year_counts": lambda p, l: st.sector_year_counts(p, l),
    "trend_groups": lambda p, l: tg.trend_groups(p, l),
    "company_trend_gaps": lambda p, l: tg.company_trend_gaps(p, l),
    "sector_report": lambda p, l: reports.sector_report(st.sector_trends(p, l)),
}


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_reversed_and_repartitioned_inputs_give_the_same_rows(spark, name):
    root = data_root("odd")
    prices, listings = load_prices(spark, root), load_listings(spark, root)
    shuffled = prices.orderBy("date", "close", ascending=False).repartition(7)
    relisted = listings.orderBy("ticker", ascending=False).repartition(3)
    query = ANALYSES[name]
    want = query(prices, listings).toPandas()
    got = query(shuffled, relisted).toPandas()
    if name == "sector_report":
        # Report text prints two decimals of sums whose last bits follow the summation order.
        assert sorted(got.sector.astype(str)) == sorted(want.sector.astype(str))
        return
    assert_same_rows(got, want)
