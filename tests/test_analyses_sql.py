"""Sector trends, trend groups, reports and quality reports against SQL oracles."""

import pytest
from conftest import data_root
from oracle import assert_matches_sql

from equity_trends.plans import data_quality as dq
from equity_trends.plans import drawdown
from equity_trends.plans import reports as rp
from equity_trends.plans import sector_trends as st
from equity_trends.plans import trend_groups as tg

ORACLES = [
    (drawdown.run_max_drawdown, drawdown.MAX_DRAWDOWN_SQL),
    (st.run_sector_trends, st.SECTOR_TRENDS_SQL),
    (st.run_sector_trends_2008_2018, st.SECTOR_TRENDS_2008_2018_SQL),
    (st.run_join_sector, st.JOIN_SECTOR_SQL),
    (st.run_ticker_year_rollup, st.TICKER_YEAR_ROLLUP_SQL),
    (st.run_sector_year_means, st.SECTOR_YEAR_MEANS_SQL),
    (st.run_sector_year_change, st.SECTOR_YEAR_CHANGE_SQL),
    (st.run_sector_annual_volume, st.SECTOR_ANNUAL_VOLUME_SQL),
    (st.run_sector_company_change, st.SECTOR_COMPANY_CHANGE_SQL),
    (st.run_sector_year_counts, st.SECTOR_YEAR_COUNTS_SQL),
    (tg.run_join_company, tg.JOIN_COMPANY_SQL),
    (tg.run_ticker_trend_grid, tg.TICKER_TREND_GRID_SQL),
    (tg.run_company_trend, tg.COMPANY_TREND_SQL),
    (tg.run_company_trend_gaps, tg.COMPANY_TREND_GAPS_SQL),
    (tg.run_group_by_trend, tg.GROUP_BY_TREND_SQL),
    (tg.run_trend_groups, tg.TREND_GROUPS_SQL),
    (tg.run_trend_group_members, tg.TREND_GROUP_MEMBERS_SQL),
    (tg.run_first_groups, tg.FIRST_GROUPS_SQL),
    (tg.run_trend_groups_latest, tg.TREND_GROUPS_LATEST_SQL),
    (rp.run_company_trend_labels, rp.COMPANY_TREND_LABELS_SQL),
    (rp.run_trend_report, rp.TREND_REPORT_SQL),
    (rp.run_trend_report_braces, rp.TREND_REPORT_BRACES_SQL),
    (dq.run_tied_price_days, dq.TIED_PRICE_DAYS_SQL),
    (dq.run_repeated_price_rows, dq.REPEATED_PRICE_ROWS_SQL),
    (dq.run_dedup_daily_prices, dq.DEDUP_DAILY_PRICES_SQL),
    (dq.run_unlisted_tickers, dq.UNLISTED_TICKERS_SQL),
    (dq.run_duplicate_listings, dq.DUPLICATE_LISTINGS_SQL),
    (dq.run_company_tickers, dq.COMPANY_TICKERS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", ORACLES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in ORACLES])
def test_matches_sql(spark, sf, query, sql):
    root = data_root(sf)
    assert_matches_sql(query(spark, root), sql, root)
