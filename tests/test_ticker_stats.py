import pytest
from conftest import data_root
from oracle import assert_matches_sql

from equity_trends.plans import ticker_stats as ts

ORACLES = [
    (ts.run_ticker_stats, ts.TICKER_STATS_SQL, True),
    (ts.run_ticker_stats_rounded, ts.TICKER_STATS_ROUNDED_SQL, True),
    (ts.run_ticker_stats_low_high, ts.TICKER_STATS_LOW_HIGH_SQL, True),
    (ts.run_rank_by_change, ts.RANK_BY_CHANGE_SQL, False),
    (ts.run_top_movers, ts.TOP_MOVERS_SQL, False),
    (ts.run_first_last_close, ts.FIRST_LAST_CLOSE_SQL, False),
    (ts.run_price_extremes, ts.PRICE_EXTREMES_SQL, False),
    (ts.run_avg_volume, ts.AVG_VOLUME_SQL, False),
    (ts.run_ticker_year_change, ts.TICKER_YEAR_CHANGE_SQL, False),
    (ts.run_ticker_year_stats, ts.TICKER_YEAR_STATS_SQL, False),
    (ts.run_date_window, ts.DATE_WINDOW_SQL, False),
    (ts.run_date_after, ts.DATE_AFTER_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,ordered", ORACLES, ids=[q.__name__ for q, _, _ in ORACLES])
def test_matches_sql(spark, sf, query, sql, ordered):
    root = data_root(sf)
    assert_matches_sql(query(spark, root), sql, root, ordered=ordered)
