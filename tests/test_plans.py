"""Physical plans: filters reach the scan, no Python runs per row, top-k needs no global sort."""

import pytest
from conftest import data_root

from equity_trends.plans import drops, reports
from equity_trends.plans import sector_trends as st
from equity_trends.plans import ticker_stats as ts
from equity_trends.plans import trend_groups as tg


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    ts.run_ticker_stats, ts.run_top_movers, st.run_sector_trends, tg.run_trend_groups,
    reports.run_sector_report, reports.run_trend_report, drops.run_validate_prices, drops.run_read_listings,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, query):
    plan = _plan(query(spark, data_root("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_date_window_is_pushed_into_the_scan(spark):
    plan = _plan(ts.run_ticker_stats(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2008-01-01), LessThanOrEqual(date,2018-12-31)" in plan


def test_only_used_columns_are_read(spark):
    plan = _plan(st.run_sector_trends(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<ticker:string,close:double,volume:bigint,date:date>" in plan


def test_top_k_is_a_per_partition_top_k(spark):
    plan = _plan(ts.run_top_movers(spark, data_root("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_names_are_gathered_for_the_first_groups_only(spark):
    plan = _plan(tg.run_first_groups(spark, data_root("sf0.001")))
    assert 0 <= plan.index("collect_list") < plan.index("TakeOrderedAndProject")
    assert plan.count("TakeOrderedAndProject") == 1


def test_aggregations_combine_before_the_shuffle(spark):
    plan = _plan(st.run_sector_trends(spark, data_root("sf0.001")))
    assert "partial_min(struct(date" in plan and "partial_sum" in plan


def test_one_scan_of_the_prices(spark):
    plan = _plan(tg.run_trend_groups(spark, data_root("sf0.001")))
    assert plan.count("daily_prices.parquet") == 1
