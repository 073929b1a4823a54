"""The end-to-end jobs: stored outputs, printed lines and the failing check."""

import datetime as dt
import os

import pytest
from conftest import data_root
from oracle import assert_same_rows

from equity_trends.plans import jobs
from equity_trends.plans import sector_trends as st
from equity_trends.plans import ticker_stats as ts
from equity_trends.plans import trend_groups as tg
from equity_trends.schemas import PRICE_SCHEMA
from equity_trends.sources import InvalidPriceRow, load_listings, load_prices, table_path


def _lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as f:
                out.extend(f.read().splitlines())
    return out


def test_ticker_stats_job(spark, scratch):
    root = data_root("sf0.01")
    out = os.path.join(scratch, "job1")
    got = jobs.run_job(spark, 1, table_path(root, "daily_prices"), None, out)
    assert_same_rows(got.orderBy("rank").toPandas(), ts.run_rank_by_change(spark, root).orderBy("rank").toPandas(), ordered=True)
    lines = _lines(os.path.join(out, "report"))
    assert 1 <= len(lines) <= 10
    assert all(line.startswith("(") and line.endswith(")") for line in lines)


def test_sector_trends_job(spark, scratch):
    root = data_root("sf0.01")
    out = os.path.join(scratch, "job2")
    got = jobs.run_sector_job(spark, table_path(root, "daily_prices"), table_path(root, "stock_listings"), out)
    assert_same_rows(got.toPandas(), st.run_sector_trends(spark, root).toPandas())
    lines = _lines(os.path.join(out, "report"))
    assert len(lines) == got.select("sector").distinct().count()
    assert all(line.startswith("Risultati per il settore : ") for line in lines)


def test_trend_groups_job_any_number_but_one(spark, scratch):
    root = data_root("sf0.01")
    out = os.path.join(scratch, "job3")
    got = jobs.run_job(spark, 2, table_path(root, "daily_prices"), table_path(root, "stock_listings"), out)
    want = tg.run_first_groups(spark, root)
    assert_same_rows(got.drop("line").orderBy("rank").toPandas(), want.orderBy("rank").toPandas(), ordered=True)
    assert _lines(os.path.join(out, "report")) == [r["line"] for r in got.orderBy("rank").collect()]
    stored = spark.read.parquet(os.path.join(out, "trend_groups"))
    assert stored.count() == tg.run_trend_groups(spark, root).count()


@pytest.mark.parametrize("bad", [
    ("ticker", {"ticker": None}),
    ("close", {"close": float("nan")}),
    ("volume", {"volume": None}),
    ("date", {"date": None}),
])
def test_jobs_stop_on_an_unusable_row_outside_the_window(spark, scratch, bad):
    reason, change = bad
    root = data_root("sf0.001")
    # A made-up broken row, dated long before every analysis window.
    row = {"ticker": "BROKE", "open": 1.0, "close": 1.0, "adj_close": 1.0, "low": 1.0, "high": 1.0,
           "volume": 1, "date": dt.date(1999, 1, 4), **change}
    broken = load_prices(spark, root).unionByName(spark.createDataFrame([row], PRICE_SCHEMA))
    listings = load_listings(spark, root)
    for i, run in enumerate([
        lambda out: jobs.ticker_stats_job(spark, broken, out),
        lambda out: jobs.sector_trends_job(spark, broken, listings, out),
        lambda out: jobs.trend_groups_job(spark, broken, listings, out),
    ]):
        out = os.path.join(scratch, f"run{i}")
        with pytest.raises(InvalidPriceRow, match=f"^{reason} check failed"):
            run(out)
        assert not os.path.exists(os.path.join(out, "report"))
