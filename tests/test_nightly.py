"""The nightly refresh: results equal to separate batch runs, all-or-nothing publishing, harmless repeats."""

import datetime as dt
import os

import pytest
from conftest import data_root
from oracle import assert_same_rows

from equity_trends.plans import drops, nightly
from equity_trends.plans import sector_trends as st
from equity_trends.plans import ticker_stats as ts
from equity_trends.plans import trend_groups as tg
from equity_trends.schemas import LISTING_SCHEMA, PRICE_SCHEMA
from equity_trends.sources import load_drops, load_listings, load_prices, quarantine_price_lines

LINES = "file_name string, line_no int, line string, landed_at timestamp"


def _table(scratch) -> str:
    return "night_" + os.path.basename(scratch).replace("-", "_")


@pytest.mark.parametrize("sf", ["odd"])
def test_equals_the_batch_analyses_of_merged_tables(spark, scratch, sf):
    root, table = data_root(sf), _table(scratch)
    prices, listings = load_prices(spark, root), load_listings(spark, root)
    price_drops, listing_drops = load_drops(spark, root, "price_drops"), load_drops(spark, root, "listing_drops")
    nightly.create_snapshot(table, prices, listings)
    found = nightly.refresh(spark, table, price_drops, listing_drops)
    prices, listings = drops.merged_prices(prices, price_drops), drops.merged_listings(listings, listing_drops)
    want = {
        "prices": prices,
        "listings": listings,
        "rejected": quarantine_price_lines(price_drops),
        "ranking": ts.rank_by_change(ts.ticker_stats(prices)),
        "sector_trends": st.sector_trends(prices, listings),
        "trend_groups": tg.trend_groups(prices, listings),
    }
    for name, rows in want.items():
        assert_same_rows(found.read(name).toPandas(), rows.toPandas())
    entries = spark.table(table).collect()
    nightly.refresh(spark, table, price_drops, listing_drops)
    assert sorted(map(str, spark.table(table).collect())) == sorted(map(str, entries))


@pytest.fixture()
def small(spark, scratch):
    """A made-up history of two companies that share a trend, and a correction that parts them."""
    row = lambda ticker, day, close: (ticker, close, close, close, close, close, 10, dt.date.fromisoformat(day))
    days = [f"{y}-{m}" for y in (2016, 2017, 2018) for m in ("01-04", "12-05")]
    prices = [row(t, day, 10.0 if day.endswith("01-04") else 11.0) for t in ("AAAA", "BBBB") for day in days]
    listings = [("AAAA", "NYSE", "Alpha", "X", "x"), ("BBBB", "NYSE", "Beta", "X", "x")]
    nightly.create_snapshot(
        _table(scratch), spark.createDataFrame(prices, PRICE_SCHEMA), spark.createDataFrame(listings, LISTING_SCHEMA)
    )
    lines = lambda *texts: spark.createDataFrame(
        [(f"f{len(texts)}", n, text, dt.datetime(2019, 4, 1)) for n, text in enumerate(texts, 1)], LINES
    )
    nightly.refresh(spark, _table(scratch), lines().limit(0), lines().limit(0))
    return _table(scratch), lines("BBBB,1,12.0,1,1,1,7,2018-12-05", "BBBB,1,,1,1,1,7,2018-12-05"), lines("CCCC,NYSE,Gamma,X,x")


def _groups(spark, table):
    return [tuple(r) for r in nightly.Snapshot(spark, table).read("trend_groups").collect()]


@pytest.mark.parametrize("step", ["listings", "trend_groups"])
def test_a_stopped_run_changes_nothing_for_readers(spark, small, monkeypatch, step):
    table, price_drops, listing_drops = small
    before = spark.table(table).collect()
    assert _groups(spark, table) == [(10, 10, 10, 2, ["Alpha", "Beta"])]
    write = nightly.Snapshot.write

    def stop_at_step(self, dataset, rows):
        if dataset == step:
            raise KeyboardInterrupt
        return write(self, dataset, rows)

    monkeypatch.setattr(nightly.Snapshot, "write", stop_at_step)
    with pytest.raises(KeyboardInterrupt):
        nightly.refresh(spark, table, price_drops, listing_drops)
    assert spark.table(table).collect() == before
    monkeypatch.undo()
    after = nightly.refresh(spark, table, price_drops, listing_drops)
    assert _groups(spark, table) == []
    assert [r.ticker for r in after.read("listings").orderBy("ticker").collect()] == ["AAAA", "BBBB", "CCCC"]
    assert [(r.line_no, r.reason) for r in after.read("rejected").collect()] == [(2, "close")]


def test_only_changed_months_get_new_folders(spark, small):
    table, price_drops, listing_drops = small
    before = nightly.Snapshot(spark, table).monthly["prices"]
    after = nightly.refresh(spark, table, price_drops, listing_drops).monthly["prices"]
    assert [m.isoformat() for m in after if after[m] != before[m]] == ["2018-12-01"]
