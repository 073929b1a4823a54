"""Listings with the days they hold, and prices under the sector of their day."""

import datetime as dt
import os
from collections import defaultdict

import brute
import pandas as pd
import pytest
from conftest import data_root

from equity_trends.plans import listing_history as lh
from equity_trends.schemas import LISTING_SCHEMA, PRICE_SCHEMA

LINES = "file_name string, line_no int, line string, landed_at timestamp"


def _table(scratch) -> str:
    return "listed_" + os.path.basename(scratch).replace("-", "_")


@pytest.fixture()
def lines(spark):
    def make(*rows):
        return spark.createDataFrame([(f, n, text, dt.datetime.fromisoformat(at)) for f, n, text, at in rows], LINES)

    return make


@pytest.fixture()
def small(spark, scratch):
    """A made-up ticker with two stored listings and one without any, priced on four days."""
    days = ["2018-01-30", "2018-02-10", "2018-02-11", "2018-03-01"]
    prices = [(t, 1.0, 1.0, 1.0, 1.0, 1.0, 10, dt.date.fromisoformat(d)) for t in ("AAAA", "BBBB") for d in days]
    listings = [("AAAA", "NYSE", "Alpha", "Old", "x"), ("AAAA", "NASDAQ", "Alpha", None, "x")]
    lh.create_listing_history(
        _table(scratch), spark.createDataFrame(prices, PRICE_SCHEMA), spark.createDataFrame(listings, LISTING_SCHEMA)
    )
    return _table(scratch)


LANDED = [
    ("a", 1, "AAAA,NYSE,Alpha,Beaten,x", "2018-02-11T01:00:00"),
    ("b", 1, "AAAA,NYSE,Alpha,Beaten too,x", "2018-02-11T23:00:00"),
    ("b", 2, "AAAA,NYSE,Alpha,New,x", "2018-02-11T23:00:00"),
    ("b", 3, "AAAA,NYSE,Alpha,Too,many,fields", "2018-02-11T23:00:00"),
    ("c", 1, "BBBB,NYSE,Beta,,x", "2018-02-12T00:00:00"),
]


def _sectors(state):
    return sorted((r.ticker, str(r.date), r.sector or "-") for r in lh.read_sector_prices(state).collect())


def test_a_price_row_gets_the_sector_of_its_day(spark, small, lines):
    state = lh.update_listing_history(spark, small, lines(), lines(*LANDED))
    early = [("AAAA", day, sector) for day in ("2018-01-30", "2018-02-10") for sector in ("-", "Old")]
    late = [("AAAA", "2018-02-11", "New"), ("AAAA", "2018-03-01", "New"), ("BBBB", "2018-03-01", "-")]
    assert _sectors(state) == early + late
    days = {(r.ticker, r.sector, str(r.first_day), str(r.last_day)) for r in state.read("listing_periods").collect()}
    assert days == {
        ("AAAA", "Old", "None", "2018-02-10"),
        ("AAAA", None, "None", "2018-02-10"),
        ("AAAA", "New", "2018-02-11", "None"),
        ("BBBB", None, "2018-02-12", "None"),
    }


def test_runs_night_by_night_equal_one_run_and_repeats_change_nothing(spark, small, lines):
    for row in LANDED:
        state = lh.update_listing_history(spark, small, lines(), lines(row))
    assert len(_sectors(state)) == 7 and ("AAAA", "2018-02-11", "New") in _sectors(state)
    entries = sorted(map(str, spark.table(small).collect()))
    lh.update_listing_history(spark, small, lines(), lines(*LANDED))
    assert sorted(map(str, spark.table(small).collect())) == entries


def test_only_months_with_changes_are_written_again(spark, small, lines):
    before = lh.update_listing_history(spark, small, lines(), lines(*LANDED)).monthly["sector_prices"]
    price = lines(("p", 1, "AAAA,1,2,1,1,1,7,2018-01-30", "2018-04-01T00:00:00"))
    listing = lines(("d", 1, "BBBB,NYSE,Beta,Found,x", "2018-03-01T05:00:00"))
    state = lh.update_listing_history(spark, small, price, listing)
    after = state.monthly["sector_prices"]
    assert [m.month for m in sorted(after) if after[m] != before[m]] == [1, 3]
    assert ("BBBB", "2018-03-01", "Found") in _sectors(state)


def _month_sums(root: str) -> dict:
    """The same sums from plain loops over the files."""
    read = lambda name: pd.read_parquet(f"{root}/{name}.parquet")
    parsed = brute.parsed_prices(read("price_drops"))
    valid = parsed[[brute.reason(r) is None for r in parsed.to_dict("records")]]
    prices = brute.upsert_prices(read("daily_prices"), valid)
    stored, landed = defaultdict(list), defaultdict(dict)
    for r in read("stock_listings").itertuples():
        stored[r.ticker].append(r.sector)
    lines = brute.parsed_listings(read("listing_drops")).sort_values(["landed_at", "file_name", "line_no"])
    for r in lines.itertuples():
        if r.n_fields == 5 and r.ticker is not None:
            landed[r.ticker][r.landed_at.date()] = r.sector
    sums = defaultdict(lambda: [0, set(), 0])
    for ticker, day, volume in zip(prices.ticker, prices.date, prices.volume):
        held = [d for d in landed[ticker] if d <= day]
        for sector in [landed[ticker][max(held)]] if held else stored[ticker]:
            total = sums[sector if isinstance(sector, str) else None, day.replace(day=1)]
            total[0], total[2] = total[0] + 1, total[2] + int(volume)
            total[1].add(ticker)
    return {key: (n, len(tickers), volume) for key, (n, tickers, volume) in sums.items()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_stored_tables(spark, sf):
    found = {(r.sector, r.month): (r.n_rows, r.n_tickers, r.volume) for r in lh.run_listing_history(spark, data_root(sf)).collect()}
    assert found == _month_sums(data_root(sf))
