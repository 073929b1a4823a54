"""The history stored by month: what a merge rewrites, and what it leaves."""

import datetime as dt
import os
from collections import Counter

import brute
import pandas as pd
import pytest
from conftest import data_root
from oracle import assert_same_rows

from equity_trends.plans import monthly_history as mh
from equity_trends.schemas import PRICE_COLUMNS, PRICE_SCHEMA
from equity_trends.sources import load_drops, load_prices


def _price(ticker, day, close):
    return (ticker, close, close, close, close, close, 10, dt.date.fromisoformat(day))


def test_a_merge_rewrites_only_restated_months(spark, scratch):
    table = "months_" + os.path.basename(scratch).replace("-", "_")
    history = [_price("AAAA", "2018-01-02", 1.0), _price("AAAA", "2018-02-01", 2.0), _price("BBBB", "2018-02-01", 3.0)]
    mh.store_history(spark.createDataFrame(history, PRICE_SCHEMA), table)
    before = {m.month: m.folder for m in spark.table(table).collect()}
    lines = ["AAAA,1,5.0,1,1,1,7,2018-02-01", "AAAA,1,5.0,1,1,1,7,2018-02-01", "AAAA,1,abc,1,1,1,7,2018-01-02", "CCCC,1,6.0,1,1,1,7,2018-03-01"]
    rows = [("f", n + 1, line, dt.datetime(2019, 4, 1)) for n, line in enumerate(lines)]
    landed = spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")
    january, february, march = (dt.date(2018, m, 1) for m in (1, 2, 3))
    counts = [tuple(r) for r in mh.merge_by_month(spark, table, landed).collect()]
    assert sorted(counts) == [(january, 1, 0, 0, 1), (february, 2, 1, 2, 3), (march, 0, 0, 1, 1)]
    after = {m.month: m.folder for m in spark.table(table).collect()}
    assert after[january] == before[january] and after[february] != before[february]
    closes = lambda: sorted((r.ticker, r.close) for r in mh.read_history(spark, table).collect())
    want = [("AAAA", 1.0), ("AAAA", 5.0), ("AAAA", 5.0), ("BBBB", 3.0), ("CCCC", 6.0)]
    assert closes() == want
    mh.merge_by_month(spark, table, landed)
    assert closes() == want


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_stored_tables(spark, scratch, sf):
    root = data_root(sf)
    table = "months_" + os.path.basename(scratch).replace("-", "_")
    mh.store_history(load_prices(spark, root), table)
    counts = mh.merge_by_month(spark, table, load_drops(spark, root, "price_drops")).toPandas()
    parsed = brute.parsed_prices(pd.read_parquet(f"{root}/price_drops.parquet"))
    valid = parsed[[brute.reason(r) is None for r in parsed.to_dict("records")]]
    history = pd.read_parquet(f"{root}/daily_prices.parquet")
    want = brute.upsert_prices(history, valid)[PRICE_COLUMNS]
    assert_same_rows(mh.read_history(spark, table).toPandas(), want)
    of_month = lambda rows: Counter(d.replace(day=1) for d in rows.date)
    assert dict(zip(counts.month, counts.n_after)) == of_month(want)
    assert {m: n for m, n in zip(counts.month, counts.n_before) if n} == of_month(history)
