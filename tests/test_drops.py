"""Ingest of landed lines and the merges, against the brute-force versions."""

import os

import brute
import pandas as pd
import pytest
from conftest import data_root
from oracle import assert_same_rows

from equity_trends.plans import drops, monthly_history
from equity_trends.plans import sector_trends as st
from equity_trends.plans import ticker_stats as ts
from equity_trends.schemas import PRICE_COLUMNS
from equity_trends.sources import load_drops

SCALES = ["sf0.001", "sf0.01", "odd"]


def _drops(sf, name):
    return pd.read_parquet(os.path.join(data_root(sf), f"{name}.parquet"))


def _spark_rows(df):
    return df.toPandas()


@pytest.mark.parametrize("sf", SCALES)
def test_read_prices(spark, sf):
    want = brute.parsed_prices(_drops(sf, "price_drops")).drop(columns=["line"])
    assert_same_rows(_spark_rows(drops.run_read_prices(spark, data_root(sf))), want)


@pytest.mark.parametrize("sf", SCALES)
def test_validate_and_quarantine_split_every_line(spark, sf):
    parsed = brute.parsed_prices(_drops(sf, "price_drops"))
    reasons = [brute.reason(r) for r in parsed.to_dict("records")]
    parsed["reason"] = reasons
    valid = parsed[parsed.reason.isna()].drop(columns=["line", "reason"])
    rejected = parsed[parsed.reason.notna()][["file_name", "line_no", "line", "reason"]]
    root = data_root(sf)
    assert_same_rows(_spark_rows(drops.run_validate_prices(spark, root)), valid)
    assert_same_rows(_spark_rows(drops.run_quarantine_price_lines(spark, root)), rejected)
    assert len(rejected) > 0


@pytest.mark.parametrize("sf", SCALES)
def test_drop_header_rows(spark, sf):
    raw = _drops(sf, "price_drops")
    keep = [brute.parse_price(line) is not None for line in raw.line]
    want = raw[keep][["file_name", "line_no", "line"]]
    got = _spark_rows(drops.run_drop_header_rows(spark, data_root(sf)))
    assert_same_rows(got, want)
    assert (got.line_no > 1).all()


@pytest.mark.parametrize("sf", SCALES)
def test_read_listings(spark, sf):
    want = brute.parsed_listings(_drops(sf, "listing_drops"))
    assert_same_rows(_spark_rows(drops.run_read_listings(spark, data_root(sf))), want)


def _valid_drops(sf):
    parsed = brute.parsed_prices(_drops(sf, "price_drops"))
    ok = [brute.reason(r) is None for r in parsed.to_dict("records")]
    return parsed[ok]


@pytest.mark.parametrize("sf", SCALES)
def test_upsert_price_drops_and_repeat(spark, sf):
    root = data_root(sf)
    history = pd.read_parquet(os.path.join(root, "daily_prices.parquet"))
    want = brute.upsert_prices(history, _valid_drops(sf))
    merged = monthly_history.run_upsert_price_drops(spark, root)
    assert_same_rows(_spark_rows(merged), want[PRICE_COLUMNS])
    again = drops.merged_prices(merged, load_drops(spark, root, "price_drops"))
    assert_same_rows(_spark_rows(again), want[PRICE_COLUMNS])


@pytest.mark.parametrize("sf", SCALES)
def test_upsert_listing_drops_and_repeat(spark, sf):
    root = data_root(sf)
    listings = pd.read_parquet(os.path.join(root, "stock_listings.parquet"))
    want = brute.upsert_listings(listings, brute.parsed_listings(_drops(sf, "listing_drops")))
    merged = drops.run_upsert_listing_drops(spark, root)
    assert_same_rows(_spark_rows(merged), want)
    again = drops.merged_listings(merged, load_drops(spark, root, "listing_drops"))
    assert_same_rows(_spark_rows(again), want)


@pytest.mark.parametrize("sf", SCALES)
def test_new_tickers(spark, sf):
    root = data_root(sf)
    valid = _valid_drops(sf)
    history = pd.read_parquet(os.path.join(root, "daily_prices.parquet"))
    listings = pd.read_parquet(os.path.join(root, "stock_listings.parquet"))
    landed = brute.parsed_listings(_drops(sf, "listing_drops"))
    known = set(history.ticker) | set(listings.ticker)
    five = set(landed[landed.n_fields == 5].ticker.dropna())
    fresh = valid[~valid.ticker.isin(known)]
    want = (
        fresh.groupby("ticker")
        .agg(n_rows=("ticker", "size"), first_date=("date", "min"))
        .reset_index()
        .assign(listed=lambda d: d.ticker.isin(five))
    )
    assert_same_rows(_spark_rows(drops.run_new_tickers(spark, root)), want)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_analyses_after_merging_drops(spark, sf, scratch):
    """The with-drops analyses equal the plain analyses over the merged tables."""
    root = data_root(sf)
    history = pd.read_parquet(os.path.join(root, "daily_prices.parquet"))
    listings = pd.read_parquet(os.path.join(root, "stock_listings.parquet"))
    prices = brute.upsert_prices(history, _valid_drops(sf))[PRICE_COLUMNS].astype({"volume": "int64"})
    merged_listings = brute.upsert_listings(listings, brute.parsed_listings(_drops(sf, "listing_drops")))
    prices.to_parquet(os.path.join(scratch, "daily_prices.parquet"))
    merged_listings.to_parquet(os.path.join(scratch, "stock_listings.parquet"))
    assert_same_rows(
        _spark_rows(drops.run_ticker_stats_with_drops(spark, root)),
        _spark_rows(ts.run_ticker_stats(spark, scratch)),
        ordered=True,
    )
    assert_same_rows(
        _spark_rows(drops.run_sector_trends_with_drops(spark, root)), _spark_rows(st.run_sector_trends(spark, scratch))
    )


def test_applying_the_same_drops_twice_through_the_catalog_changes_nothing(spark, scratch):
    root = data_root("sf0.01")
    table = "prices_twice_" + os.path.basename(scratch).replace("-", "_")
    drops.register_table(spark, table, os.path.join(root, "daily_prices.parquet"))
    landed = load_drops(spark, root, "price_drops")
    first = drops.apply_price_drops(spark, table, landed, os.path.join(scratch, "v1")).toPandas()
    second = drops.apply_price_drops(spark, table, landed, os.path.join(scratch, "v2")).toPandas()
    assert_same_rows(second[PRICE_COLUMNS], first[PRICE_COLUMNS])
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    assert location.rstrip("/").endswith("v2")
    listing_table = "listings_twice_" + os.path.basename(scratch).replace("-", "_")
    drops.register_table(spark, listing_table, os.path.join(root, "stock_listings.parquet"))
    landed_listings = load_drops(spark, root, "listing_drops")
    a = drops.apply_listing_drops(spark, listing_table, landed_listings, os.path.join(scratch, "l1")).toPandas()
    b = drops.apply_listing_drops(spark, listing_table, landed_listings, os.path.join(scratch, "l2")).toPandas()
    assert_same_rows(b, a)
