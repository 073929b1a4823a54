"""Landed price and listing files: parse, check, merge, and analyse after merging.

Landed files arrive as raw text lines (``file_name``, ``line_no``, ``line``,
``landed_at``).  Price lines become typed rows (``read_prices``), usable rows
pass (``validate_prices``) and the rest are kept aside with a reason
(``quarantine_price_lines``).  Merges replace what the drops restate:

* prices: each restated (ticker, date) takes the valid rows of the file that
  landed last (ties: greatest file name);
* listings: each restated ticker takes the latest valid five-field line.

``replace_table`` stores a merged table at a new location and points the
catalog table at it, so readers switch to the merged rows in one metadata
step and the previous files are never overwritten while being read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.operators import upsert_listing_drops, upsert_price_drops
from equity_trends.plans import sector_trends as st
from equity_trends.plans import ticker_stats as ts
from equity_trends.schemas import LISTING_SCHEMA, PRICE_SCHEMA
from equity_trends.session import fresh_folder
from equity_trends.sources import (
    conform,
    drop_header_rows,
    load_drops,
    load_listings,
    load_prices,
    parse_listing_lines,
    parse_price_lines,
    quarantine_price_lines,
    table_path,
    valid_prices,
)

PRICE_DROPS = "price_drops"
LISTING_DROPS = "listing_drops"


def valid_price_drops(price_drops: DataFrame) -> DataFrame:
    """Usable parsed price lines with their file, line number and landing time."""
    return valid_prices(parse_price_lines(price_drops))


def merged_prices(prices: DataFrame, price_drops: DataFrame) -> DataFrame:
    return upsert_price_drops(prices, valid_price_drops(price_drops))


def merged_listings(listings: DataFrame, listing_drops: DataFrame) -> DataFrame:
    return upsert_listing_drops(listings, parse_listing_lines(listing_drops))


def new_tickers(
    prices: DataFrame, listings: DataFrame, price_drops: DataFrame, listing_drops: DataFrame
) -> DataFrame:
    """Tickers first seen in valid drop rows, unknown to the prices and the listings.

    ``listed`` tells whether a landed five-field listing line names the ticker.
    Each input is reduced to distinct tickers before the anti-joins.
    """
    per_ticker = valid_price_drops(price_drops).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date")
    )
    known = prices.select("ticker").distinct().unionByName(listings.select("ticker").distinct())
    unknown = per_ticker.join(known, "ticker", "left_anti")
    landed = parse_listing_lines(listing_drops).where(F.col("n_fields") == 5).select("ticker").distinct()
    flagged = landed.withColumn("listed", F.lit(True))
    return unknown.join(flagged, "ticker", "left").select(
        "ticker", "n_rows", "first_date", F.coalesce(F.col("listed"), F.lit(False)).alias("listed")
    )


def replace_table(spark: SparkSession, name: str, rows: DataFrame, location: str) -> DataFrame:
    """Store ``rows`` as Parquet at the new ``location`` and point table ``name`` at it.

    The rows are fully written before the catalog changes, so the table never
    shows a partial merge; a run that fails leaves the table as it was.
    """
    rows.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(name):
        quoted = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


def register_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register stored Parquet files as catalog table ``name``."""
    spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


def apply_price_drops(spark: SparkSession, table: str, price_drops: DataFrame, location: str) -> DataFrame:
    """Merge valid drop rows into price table ``table``, storing the result at ``location``."""
    current = conform(spark.table(table), PRICE_SCHEMA)
    return replace_table(spark, table, merged_prices(current, price_drops), location)


def apply_listing_drops(spark: SparkSession, table: str, listing_drops: DataFrame, location: str) -> DataFrame:
    """Merge landed listing lines into listing table ``table``, storing the result at ``location``."""
    current = conform(spark.table(table), LISTING_SCHEMA)
    return replace_table(spark, table, merged_listings(current, listing_drops), location)


# Runs over the stored tables under ``root``.


def run_read_prices(spark: SparkSession, root: str) -> DataFrame:
    return parse_price_lines(load_drops(spark, root, PRICE_DROPS))


def run_validate_prices(spark: SparkSession, root: str) -> DataFrame:
    return valid_price_drops(load_drops(spark, root, PRICE_DROPS))


def run_quarantine_price_lines(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_price_lines(load_drops(spark, root, PRICE_DROPS))


def run_drop_header_rows(spark: SparkSession, root: str) -> DataFrame:
    return drop_header_rows(load_drops(spark, root, PRICE_DROPS))


def run_read_listings(spark: SparkSession, root: str) -> DataFrame:
    return parse_listing_lines(load_drops(spark, root, LISTING_DROPS))


def _run_name(base: str) -> str:
    return f"{base}_{uuid.uuid4().hex[:12]}"


def run_upsert_listing_drops(spark: SparkSession, root: str) -> DataFrame:
    """Register the stored listings as a table, merge the drops into it, return the table."""
    table = _run_name("stock_listings")
    register_table(spark, table, table_path(root, "stock_listings"))
    location = fresh_folder(spark, "stock_listings")
    merged = apply_listing_drops(spark, table, load_drops(spark, root, LISTING_DROPS), location)
    return conform(merged, LISTING_SCHEMA)


def run_new_tickers(spark: SparkSession, root: str) -> DataFrame:
    return new_tickers(
        load_prices(spark, root),
        load_listings(spark, root),
        load_drops(spark, root, PRICE_DROPS),
        load_drops(spark, root, LISTING_DROPS),
    )


def run_ticker_stats_with_drops(spark: SparkSession, root: str) -> DataFrame:
    prices = merged_prices(load_prices(spark, root), load_drops(spark, root, PRICE_DROPS))
    return ts.ticker_stats(prices).orderBy(*ts.rank_order())


def run_sector_trends_with_drops(spark: SparkSession, root: str) -> DataFrame:
    prices = merged_prices(load_prices(spark, root), load_drops(spark, root, PRICE_DROPS))
    listings = merged_listings(load_listings(spark, root), load_drops(spark, root, LISTING_DROPS))
    return st.sector_trends(prices, listings)
