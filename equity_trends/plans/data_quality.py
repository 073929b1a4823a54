"""Data-quality reports over the stored price history and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equity_trends.operators import (
    company_tickers,
    dedup_daily_prices,
    duplicate_listings,
    repeated_price_rows,
    tied_price_days,
    unlisted_tickers,
)
from equity_trends.sources import load_listings, load_prices


def run_tied_price_days(spark: SparkSession, root: str) -> DataFrame:
    return tied_price_days(load_prices(spark, root))


def run_repeated_price_rows(spark: SparkSession, root: str) -> DataFrame:
    return repeated_price_rows(load_prices(spark, root))


def run_dedup_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    return dedup_daily_prices(load_prices(spark, root))


def run_unlisted_tickers(spark: SparkSession, root: str) -> DataFrame:
    return unlisted_tickers(load_prices(spark, root), load_listings(spark, root))


def run_duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_listings(load_listings(spark, root))


def run_company_tickers(spark: SparkSession, root: str) -> DataFrame:
    return company_tickers(load_listings(spark, root))


# The same results stated in SQL (DuckDB), used as test oracles.

TIED_PRICE_DAYS_SQL = """
SELECT ticker, date, count(*) AS n_rows, count(DISTINCT close) AS n_closes,
       min(close) AS min_close, max(close) AS max_close
FROM daily_prices GROUP BY ticker, date HAVING count(*) >= 2
"""

REPEATED_PRICE_ROWS_SQL = """
SELECT ticker, open, close, adj_close, low, high, volume, date, count(*) AS n_copies
FROM daily_prices GROUP BY ALL HAVING count(*) >= 2
"""

DEDUP_DAILY_PRICES_SQL = """
SELECT DISTINCT ticker, open, close, adj_close, low, high, volume, date FROM daily_prices
"""

UNLISTED_TICKERS_SQL = """
SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM daily_prices d WHERE NOT EXISTS (SELECT 1 FROM stock_listings l WHERE l.ticker = d.ticker)
GROUP BY ticker
"""

DUPLICATE_LISTINGS_SQL = """
SELECT ticker, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_listings x WHERE x.ticker = l.ticker)) AS n_versions,
       list_sort(list_distinct(list(name))) AS names,
       list_sort(list_distinct(list(sector))) AS sectors
FROM stock_listings l GROUP BY ticker HAVING count(*) >= 2
"""

COMPANY_TICKERS_SQL = """
SELECT name, count(DISTINCT ticker) AS n_tickers, list_sort(list_distinct(list(ticker))) AS tickers
FROM stock_listings WHERE name IS NOT NULL GROUP BY name
"""
