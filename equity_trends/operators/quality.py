"""Data-quality reports on the stored tables.

They make visible what the analyses silently do with imperfect data: ties
they must break, copies they count, tickers that drop out of joins and
listings that multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_trends.schemas import LISTING_COLUMNS, PRICE_COLUMNS


def tied_price_days(prices: DataFrame) -> DataFrame:
    """Ticker-days with two or more rows: their count, distinct closes and close range."""
    days = prices.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("close").alias("n_closes"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return days.where(F.col("n_rows") >= 2)


def repeated_price_rows(prices: DataFrame) -> DataFrame:
    """Rows that occur more than once with all eight values equal, with ``n_copies``.

    Grouping treats NULL as equal to NULL, which is the row identity wanted here.
    """
    copies = prices.groupBy(*PRICE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return copies.where(F.col("n_copies") >= 2)


def dedup_daily_prices(prices: DataFrame) -> DataFrame:
    """Each distinct row once; rows of one ticker-day that differ in any value all stay."""
    return prices.select(*PRICE_COLUMNS).distinct()


def unlisted_tickers(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Tickers with prices but no listing: row count and date range.

    Prices are reduced to one row per ticker before the anti-join, so the join
    sees tickers, not price rows.
    """
    per_ticker = prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    listed = listings.select("ticker").distinct()
    return per_ticker.join(listed, "ticker", "left_anti")


def duplicate_listings(listings: DataFrame) -> DataFrame:
    """Tickers listed more than once: row count, distinct versions, names and sectors."""
    per_ticker = listings.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        # A struct is never NULL, so rows that differ only by a NULL still count once each.
        F.countDistinct(F.struct(*LISTING_COLUMNS)).alias("n_versions"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("sector")).alias("sectors"),
    )
    return per_ticker.where(F.col("n_rows") >= 2)


def company_tickers(listings: DataFrame) -> DataFrame:
    """Per exact company name, its distinct tickers in code-point order."""
    named = listings.where(F.col("name").isNotNull())
    per_name = named.groupBy("name").agg(F.array_sort(F.collect_set("ticker")).alias("tickers"))
    return per_name.select("name", F.size("tickers").cast("bigint").alias("n_tickers"), "tickers")
