"""Attaching listing attributes to price rows and price summaries.

All joins are inner equi-joins on the exact ticker text: a price row without
a listing drops out, and a ticker listed k times pairs k times.  No side is
forced to broadcast: Spark broadcasts the listings when their measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a
sort-merge join, whose skewed partitions adaptive execution splits.

Joining raw price rows is what ``join_sector`` and ``join_company`` return.
The analyses instead join small per-(ticker, year) summaries
(``pair_summaries``), which moves far fewer rows through the join and keeps a
hot ticker from skewing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_trends.schemas import PRICE_COLUMNS


def sector_lookup(listings: DataFrame) -> DataFrame:
    """Ticker to sector, every listing row kept."""
    return listings.select("ticker", "sector")


def company_lookup(listings: DataFrame) -> DataFrame:
    """Ticker to company name, every listing row kept."""
    return listings.select("ticker", "name")


def join_sector(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Each price row with the sector of each listing of its ticker."""
    return prices.select(*PRICE_COLUMNS).join(sector_lookup(listings), "ticker", "inner")


def join_company(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Each price row's ticker, close and date with the name of each listing of its ticker."""
    return prices.select("ticker", "close", "date").join(company_lookup(listings), "ticker", "inner")


def pair_summaries(summaries: DataFrame, listings: DataFrame, *attributes: str) -> DataFrame:
    """Per-ticker summaries paired with each distinct listing version of their ticker.

    Listings are first counted per (ticker, attributes...); a version listed k
    times multiplies the summary's sums and row count by k, exactly as a
    row-level join would pair each price row k times, while extremes and the
    first and last closes stay as they are.  The output therefore has one
    row per summary key and listing version, with no merge step after it.
    """
    versions = listings.groupBy("ticker", *attributes).agg(F.count(F.lit(1)).alias("_copies"))
    paired = summaries.join(versions, "ticker", "inner")
    weighted = {"close_sum", "volume_sum", "n_rows"}
    columns = [F.col(c) * F.col("_copies") if c in weighted else F.col(c) for c in summaries.columns]
    return paired.select(*[col.alias(name) for col, name in zip(columns, summaries.columns)], *attributes)
