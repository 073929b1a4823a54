"""Per-ticker statistics over a date window, and their rankings.

For each ticker with rows in the window: the percent change from its first to
its last close, its lowest and highest close and its integer mean volume,
ordered by change (best first, missing changes last, then by ticker).

Plan: the window filter reaches the Parquet scan; one aggregation per ticker
computes every measure in the same pass (partial aggregation before the
shuffle); ordering is a distributed range sort, top-k a per-partition top-k,
and full ranks come from ``operators.ranking.rank_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.functions import integer_mean_volume, round_half_up, summary_aggs
from equity_trends.operators import (
    avg_volume,
    date_window,
    first_last_close,
    price_extremes,
    rank_rows,
    ticker_year_change,
    ticker_year_stats,
    top_k,
)
from equity_trends.operators.filters import DateLike, date_after
from equity_trends.operators.summaries import summary_change
from equity_trends.sources import load_prices

WINDOW_START = "2008-01-01"
WINDOW_END = "2018-12-31"
STATS_COLUMNS = ["ticker", "pct_change", "min_price", "max_price", "avg_volume"]


def rank_order() -> list[Column]:
    """Best change first, missing changes last, ties by ticker: a total order."""
    return [F.col("pct_change").desc_nulls_last(), F.col("ticker").asc()]


def finish_ticker_stats(summaries: DataFrame, rounded: bool = False) -> DataFrame:
    """Statistics columns from per-ticker price summaries."""
    change = summary_change()
    if rounded:
        change = round_half_up(change)
    return summaries.select(
        "ticker",
        change.alias("pct_change"),
        "min_price",
        "max_price",
        integer_mean_volume().alias("avg_volume"),
    )


def ticker_stats(
    prices: DataFrame,
    start: DateLike = WINDOW_START,
    end: DateLike = WINDOW_END,
    rounded: bool = False,
    extremes: str = "close",
) -> DataFrame:
    """Per-ticker statistics over ``start..end`` (inclusive), unordered.

    ``rounded`` rounds the change to a whole number, halves up.  ``extremes``
    is ``"close"`` (lowest and highest close) or ``"low_high"`` (lowest daily
    low and highest daily high, NULLs skipped).
    """
    window = date_window(prices, start, end)
    if extremes == "close":
        summaries = window.groupBy("ticker").agg(*summary_aggs())
    elif extremes == "low_high":
        summaries = (
            window.groupBy("ticker")
            .agg(*summary_aggs(), F.min("low").alias("_low"), F.max("high").alias("_high"))
            .drop("min_price", "max_price")
            .withColumnsRenamed({"_low": "min_price", "_high": "max_price"})
        )
    else:
        raise ValueError(f"extremes must be 'close' or 'low_high', not {extremes!r}")
    return finish_ticker_stats(summaries, rounded)


def rank_by_change(stats: DataFrame) -> DataFrame:
    """Every ticker with its 1-based rank in ``rank_order``."""
    ranked = rank_rows(stats.select(*STATS_COLUMNS), rank_order())
    return ranked.select("rank", *STATS_COLUMNS)


def top_movers(stats: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` tickers in ``rank_order``, with ranks 1..k."""
    return top_k(stats.select(*STATS_COLUMNS), rank_order(), k)


# Runs over the stored tables under ``root``.


def run_ticker_stats(spark: SparkSession, root: str) -> DataFrame:
    return ticker_stats(load_prices(spark, root)).orderBy(*rank_order())


def run_ticker_stats_rounded(spark: SparkSession, root: str) -> DataFrame:
    return ticker_stats(load_prices(spark, root), rounded=True).orderBy(*rank_order())


def run_ticker_stats_low_high(spark: SparkSession, root: str) -> DataFrame:
    return ticker_stats(load_prices(spark, root), extremes="low_high").orderBy(*rank_order())


def run_rank_by_change(spark: SparkSession, root: str) -> DataFrame:
    return rank_by_change(ticker_stats(load_prices(spark, root)))


def run_top_movers(spark: SparkSession, root: str) -> DataFrame:
    return top_movers(ticker_stats(load_prices(spark, root)))


def run_first_last_close(spark: SparkSession, root: str) -> DataFrame:
    return first_last_close(load_prices(spark, root))


def run_price_extremes(spark: SparkSession, root: str) -> DataFrame:
    return price_extremes(load_prices(spark, root))


def run_avg_volume(spark: SparkSession, root: str) -> DataFrame:
    return avg_volume(load_prices(spark, root))


def run_ticker_year_change(spark: SparkSession, root: str) -> DataFrame:
    return ticker_year_change(load_prices(spark, root))


def run_ticker_year_stats(spark: SparkSession, root: str) -> DataFrame:
    return ticker_year_stats(load_prices(spark, root))


def run_date_window(spark: SparkSession, root: str) -> DataFrame:
    return date_window(load_prices(spark, root))


def run_date_after(spark: SparkSession, root: str) -> DataFrame:
    return date_after(load_prices(spark, root))


# The same results stated in SQL over views named after the tables, used as
# test oracles (written for DuckDB).

_STATS_CTE = """
WITH w AS (
  SELECT * FROM daily_prices WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
), s AS (
  SELECT ticker,
         first(close ORDER BY date, close) AS f,
         last(close ORDER BY date, close) AS l,
         min(close) AS min_price, max(close) AS max_price,
         min(low) AS min_low, max(high) AS max_high,
         CAST(sum(volume) // count(*) AS BIGINT) AS avg_volume
  FROM w GROUP BY ticker
), stats AS (
  SELECT ticker, (l - f) / nullif(f, 0) * 100 AS pct_change, min_price, max_price, avg_volume,
         min_low, max_high
  FROM s
)
"""

TICKER_STATS_SQL = _STATS_CTE + """
SELECT ticker, pct_change, min_price, max_price, avg_volume FROM stats
ORDER BY pct_change DESC NULLS LAST, ticker
"""

TICKER_STATS_ROUNDED_SQL = _STATS_CTE + """
SELECT ticker, CAST(floor(pct_change + 0.5) AS BIGINT) AS pct_change, min_price, max_price, avg_volume
FROM stats ORDER BY pct_change DESC NULLS LAST, ticker
"""

TICKER_STATS_LOW_HIGH_SQL = _STATS_CTE + """
SELECT ticker, pct_change, min_low AS min_price, max_high AS max_price, avg_volume FROM stats
ORDER BY pct_change DESC NULLS LAST, ticker
"""

RANK_BY_CHANGE_SQL = _STATS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY pct_change DESC NULLS LAST, ticker) AS BIGINT) AS rank,
       ticker, pct_change, min_price, max_price, avg_volume
FROM stats
"""

TOP_MOVERS_SQL = RANK_BY_CHANGE_SQL + " ORDER BY rank LIMIT 10"

FIRST_LAST_CLOSE_SQL = """
SELECT ticker, min(date) AS first_date, first(close ORDER BY date, close) AS first_close,
       max(date) AS last_date, last(close ORDER BY date, close) AS last_close
FROM daily_prices GROUP BY ticker
"""

PRICE_EXTREMES_SQL = """
SELECT ticker, min(close) AS min_price, max(close) AS max_price FROM daily_prices GROUP BY ticker
"""

AVG_VOLUME_SQL = """
SELECT ticker, CAST(sum(volume) // count(*) AS BIGINT) AS avg_volume, count(*) AS n_rows
FROM daily_prices GROUP BY ticker
"""

_YEAR_CTE = """
WITH y AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year,
         first(close ORDER BY date, close) AS f, last(close ORDER BY date, close) AS l,
         min(close) AS min_price, max(close) AS max_price,
         CAST(sum(volume) // count(*) AS BIGINT) AS avg_volume, count(*) AS n_rows
  FROM daily_prices GROUP BY ticker, year(date)
)
"""

TICKER_YEAR_CHANGE_SQL = _YEAR_CTE + """
SELECT ticker, year, f AS first_close, l AS last_close, (l - f) / nullif(f, 0) * 100 AS pct_change FROM y
"""

TICKER_YEAR_STATS_SQL = _YEAR_CTE + """
SELECT ticker, year, (l - f) / nullif(f, 0) * 100 AS pct_change, min_price, max_price, avg_volume, n_rows
FROM y
"""

DATE_WINDOW_SQL = """
SELECT * FROM daily_prices WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
"""

DATE_AFTER_SQL = """
SELECT * FROM daily_prices WHERE date > DATE '2008-01-01'
"""
