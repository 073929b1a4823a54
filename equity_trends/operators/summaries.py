"""Per-ticker aggregations of price rows.

Every function here is a single ``groupBy().agg()``: Spark aggregates each
input partition before the shuffle, so a ticker that holds a large share of
all rows (a feed writing many snapshots a day) reaches the shuffle as one
partial row per partition, not as a hot key.

Summaries that carry the earliest and latest ``(date, close)`` structs plan as
a sort-based aggregation (struct buffers are not fixed-width); those that do
not, such as ``price_extremes`` and ``avg_volume``, plan as hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equity_trends.functions import (
    integer_mean_volume,
    merge_summary_aggs,
    pct_change,
    summary_aggs,
    trade_year,
)


def summarize(prices: DataFrame, keys: list[str | Column], include: Column | None = None) -> DataFrame:
    """Price summaries (see ``functions.aggregates``) per ``keys``."""
    return prices.groupBy(*keys).agg(*summary_aggs(include))


def ticker_year_summaries(prices: DataFrame, include: Column | None = None) -> DataFrame:
    """Price summaries per ticker and calendar year."""
    return summarize(prices, ["ticker", trade_year("date").alias("year")], include)


def merge_summaries(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Merge summaries into one per ``keys``."""
    return summaries.groupBy(*keys).agg(*merge_summary_aggs())


def summary_change() -> Column:
    """Percent change from a summary's first to its last close."""
    return pct_change(F.col("first.close"), F.col("last.close"))


def first_last_close(prices: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Per group (a ticker by default): date and close of its earliest and latest rows.

    Ties on a date take the smallest close first and the largest close last.
    """
    return summarize(prices, list(keys)).select(
        *keys,
        F.col("first.date").alias("first_date"),
        F.col("first.close").alias("first_close"),
        F.col("last.date").alias("last_date"),
        F.col("last.close").alias("last_close"),
    )


def price_extremes(prices: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Per group (a ticker by default): lowest and highest close."""
    return prices.groupBy(*keys).agg(F.min("close").alias("min_price"), F.max("close").alias("max_price"))


def avg_volume(prices: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Per group (a ticker by default): integer mean volume over its rows and the row count."""
    sums = prices.groupBy(*keys).agg(F.sum("volume").alias("volume_sum"), F.count(F.lit(1)).alias("n_rows"))
    return sums.select(*keys, integer_mean_volume().alias("avg_volume"), "n_rows")


def ticker_year_change(prices: DataFrame) -> DataFrame:
    """Per ticker and year: first and last close of the year and the change between them.

    A year starts from its own first close, not from the previous year's last.
    """
    return ticker_year_summaries(prices).select(
        "ticker",
        "year",
        F.col("first.close").alias("first_close"),
        F.col("last.close").alias("last_close"),
        summary_change().alias("pct_change"),
    )


def ticker_year_stats(prices: DataFrame) -> DataFrame:
    """Per ticker and year: change, close range, integer mean volume and row count."""
    return ticker_year_summaries(prices).select(
        "ticker",
        "year",
        summary_change().alias("pct_change"),
        "min_price",
        "max_price",
        integer_mean_volume().alias("avg_volume"),
        "n_rows",
    )
