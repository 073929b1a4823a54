"""How strongly a ticker's price swings from day to day.

Rows are first reduced to one price per ticker and date, before they are moved.
After that a ticker has no more rows than there are trading days, however many
snapshots its feed writes, so a window over each ticker stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equity_trends.functions import pct_change
from equity_trends.sources import load_prices

DAYS = 20

ROLLING_VOLATILITY_SQL = """
WITH days AS (
  SELECT ticker, date, max(close) AS price FROM daily_prices WHERE isfinite(close) AND close > 0 GROUP BY ALL
), changes AS (
  SELECT ticker, date, (price - lag(price) OVER t) / lag(price) OVER t * 100 AS change
  FROM days WINDOW t AS (PARTITION BY ticker ORDER BY date)
), latest AS (
  SELECT ticker, date, array_agg(change) OVER (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING) AS changes
  FROM changes WHERE change IS NOT NULL
)
SELECT ticker, date, list_stddev_samp(changes) AS volatility FROM latest WHERE len(changes) = 20
"""


def rolling_volatility(prices: DataFrame, days: int = DAYS) -> DataFrame:
    """Sample standard deviation of each ticker's latest ``days`` daily percent changes, per trading day.

    A day's price is its largest finite close above 0, and a change compares it
    with the ticker's previous day, however long ago.  Days with fewer changes
    behind them have no row.
    """
    traded = prices.where((F.col("close") > 0) & (F.col("close") < float("inf")))  # NaN is above infinity
    daily = traded.groupBy("ticker", "date").agg(F.max("close").alias("price"))
    in_order = Window.partitionBy("ticker").orderBy("date")
    changes = daily.select("ticker", "date", pct_change(F.lag("price").over(in_order), F.col("price")).alias("change"))
    latest = in_order.rowsBetween(1 - days, 0)
    found = changes.select(
        "ticker", "date", F.stddev_samp("change").over(latest).alias("volatility"), F.count("change").over(latest).alias("_n")
    )
    return found.where(F.col("_n") == days).drop("_n")


def run_rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """The volatility of every ticker over its last 20 daily changes, for all days."""
    return rolling_volatility(load_prices(spark, root))
