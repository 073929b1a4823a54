"""The deepest fall of each ticker from an earlier high, which a first-to-last change hides.

A ticker's rows are first reduced to one price per day, so the window that
carries the running high holds at most the days of the calendar, however many
rows a ticker has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equity_trends.operators import date_window
from equity_trends.operators.filters import DateLike
from equity_trends.plans.ticker_stats import WINDOW_END, WINDOW_START
from equity_trends.sources import load_prices

MAX_DRAWDOWN_SQL = """
WITH days AS (
    SELECT ticker, date, max(close) AS price FROM daily_prices
    WHERE close > 0 AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
    GROUP BY ticker, date
), highs AS (
    SELECT *, max(price) OVER (PARTITION BY ticker ORDER BY date) AS high FROM days
), falls AS (
    SELECT *, (price - high) / high * 100 AS fall FROM highs
), troughs AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall, date) = 1
)
SELECT t.ticker, t.fall AS max_drawdown_pct, min(d.date) AS peak_date, t.date AS trough_date
FROM troughs t JOIN days d ON d.ticker = t.ticker AND d.price = t.high
GROUP BY t.ticker, t.fall, t.date
"""


def max_drawdown(prices: DataFrame, start: DateLike = WINDOW_START, end: DateLike = WINDOW_END) -> DataFrame:
    """Per ticker: max_drawdown_pct (0 if the price never fell), peak_date and trough_date.

    A day's price is its largest close; closes of 0 mark days without a trade
    and do not count.  Of equal falls, and of equal highs, the earliest counts.
    """
    traded = date_window(prices, start, end).where("close > 0")
    days = traded.groupBy("ticker", "date").agg(F.max("close").alias("price"))
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earliest_high = F.max(F.struct("price", (-F.unix_date("date")).alias("age"))).over(so_far)
    highs = days.withColumn("high", earliest_high)
    fall = (F.col("price") - F.col("high.price")) / F.col("high.price") * 100
    peak = F.date_from_unix_date(-F.col("high.age"))
    deepest = F.min(F.struct(fall.alias("fall"), F.col("date"), peak.alias("peak"))).alias("deepest")
    return highs.groupBy("ticker").agg(deepest).select(
        "ticker",
        F.col("deepest.fall").alias("max_drawdown_pct"),
        F.col("deepest.peak").alias("peak_date"),
        F.col("deepest.date").alias("trough_date"),
    )


def run_max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return max_drawdown(load_prices(spark, root))
