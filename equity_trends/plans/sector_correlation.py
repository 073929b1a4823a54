"""Which sectors move together: correlations of their monthly percent changes.

Prices are read once and reduced to each ticker's change per month, and these to
one value per sector and month.  Only the latter, a few hundred per sector, are
paired.  The correlation of a pair is an aggregate of co-moments, which Spark
merges from partial ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.operators import date_window
from equity_trends.operators.filters import DateLike
from equity_trends.operators.summaries import summarize, summary_change
from equity_trends.plans.monthly_history import month_of
from equity_trends.plans.ticker_stats import WINDOW_END, WINDOW_START
from equity_trends.session import stored
from equity_trends.sources import load_listings, load_prices

SECTOR_CORRELATION_SQL = """
WITH months AS (
  SELECT ticker, date_trunc('month', date)::DATE AS month,
         min({'d': date, 'c': close}).c AS first_close, max({'d': date, 'c': close}).c AS last_close
  FROM daily_prices WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31' GROUP BY ALL
), sectors AS (
  SELECT sector, month, avg((last_close - first_close) / first_close * 100) AS value
  FROM months JOIN (SELECT DISTINCT ticker, sector FROM stock_listings WHERE sector IS NOT NULL) USING (ticker)
  WHERE first_close <> 0 GROUP BY ALL
)
SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS n_months,
       CASE WHEN count(*) > 1 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM sectors a JOIN sectors b ON a.month = b.month AND a.sector < b.sector GROUP BY ALL
"""


def sector_months(
    prices: DataFrame, listings: DataFrame, start: DateLike = WINDOW_START, end: DateLike = WINDOW_END
) -> DataFrame:
    """The mean change of each sector's tickers per calendar month: sector, month, value."""
    months = summarize(date_window(prices, start, end), ["ticker", month_of()])
    changes = months.select("ticker", "month", summary_change().alias("change")).where("change IS NOT NULL")
    listed = listings.where("sector IS NOT NULL").select("ticker", "sector").distinct()
    return changes.join(listed, "ticker").groupBy("sector", "month").agg(F.avg("change").alias("value"))


def sector_correlation(months: DataFrame) -> DataFrame:
    """Correlation of every two sectors over their common months, from ``sector_months``.

    Returns sector_a, sector_b, n_months and correlation, which is null for a
    single month and where a sector's values are all equal.
    """
    side = lambda name: months.select("month", F.col("sector").alias(f"sector_{name}"), F.col("value").alias(name))
    pairs = side("a").join(side("b"), "month").where("sector_a < sector_b")
    varies = (F.count("*") > 1) & (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    both = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))  # F.corr fails on equal values
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), both))
    return pairs.groupBy("sector_a", "sector_b").agg(
        F.count("*").alias("n_months"), F.when(varies, within).alias("correlation")
    )


def run_sector_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlations of all sectors over 2008-2018."""
    months = sector_months(load_prices(spark, root), load_listings(spark, root))
    return sector_correlation(stored(months, "sector-months"))
