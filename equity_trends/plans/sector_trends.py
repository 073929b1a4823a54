"""Yearly trends per sector.

Per listing sector (NULL is its own group, ``N/A`` an ordinary value) and
calendar year, over price rows dated after a start day paired with every
listing of their ticker:

* ``avg_volume`` and ``avg_close``: sums over the number of paired rows,
  that is weighted by price row, not a mean of ticker means;
* ``avg_pct_change``: the plain mean over the sector-year's distinct tickers
  of each ticker's change from its first to its last close of the year;
  changes from a zero first close are skipped.

Plan: raw rows are first reduced to one price summary per (ticker, year) --
partial aggregation before the shuffle, so a hot ticker costs nothing
extra -- and only these small summaries are joined with the listings,
counted per (ticker, sector).  That reproduces a row-level join exactly: a
ticker listed twice under one sector doubles its sums and row count but is
still one ticker in the mean change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.operators import date_after, join_sector, ticker_year_summaries
from equity_trends.operators.filters import DateLike, as_date
from equity_trends.operators.joins import pair_summaries
from equity_trends.operators.summaries import summary_change
from equity_trends.sources import load_listings, load_prices

START_DAY = "2008-01-01"
TREND_COLUMNS = ["sector", "year", "avg_volume", "avg_pct_change", "avg_close"]
# Size of the distinct-ticker sketch as a power of two: its standard error is
# about 1%, well inside the 5% the sizing estimate may be off by.
TICKER_SKETCH_BITS = 14
# Accuracy of the median sketch: rank error at most n / 10000.
MEDIAN_ACCURACY = 10000


def sector_rollup_from_summaries(summaries: DataFrame, listings: DataFrame) -> DataFrame:
    """Per (ticker, sector, year) summaries from per (ticker, year) summaries."""
    return pair_summaries(summaries, listings, "sector")


def dated_rows(prices: DataFrame, start: DateLike = START_DAY, end: DateLike | None = None) -> DataFrame:
    """Rows dated strictly after ``start`` and, when given, on or before ``end``."""
    after = date_after(prices, start)
    return after if end is None else after.where(F.col("date") <= F.lit(as_date(end)))


def sector_rollup(
    prices: DataFrame, listings: DataFrame, start: DateLike = START_DAY, end: DateLike | None = None
) -> DataFrame:
    """Per (ticker, sector, year) price summaries over rows dated after ``start`` (up to ``end``)."""
    return sector_rollup_from_summaries(ticker_year_summaries(dated_rows(prices, start, end)), listings)


def ticker_year_rollup(rollup: DataFrame) -> DataFrame:
    """The rollup's first and last close, close and volume sums and row count."""
    return rollup.select(
        "ticker",
        "sector",
        "year",
        F.col("first.close").alias("first_close"),
        F.col("last.close").alias("last_close"),
        "close_sum",
        "volume_sum",
        "n_rows",
    )


def _row_weighted_means() -> list[Column]:
    return [
        (F.sum("volume_sum") / F.sum("n_rows")).alias("avg_volume"),
        (F.sum("close_sum") / F.sum("n_rows")).alias("avg_close"),
    ]


def sector_year_means(rollup: DataFrame) -> DataFrame:
    """Mean volume and mean close per sector and year, weighted by paired row."""
    return rollup.groupBy("sector", "year").agg(*_row_weighted_means())


def sector_year_change(rollup: DataFrame) -> DataFrame:
    """Mean over tickers of the yearly change, per sector and year (NULLs skipped)."""
    return rollup.groupBy("sector", "year").agg(F.avg(summary_change()).alias("avg_pct_change"))


def trends_from_rollup(rollup: DataFrame) -> DataFrame:
    """The sector trends from a (ticker, sector, year) rollup, in one aggregation."""
    volume, close = _row_weighted_means()
    return rollup.groupBy("sector", "year").agg(volume, F.avg(summary_change()).alias("avg_pct_change"), close)


def sector_trends(
    prices: DataFrame, listings: DataFrame, start: DateLike = START_DAY, end: DateLike | None = None
) -> DataFrame:
    """Yearly sector trends over rows dated after ``start`` and, when given, up to ``end``."""
    return trends_from_rollup(sector_rollup(prices, listings, start, end))


def sector_annual_volume(prices: DataFrame, listings: DataFrame, start: DateLike = START_DAY) -> DataFrame:
    """Sector trends where mean volume is the mean of the tickers' total yearly volume."""
    rollup = sector_rollup(prices, listings, start)
    return rollup.groupBy("sector", "year").agg(
        F.avg("volume_sum").alias("avg_volume"),
        F.avg(summary_change()).alias("avg_pct_change"),
        (F.sum("close_sum") / F.sum("n_rows")).alias("avg_close"),
    )


def sector_company_change(prices: DataFrame, listings: DataFrame, start: DateLike = START_DAY) -> DataFrame:
    """Sector trends whose mean change is over companies, each averaging its own tickers.

    A company is an exact listing name within a sector and year; one whose
    tickers all lack a change is skipped.
    """
    summaries = ticker_year_summaries(date_after(prices, start))
    paired = pair_summaries(summaries, listings, "sector", "name")
    companies = paired.groupBy("sector", "year", "name").agg(
        F.avg(summary_change()).alias("company_change"),
        F.sum("volume_sum").alias("volume_sum"),
        F.sum("close_sum").alias("close_sum"),
        F.sum("n_rows").alias("n_rows"),
    )
    volume, close = _row_weighted_means()
    return companies.groupBy("sector", "year").agg(volume, F.avg("company_change").alias("avg_pct_change"), close)


def _ticker_year_rows(prices: DataFrame, start: DateLike) -> DataFrame:
    """Row count per (ticker, year) after ``start``: a hash aggregation with no struct state."""
    dated = date_after(prices, start).withColumn("year", F.year("date"))
    return dated.groupBy("ticker", "year").agg(F.count(F.lit(1)).alias("n_rows"))


def sector_year_counts(prices: DataFrame, listings: DataFrame, start: DateLike = START_DAY) -> DataFrame:
    """Paired rows, distinct tickers and distinct company names per sector and year."""
    paired = pair_summaries(_ticker_year_rows(prices, start), listings, "sector", "name")
    return paired.groupBy("sector", "year").agg(
        F.sum("n_rows").alias("n_rows"),
        F.countDistinct("ticker").alias("n_tickers"),
        F.countDistinct("name").alias("n_companies"),
    )


def sector_ticker_count_approx(prices: DataFrame, listings: DataFrame, start: DateLike = START_DAY) -> DataFrame:
    """Approximate distinct trading tickers per sector and year (HyperLogLog sketch).

    Tickers are hashed first: the sketch would pass over an empty text.
    """
    paired = pair_summaries(_ticker_year_rows(prices, start), listings, "sector")
    sketch = F.hll_sketch_agg(F.xxhash64("ticker"), TICKER_SKETCH_BITS)
    return paired.groupBy("sector", "year").agg(F.hll_sketch_estimate(sketch).alias("n_tickers"))


def sector_change_median_approx(prices: DataFrame, listings: DataFrame, start: DateLike = START_DAY) -> DataFrame:
    """Approximate median of the tickers' yearly changes per sector and year."""
    changes = sector_rollup(prices, listings, start).select("sector", "year", summary_change().alias("pct"))
    medians = changes.groupBy("sector", "year").agg(
        F.count("pct").alias("n_changes"),
        F.percentile_approx("pct", 0.5, MEDIAN_ACCURACY).alias("median_pct_change"),
    )
    return medians.where(F.col("n_changes") > 0)


# Runs over the stored tables under ``root``.


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return load_prices(spark, root), load_listings(spark, root)


def run_sector_trends(spark: SparkSession, root: str) -> DataFrame:
    return sector_trends(*_tables(spark, root))


def run_sector_trends_2008_2018(spark: SparkSession, root: str) -> DataFrame:
    """Sector trends over the two-sided window 2008-01-01..2018-12-31 inclusive."""
    return sector_trends(*_tables(spark, root), start="2007-12-31", end="2018-12-31")


def run_join_sector(spark: SparkSession, root: str) -> DataFrame:
    return join_sector(*_tables(spark, root))


def run_ticker_year_rollup(spark: SparkSession, root: str) -> DataFrame:
    return ticker_year_rollup(sector_rollup(*_tables(spark, root)))


def run_sector_year_means(spark: SparkSession, root: str) -> DataFrame:
    return sector_year_means(sector_rollup(*_tables(spark, root)))


def run_sector_year_change(spark: SparkSession, root: str) -> DataFrame:
    return sector_year_change(sector_rollup(*_tables(spark, root)))


def run_sector_annual_volume(spark: SparkSession, root: str) -> DataFrame:
    return sector_annual_volume(*_tables(spark, root))


def run_sector_company_change(spark: SparkSession, root: str) -> DataFrame:
    return sector_company_change(*_tables(spark, root))


def run_sector_year_counts(spark: SparkSession, root: str) -> DataFrame:
    return sector_year_counts(*_tables(spark, root))


def run_sector_ticker_count_approx(spark: SparkSession, root: str) -> DataFrame:
    return sector_ticker_count_approx(*_tables(spark, root))


def run_sector_change_median_approx(spark: SparkSession, root: str) -> DataFrame:
    return sector_change_median_approx(*_tables(spark, root))


# The same results stated in SQL (DuckDB), used as test oracles.

_PAIRED_CTE = """
WITH p AS (
  SELECT d.ticker, d.close, d.volume, d.date, l.sector, l.name
  FROM daily_prices d JOIN stock_listings l ON d.ticker = l.ticker
  WHERE d.date > DATE '2008-01-01'
), r AS (
  SELECT ticker, sector, CAST(year(date) AS INTEGER) AS year,
         first(close ORDER BY date, close) AS f, last(close ORDER BY date, close) AS l,
         sum(close) AS close_sum, CAST(sum(volume) AS BIGINT) AS volume_sum, count(*) AS n_rows
  FROM p GROUP BY ticker, sector, year(date)
)
"""

SECTOR_TRENDS_SQL = _PAIRED_CTE + """
SELECT sector, year, sum(volume_sum) / sum(n_rows) AS avg_volume,
       avg((l - f) / nullif(f, 0) * 100) AS avg_pct_change, sum(close_sum) / sum(n_rows) AS avg_close
FROM r GROUP BY sector, year
"""

SECTOR_TRENDS_2008_2018_SQL = SECTOR_TRENDS_SQL.replace(
    "WHERE d.date > DATE '2008-01-01'", "WHERE d.date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'"
)

JOIN_SECTOR_SQL = """
SELECT d.ticker, d.open, d.close, d.adj_close, d.low, d.high, d.volume, d.date, l.sector
FROM daily_prices d JOIN stock_listings l ON d.ticker = l.ticker
"""

TICKER_YEAR_ROLLUP_SQL = _PAIRED_CTE + """
SELECT ticker, sector, year, f AS first_close, l AS last_close, close_sum, volume_sum, n_rows FROM r
"""

SECTOR_YEAR_MEANS_SQL = _PAIRED_CTE + """
SELECT sector, year, sum(volume_sum) / sum(n_rows) AS avg_volume, sum(close_sum) / sum(n_rows) AS avg_close
FROM r GROUP BY sector, year
"""

SECTOR_YEAR_CHANGE_SQL = _PAIRED_CTE + """
SELECT sector, year, avg((l - f) / nullif(f, 0) * 100) AS avg_pct_change FROM r GROUP BY sector, year
"""

SECTOR_ANNUAL_VOLUME_SQL = _PAIRED_CTE + """
SELECT sector, year, avg(volume_sum) AS avg_volume, avg((l - f) / nullif(f, 0) * 100) AS avg_pct_change,
       sum(close_sum) / sum(n_rows) AS avg_close
FROM r GROUP BY sector, year
"""

SECTOR_COMPANY_CHANGE_SQL = """
WITH p AS (
  SELECT d.ticker, d.close, d.volume, d.date, l.sector, l.name
  FROM daily_prices d JOIN stock_listings l ON d.ticker = l.ticker
  WHERE d.date > DATE '2008-01-01'
), t AS (
  SELECT ticker, sector, name, year(date) AS year,
         first(close ORDER BY date, close) AS f, last(close ORDER BY date, close) AS l,
         sum(close) AS close_sum, sum(volume) AS volume_sum, count(*) AS n_rows
  FROM p GROUP BY ticker, sector, name, year(date)
), c AS (
  SELECT sector, year, name, avg((l - f) / nullif(f, 0) * 100) AS change,
         sum(close_sum) AS close_sum, sum(volume_sum) AS volume_sum, sum(n_rows) AS n_rows
  FROM t GROUP BY sector, year, name
)
SELECT sector, CAST(year AS INTEGER) AS year, sum(volume_sum) / sum(n_rows) AS avg_volume,
       avg(change) AS avg_pct_change, sum(close_sum) / sum(n_rows) AS avg_close
FROM c GROUP BY sector, year
"""

SECTOR_YEAR_COUNTS_SQL = """
SELECT l.sector, CAST(year(d.date) AS INTEGER) AS year, count(*) AS n_rows,
       count(DISTINCT d.ticker) AS n_tickers, count(DISTINCT l.name) AS n_companies
FROM daily_prices d JOIN stock_listings l ON d.ticker = l.ticker
WHERE d.date > DATE '2008-01-01'
GROUP BY l.sector, year(d.date)
"""
