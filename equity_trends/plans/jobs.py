"""The three analyses as end-to-end jobs: check, compute, store, print.

Each job reads the price history once.  The first aggregation both
summarizes the rows the analysis uses and tallies unusable rows over *all*
rows -- the window is a condition inside the aggregates, not a filter, so no
filter can be pushed into the scan and skip rows the check must see.  The
small summary table is written to the job's output folder; if it counts an
unusable row the job stops with ``InvalidPriceRow`` naming one, before any
result is written.  The analysis then runs from the stored summary, whose
lineage no longer reaches back to the raw history.

Outputs under ``out``: ``summaries/`` (the checked summary), the result
table (``ranking/``, ``sector_trends/`` or ``trend_groups/``) and
``report/``, the printed lines as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.functions import SUMMARY_COLUMNS, summary_aggs
from equity_trends.operators import shared_trends_only
from equity_trends.operators.filters import DateLike, as_date, year_span
from equity_trends.plans import reports
from equity_trends.plans import sector_trends as st
from equity_trends.plans import ticker_stats as ts
from equity_trends.plans import trend_groups as tg
from equity_trends.schemas import LISTING_SCHEMA, PRICE_SCHEMA
from equity_trends.session import fresh_folder
from equity_trends.sources import conform, read_listing_csv, read_price_csv, table_path
from equity_trends.sources.validation import InvalidPriceRow, is_valid, rejection_reason, row_description


def read_prices_input(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The price history at ``path``: Parquet read by column name, or CSV by position."""
    if fmt == "csv":
        return read_price_csv(spark, path)
    return conform(spark.read.parquet(path), PRICE_SCHEMA)


def read_listings_input(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The listings at ``path``: Parquet read by column name, or CSV by position."""
    if fmt == "csv":
        return read_listing_csv(spark, path)
    return conform(spark.read.parquet(path), LISTING_SCHEMA)


def _invalid_tally() -> list[Column]:
    message = F.concat(rejection_reason(), F.lit(" check failed for price row "), row_description())
    return [
        F.count(F.when(~is_valid(), F.lit(1))).alias("n_invalid"),
        F.min(F.when(~is_valid(), message)).alias("invalid_row"),
    ]


def checked_summaries(
    spark: SparkSession, prices: DataFrame, keys: list[str], include: Column, location: str
) -> DataFrame:
    """Summaries per ``keys`` of the rows where ``include`` holds, checked and stored.

    Every row is checked, included or not.  Returns the stored summaries of
    groups with included rows; raises ``InvalidPriceRow`` if any row is unusable.
    """
    summaries = prices.groupBy(*keys).agg(*summary_aggs(include), *_invalid_tally())
    summaries.write.mode("errorifexists").parquet(location)
    stored = spark.read.parquet(location)
    bad = stored.where(F.col("n_invalid") > 0).select("invalid_row").limit(1).collect()
    if bad:
        raise InvalidPriceRow(bad[0]["invalid_row"])
    return stored.where(F.col("n_rows") > 0).select(*keys, *SUMMARY_COLUMNS)


def _write_lines(lines: DataFrame, order: str, location: str) -> None:
    """Write a bounded set of report lines as one ordered text file."""
    lines.coalesce(1).sortWithinPartitions(order).select("line").write.mode("errorifexists").text(location)


def _window(start: DateLike, end: DateLike) -> Column:
    return F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))


def ticker_stats_job(
    spark: SparkSession,
    prices: DataFrame,
    out: str,
    start: DateLike = ts.WINDOW_START,
    end: DateLike = ts.WINDOW_END,
    top: int = 10,
) -> DataFrame:
    """Rank all tickers by change over ``start..end``; store the ranking, print the top."""
    summaries = checked_summaries(spark, prices, ["ticker"], _window(start, end), f"{out}/summaries")
    ranking = ts.rank_by_change(ts.finish_ticker_stats(summaries))
    ranking.write.mode("errorifexists").parquet(f"{out}/ranking")
    stored = spark.read.parquet(f"{out}/ranking")
    # The limit gathers the top rows from a parallel scan before they go to one file.
    best = stored.where(F.col("rank") <= top).orderBy("rank").limit(top)
    _write_lines(reports.ticker_report(best), "rank", f"{out}/report")
    return stored


def sector_trends_job(
    spark: SparkSession, prices: DataFrame, listings: DataFrame, out: str, start: DateLike = st.START_DAY
) -> DataFrame:
    """Yearly sector trends after ``start``; store them, print one line per sector."""
    dated = prices.withColumn("year", F.year("date"))
    after = F.col("date") > F.lit(as_date(start))
    summaries = checked_summaries(spark, dated, ["ticker", "year"], after, f"{out}/summaries")
    trends = st.trends_from_rollup(st.sector_rollup_from_summaries(summaries, listings))
    trends.write.mode("errorifexists").parquet(f"{out}/sector_trends")
    stored = spark.read.parquet(f"{out}/sector_trends")
    _write_lines(reports.sector_report(stored), "sector", f"{out}/report")
    return stored


def trend_groups_job(
    spark: SparkSession,
    prices: DataFrame,
    listings: DataFrame,
    out: str,
    years: tuple[int, ...] = tg.YEARS,
    top: int = 10,
) -> DataFrame:
    """Shared trend groups over ``years``; store them all, print the first ``top``."""
    start, end = year_span(years)
    dated = prices.withColumn("year", F.year("date"))
    summaries = checked_summaries(spark, dated, ["ticker", "year"], _window(start, end), f"{out}/summaries")
    changes = summaries.select("ticker", "year", ts.summary_change().alias("pct"))
    companies = tg.company_trend_from_grid(tg.grid_from_changes(changes, listings, years), years)
    groups = shared_trends_only(tg.group_by_trend(companies, years))
    groups.write.mode("errorifexists").parquet(f"{out}/trend_groups")
    stored = spark.read.parquet(f"{out}/trend_groups")
    first = tg.first_groups(stored, top, years).withColumn("line", reports.trend_line(years))
    _write_lines(first, "rank", f"{out}/report")
    return first


def run_job(
    spark: SparkSession,
    number: int,
    prices_path: str,
    listings_path: str | None,
    out: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Job 1 ranks tickers; any other number finds trend groups (which needs listings)."""
    prices = read_prices_input(spark, prices_path, fmt)
    if number == 1:
        return ticker_stats_job(spark, prices, out)
    if listings_path is None:
        raise ValueError("the trend-groups job needs the listings location")
    return trend_groups_job(spark, prices, read_listings_input(spark, listings_path, fmt), out)


def run_sector_job(
    spark: SparkSession, prices_path: str, listings_path: str, out: str, fmt: str = "parquet"
) -> DataFrame:
    """The sector-trends job from a price location and a listing location."""
    prices = read_prices_input(spark, prices_path, fmt)
    return sector_trends_job(spark, prices, read_listings_input(spark, listings_path, fmt), out)


# Runs over the stored tables under ``root``, writing to a new folder under
# the session's shared root.


def run_ticker_stats_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "ticker_stats_job")
    return run_job(spark, 1, table_path(root, "daily_prices"), None, out)


def run_sector_trends_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "sector_trends_job")
    return run_sector_job(spark, table_path(root, "daily_prices"), table_path(root, "stock_listings"), out)


def run_trend_groups_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "trend_groups_job")
    return run_job(spark, 3, table_path(root, "daily_prices"), table_path(root, "stock_listings"), out)


__all__ = [
    "checked_summaries",
    "run_job",
    "run_sector_job",
    "sector_trends_job",
    "ticker_stats_job",
    "trend_groups_job",
]
