"""The three analyses kept current while price rows stream in.

Each keeps price summaries as streaming state (``SummaryStream``) and
derives its result from the current summaries with the same code the batch
analyses use, so a streamed result equals the batch result over the same
rows, whatever the arrival order or batch sizes.  Listings are a stored
table joined when a result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equity_trends.operators import date_after, date_window, shared_trends_only
from equity_trends.operators.filters import DateLike, year_span
from equity_trends.operators.summaries import summary_change
from equity_trends.plans import sector_trends as st
from equity_trends.plans import ticker_stats as ts
from equity_trends.plans import trend_groups as tg
from equity_trends.streaming.batches import StoredBatches
from equity_trends.streaming.summaries import SummaryStream


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date"))


class TickerStatsStream:
    """Per-ticker statistics over a date window, republished after each batch."""

    def __init__(self, folder: str, start: DateLike = ts.WINDOW_START, end: DateLike = ts.WINDOW_END):
        self.folder = folder.rstrip("/")
        self.summaries = SummaryStream(f"{self.folder}/state", ["ticker"], lambda s: date_window(s, start, end))

    @property
    def published_stats(self) -> StoredBatches:
        """The statistics of all tickers as of each batch."""
        return StoredBatches(f"{self.folder}/published")

    def stats(self, spark: SparkSession, as_of: int | None = None) -> DataFrame:
        return ts.finish_ticker_stats(self.summaries.current(spark, as_of))

    def _publish(self, spark: SparkSession, batch_id: int) -> None:
        self.published_stats.write(batch_id, self.stats(spark, batch_id))

    def start(self, prices: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return self.summaries.start(prices, trigger, on_batch=self._publish)

    def published(self, spark: SparkSession) -> DataFrame:
        """The statistics published after the latest batch, best change first."""
        latest = max(self.published_stats.folders(spark))
        return self.published_stats.read(spark, after=latest - 1).orderBy(*ts.rank_order())


class SectorTrendsStream:
    """Yearly sector trends over rows dated after ``start``."""

    def __init__(self, folder: str, start: DateLike = st.START_DAY):
        self.summaries = SummaryStream(folder, ["ticker", "year"], lambda s: _with_year(date_after(s, start)))

    def start(self, prices: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return self.summaries.start(prices, trigger)

    def result(self, spark: SparkSession, listings: DataFrame) -> DataFrame:
        rollup = st.sector_rollup_from_summaries(self.summaries.current(spark), listings)
        return st.trends_from_rollup(rollup)


class TrendGroupsStream:
    """Shared trend groups over ``years``; a late row may move a company between groups."""

    def __init__(self, folder: str, years: tuple[int, ...] = tg.YEARS):
        start, end = year_span(years)
        self.years = years
        self.summaries = SummaryStream(folder, ["ticker", "year"], lambda s: _with_year(date_window(s, start, end)))

    def start(self, prices: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return self.summaries.start(prices, trigger)

    def result(self, spark: SparkSession, listings: DataFrame) -> DataFrame:
        changes = self.summaries.current(spark).select("ticker", "year", summary_change().alias("pct"))
        companies = tg.company_trend_from_grid(tg.grid_from_changes(changes, listings, self.years), self.years)
        return shared_trends_only(tg.group_by_trend(companies, self.years))
