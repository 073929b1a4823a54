"""The nightly refresh: merge what has landed, recompute all analyses, publish everything at once.

A *snapshot* is a catalog table that lists the stored data sets and where they lie:

* ``prices``: the price history, one entry per month;
* ``listings`` and ``rejected`` (price lines that cannot be used, with the reason);
* ``ticker_months``: a price summary per ticker and month;
* ``ranking``, ``sector_trends`` and ``trend_groups``: the three analyses.

A refresh writes new folders only and, as its last step, points the catalog table
at a new list.  Until then readers see the old state of all data sets, also if the
run stops halfway; afterwards they see the new state of all.

The history is read for months that changed.  The analyses start from the
summaries, which merge from months to years and to the whole window.  If neither
a price nor a listing changed, the stored analyses stay as they are.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.operators import shared_trends_only
from equity_trends.operators.filters import as_date, year_span
from equity_trends.operators.summaries import merge_summaries, summarize, summary_change
from equity_trends.plans import sector_trends as st
from equity_trends.plans import ticker_stats as ts
from equity_trends.plans import trend_groups as tg
from equity_trends.plans.drops import LISTING_DROPS, PRICE_DROPS, merged_listings, replace_table
from equity_trends.plans.monthly_history import (
    Month,
    content_checksum,
    merge_months,
    month_of,
    read_months,
    write_months,
)
from equity_trends.session import fresh_folder
from equity_trends.sources import load_drops, load_listings, load_prices, quarantine_price_lines

ENTRIES = "dataset string, month date, folder string, n_rows long, checksum decimal(38,0)"


class Entry(NamedTuple):
    """A stored data set, or one month of it."""

    dataset: str
    month: dt.date | None
    folder: str
    n_rows: int
    checksum: Decimal


class Snapshot:
    """The data sets that a catalog table lists, as of the moment this is made."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        entries = [Entry(*e) for e in spark.table(table).collect()] if spark.catalog.tableExists(table) else []
        self.monthly: dict[str, dict[dt.date, Month]] = {"prices": {}}
        for e in entries:
            if e.month:
                self.monthly.setdefault(e.dataset, {})[e.month] = Month(*e[1:])
        self.sets = {e.dataset: e for e in entries if not e.month}

    def read(self, dataset: str) -> DataFrame:
        """The rows of a data set."""
        if dataset == "prices":
            return read_months(self.spark, list(self.monthly["prices"].values()))
        return self.spark.read.parquet(self.sets[dataset].folder)

    def write(self, dataset: str, rows: DataFrame) -> bool:
        """Store ``rows`` as the new content of ``dataset``; returns whether that differs from the old."""
        folder = fresh_folder(self.spark, f"snapshot-{dataset}")
        rows.write.parquet(folder)
        written = self.spark.read.parquet(folder)
        n_rows, checksum = written.agg(F.count("*"), content_checksum(written.columns)).first()
        old = self.sets.get(dataset)
        if old and (old.n_rows, old.checksum) == (n_rows, checksum):
            return False
        self.sets[dataset] = Entry(dataset, None, folder, n_rows, checksum)
        return True

    def publish(self, table: str) -> None:
        """Let the catalog table list what this snapshot holds, in one metadata step."""
        by_month = [Entry(name, *month) for name, months in self.monthly.items() for month in months.values()]
        entries = by_month + list(self.sets.values())
        listed = self.spark.createDataFrame(entries, ENTRIES).coalesce(1)
        replace_table(self.spark, table, listed, fresh_folder(self.spark, "snapshots"))


def summarize_months(prices: DataFrame) -> DataFrame:
    """Price summaries per ticker and month.

    New Year's Day has summaries of its own, as analyses "after 1 January" leave it out.
    """
    new_year = (F.dayofyear("date") == 1).alias("new_year")
    return summarize(prices, ["ticker", month_of(), new_year])


def _within(start: dt.date, end: dt.date) -> Column:
    return F.col("month").between(F.lit(start), F.lit(end))


def ranking_from_months(months: DataFrame) -> DataFrame:
    """The 2008-2018 ranking from monthly summaries."""
    window = months.where(_within(as_date(ts.WINDOW_START), as_date(ts.WINDOW_END)))
    return ts.rank_by_change(ts.finish_ticker_stats(merge_summaries(window, ["ticker"])))


def sector_trends_from_months(months: DataFrame, listings: DataFrame) -> DataFrame:
    """The sector trends after New Year's Day 2008 from monthly summaries."""
    start = F.lit(as_date(st.START_DAY))
    after = months.where((F.col("month") >= start) & ~((F.col("month") == start) & F.col("new_year")))
    years = merge_summaries(after.withColumn("year", F.year("month")), ["ticker", "year"])
    return st.trends_from_rollup(st.sector_rollup_from_summaries(years, listings))


def trend_groups_from_months(months: DataFrame, listings: DataFrame) -> DataFrame:
    """The shared 2016-2018 trends from monthly summaries."""
    window = months.where(_within(*map(as_date, year_span(tg.YEARS)))).withColumn("year", F.year("month"))
    changes = merge_summaries(window, ["ticker", "year"]).select("ticker", "year", summary_change().alias("pct"))
    return shared_trends_only(tg.group_by_trend(tg.company_trend_from_grid(tg.grid_from_changes(changes, listings))))


def create_snapshot(table: str, prices: DataFrame, listings: DataFrame) -> None:
    """Publish a first snapshot with the given prices and listings and no analyses yet."""
    snapshot = Snapshot(prices.sparkSession, table)
    snapshot.monthly["prices"] = write_months(prices)
    snapshot.write("ticker_months", summarize_months(snapshot.read("prices")))
    snapshot.write("listings", listings)
    snapshot.publish(table)


def refresh(spark: SparkSession, table: str, price_drops: DataFrame, listing_drops: DataFrame) -> Snapshot:
    """Merge landed price and listing lines into the snapshot under ``table`` and refresh its analyses."""
    state = Snapshot(spark, table)
    merged = merge_months(spark, state.monthly["prices"], price_drops)
    changed = bool(merged.changed)
    if changed:
        state.monthly["prices"] = merged.months
        old = state.read("ticker_months").where(~F.col("month").isin([m.month for m in merged.changed]))
        state.write("ticker_months", old.unionByName(summarize_months(read_months(spark, merged.changed))))
    changed |= state.write("listings", merged_listings(state.read("listings"), listing_drops))

    rejected = quarantine_price_lines(price_drops)
    if "rejected" in state.sets:  # lines of a file that is given again replace its former ones
        others = state.read("rejected").join(price_drops.select("file_name").distinct(), "file_name", "left_anti")
        rejected = others.select(*rejected.columns).unionByName(rejected)
    state.write("rejected", rejected)

    if changed or "trend_groups" not in state.sets:
        months, listings = state.read("ticker_months"), state.read("listings")
        state.write("ranking", ranking_from_months(months))
        state.write("sector_trends", sector_trends_from_months(months, listings))
        state.write("trend_groups", trend_groups_from_months(months, listings))
    state.publish(table)
    return state


def run_nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the stored tables as a snapshot, refresh it with all landed lines and return its trend groups."""
    table = f"nightly_{uuid.uuid4().hex[:12]}"
    create_snapshot(table, load_prices(spark, root), load_listings(spark, root))
    drops = [load_drops(spark, root, name) for name in (PRICE_DROPS, LISTING_DROPS)]
    return refresh(spark, table, *drops).read("trend_groups")
