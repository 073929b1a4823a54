"""How corrections of old days change the published ranking.

The history is read once: each ticker's first and last closes are taken over all
its rows and, beside that, over the rows that no correction replaces.  The second
kind joins with the corrections to the state after the merge, so tickers without
corrections cost nothing more.  Both states are then ranked in full, because one
ticker's new change can move all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.functions import pct_change
from equity_trends.operators import date_window, price_projection, rank_rows
from equity_trends.operators.filters import DateLike
from equity_trends.operators.merges import latest_drop_rows
from equity_trends.plans import ticker_stats as ts
from equity_trends.plans.drops import PRICE_DROPS, valid_price_drops
from equity_trends.session import stored
from equity_trends.sources import load_drops, load_prices


def _ends(include: Column | None = None) -> Column:
    """First and last (date, close) of the rows where ``include`` holds."""
    day = F.struct("date", "close")
    day = day if include is None else F.when(include, day)
    return F.struct(F.min(day).alias("first"), F.max(day).alias("last"))


def _ranked(ends: DataFrame, name: str) -> DataFrame:
    """Rank and change of every ticker, from its first and last day."""
    change = pct_change(F.col("first.close"), F.col("last.close")).alias("pct_change")
    ranked = rank_rows(ends.select("ticker", change), ts.rank_order())
    return ranked.select("ticker", *[F.col(c).alias(f"{name}_{c}") for c in ("rank", "pct_change")])


def ranking_restatements(
    prices: DataFrame, price_drops: DataFrame, start: DateLike = ts.WINDOW_START, end: DateLike = ts.WINDOW_END
) -> DataFrame:
    """Rank and change over ``start..end`` before and after a merge, for every ticker the landed lines restate.

    Returns ticker, n_days (restated dates), old_rank, new_rank, old_pct_change
    and new_pct_change; the old ones are null for a ticker without earlier rows.
    """
    landed = date_window(valid_price_drops(price_drops), start, end)
    added = stored(latest_drop_rows(landed).select("ticker", "date", "close"), "restated-days")
    days = added.select("ticker", "date").distinct().withColumn("_restated", F.lit(True))
    window = price_projection(date_window(prices, start, end), with_volume=False)
    history = window.join(days, ["ticker", "date"], "left")
    both = history.groupBy("ticker").agg(_ends().alias("old"), _ends(F.col("_restated").isNull()).alias("kept"))
    both = stored(both, "restated-changes")

    kept = both.where("kept.first IS NOT NULL").select("ticker", "kept.*")
    new = kept.unionByName(added.groupBy("ticker").agg(_ends().alias("new")).select("ticker", "new.*"))
    new = new.groupBy("ticker").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    counts = days.groupBy("ticker").agg(F.count("*").alias("n_days"))
    found = counts.join(_ranked(both.select("ticker", "old.*"), "old"), "ticker", "left")
    found = found.join(_ranked(new, "new"), "ticker")
    return found.select("ticker", "n_days", "old_rank", "new_rank", "old_pct_change", "new_pct_change")


def run_ranking_restatements(spark: SparkSession, root: str) -> DataFrame:
    """What all landed price lines change in the stored history's 2008-2018 ranking."""
    return ranking_restatements(load_prices(spark, root), load_drops(spark, root, PRICE_DROPS))
