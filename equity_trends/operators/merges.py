"""Merging landed rows into the stored tables.

Both merges are idempotent: applying the same drops to their own result
gives the same rows again, because a restated key is always replaced by the
same winning rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_trends.schemas import LISTING_COLUMNS, PRICE_COLUMNS


def _landed_last(valid_drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The restated (ticker, date) keys, and the rows of the file that landed last for each."""
    source = F.struct(F.col("landed_at").alias("landed_at"), F.col("file_name").alias("file_name"))
    winners = valid_drops.groupBy("ticker", "date").agg(F.max(source).alias("_winner"))
    chosen = valid_drops.join(winners, ["ticker", "date"]).where(source == F.col("_winner"))
    return winners.select("ticker", "date"), chosen


def latest_drop_rows(valid_drops: DataFrame) -> DataFrame:
    """For each restated (ticker, date), the valid rows of the file that landed last, repeats kept."""
    return _landed_last(valid_drops)[1]


def upsert_price_drops(prices: DataFrame, valid_drops: DataFrame) -> DataFrame:
    """The price history with every ticker-day that the drops restate replaced.

    For each (ticker, date) among the valid drop rows, the file that landed
    last (ties: greatest file name) wins: all history rows of that key are
    removed and the winning file's rows of the key are added, repeats kept.
    The drops are small next to the history, so the anti-join can broadcast
    their keys whenever their measured size allows.
    """
    restated, chosen = _landed_last(valid_drops)
    kept = prices.join(restated, ["ticker", "date"], "left_anti")
    return kept.select(*PRICE_COLUMNS).unionByName(chosen.select(*PRICE_COLUMNS))


def valid_listing_lines(parsed: DataFrame) -> DataFrame:
    """Parsed listing lines usable for a merge: exactly five fields and a ticker."""
    return parsed.where((F.col("n_fields") == 5) & F.col("ticker").isNotNull())


def upsert_listing_drops(listings: DataFrame, parsed_drops: DataFrame) -> DataFrame:
    """The listings with new tickers added and restated tickers replaced.

    Per ticker, the valid line of the latest-landed file (ties: greatest file
    name, then greatest line number) replaces all stored rows of the ticker.
    The winner is found with one aggregation over the drops, whose struct
    ordering encodes that tie rule.
    """
    valid = valid_listing_lines(parsed_drops)
    order = F.struct(
        F.col("landed_at").alias("landed_at"),
        F.col("file_name").alias("file_name"),
        F.col("line_no").alias("line_no"),
        *[F.col(c).alias(c) for c in LISTING_COLUMNS],
    )
    latest = valid.groupBy("ticker").agg(F.max(order).alias("_w"))
    winners = latest.select(*[F.col(f"_w.{c}").alias(c) for c in LISTING_COLUMNS])
    kept = listings.select(*LISTING_COLUMNS).join(winners.select("ticker"), "ticker", "left_anti")
    return kept.unionByName(winners)
