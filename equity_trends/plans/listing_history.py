"""Which listing a ticker had on a given day, and prices under the sector of their day.

The analyses count a company's whole past under the sector it has now.  Here every
listing is kept with the first and last day it holds (``listing_periods``):

* stored listings hold from the beginning (``first_day`` is null);
* each UTC day on which files with valid lines for a ticker land starts its next
  listing: the last such line of the file that landed last that day (ties:
  greatest file name);
* a listing holds until the day before the next (``last_day`` is null for the last).

``update_listing_history`` keeps three data sets in a snapshot: the prices by
month, the listing periods, and by month each price row with the sector of its day.
Only months whose prices changed, or that end after the first day with a new
listing, are computed again; a repeated run leaves every stored file as it is.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from equity_trends.operators.merges import valid_listing_lines
from equity_trends.plans.drops import LISTING_DROPS, PRICE_DROPS
from equity_trends.plans.monthly_history import merge_months, month_of, read_months, write_months
from equity_trends.plans.nightly import Snapshot
from equity_trends.schemas import LISTING_COLUMNS, PRICE_COLUMNS, PRICE_SCHEMA
from equity_trends.sources import load_drops, load_listings, load_prices, parse_listing_lines

SOURCE = ["landed_at", "file_name", "line_no"]
SECTOR_PRICES = StructType([*PRICE_SCHEMA.fields, StructField("sector", StringType())])


def first_periods(listings: DataFrame) -> DataFrame:
    """Stored listings as periods without beginning or end."""
    source = [F.lit(None).cast(t).alias(c) for c, t in zip(SOURCE, ["timestamp", "string", "int"])]
    days = [F.lit(None).cast("date").alias(c) for c in ["first_day", "last_day"]]
    return listings.select(*LISTING_COLUMNS, *source, *days)


def listing_periods(periods: DataFrame, listing_drops: DataFrame) -> DataFrame:
    """``periods`` with the landed listing lines added: each listing with the first and last day it holds.

    Each ticker has at most one landed listing per calendar day, so a window over
    one ticker stays small however often its lines are landed.
    """
    landed = valid_listing_lines(parse_listing_lines(listing_drops)).select(*LISTING_COLUMNS, *SOURCE)
    known = periods.where(F.col("first_day").isNotNull()).select(*landed.columns)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86_400).cast("int"))
    last = F.max(F.struct(*SOURCE, *LISTING_COLUMNS)).alias("_last")
    starts = known.unionByName(landed).groupBy("ticker", day.alias("first_day")).agg(last)
    following = F.lead("first_day").over(Window.partitionBy("ticker").orderBy("first_day"))
    dated = starts.select("_last.*", "first_day", F.date_sub(following, 1).alias("last_day"))
    ends = starts.groupBy("ticker").agg(F.date_sub(F.min("first_day"), 1).alias("last_day"))
    stored = periods.where(F.col("first_day").isNull()).drop("last_day").join(ends, "ticker", "left")
    return stored.select(*periods.columns).unionByName(dated.select(*periods.columns))


def with_sector_of_day(prices: DataFrame, periods: DataFrame, months: list[dt.date]) -> DataFrame:
    """Each price row of ``months`` with the sector of every listing its ticker had that day.

    Listings are laid out over the months they touch and meet the prices by ticker
    and month.  A row is thus compared with the listings of its month only, and
    the rows of a ticker that trades very often spread over as many keys as months.
    ``months`` has one entry per calendar month of the prices.
    """
    first, last = F.col("first_day"), F.col("last_day")
    touches = lambda m: (first.isNull() | (m >= F.trunc(first, "month"))) & (last.isNull() | (m <= last))
    calendar = F.array(*map(F.lit, months)).cast("array<date>")
    laid_out = periods.select("ticker", "sector", first, last, F.explode(F.filter(calendar, touches)).alias("month"))
    met = prices.withColumn("month", month_of()).join(laid_out, ["ticker", "month"])
    holds = (first.isNull() | (F.col("date") >= first)) & (last.isNull() | (F.col("date") <= last))
    return met.where(holds).select(*PRICE_COLUMNS, "sector")


def sector_months(sector_prices: DataFrame) -> DataFrame:
    """Price rows, distinct tickers and total volume per sector and month."""
    per_ticker = sector_prices.groupBy("sector", month_of(), "ticker").agg(
        F.count("*").alias("n_rows"), F.sum("volume").alias("volume")
    )
    return per_ticker.groupBy("sector", "month").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_tickers"), F.sum("volume").alias("volume")
    )


def create_listing_history(table: str, prices: DataFrame, listings: DataFrame) -> None:
    """Publish a first snapshot: the prices by month, and listings that hold from the beginning."""
    snapshot = Snapshot(prices.sparkSession, table)
    snapshot.monthly["prices"] = write_months(prices)
    snapshot.write("listing_periods", first_periods(listings))
    snapshot.publish(table)


def _first_change(old: DataFrame, new: DataFrame) -> dt.date | None:
    """The first day on which a ticker has another listing than before."""
    starts = [p.where(F.col("first_day").isNotNull()).select(*LISTING_COLUMNS, "first_day") for p in (new, old)]
    return starts[0].subtract(starts[1]).agg(F.min("first_day")).first()[0]


def update_listing_history(spark: SparkSession, table: str, price_drops: DataFrame, listing_drops: DataFrame) -> Snapshot:
    """Merge landed price and listing lines into the snapshot under ``table`` and publish the result in one step."""
    state = Snapshot(spark, table)
    merged = merge_months(spark, state.monthly["prices"], price_drops)
    state.monthly["prices"] = merged.months
    old = state.read("listing_periods")
    state.write("listing_periods", listing_periods(old, listing_drops))
    periods = state.read("listing_periods")

    before = state.monthly.get("sector_prices", {})
    since, changed = _first_change(old, periods), {m.month for m in merged.changed}
    relisted = lambda month: since is not None and month >= since.replace(day=1)
    due = [month for month in merged.months if month not in before or month in changed or relisted(month)]
    if due:
        prices = read_months(spark, [merged.months[month] for month in due])
        written = write_months(with_sector_of_day(prices, periods, due), "sector-prices", SECTOR_PRICES)
        kept = {month: m for month, m in before.items() if month not in due}
        state.monthly["sector_prices"] = kept | {
            month: before[month] if m.same_rows(before.get(month)) else m for month, m in written.items()
        }
    state.publish(table)
    return state


def read_sector_prices(state: Snapshot) -> DataFrame:
    """The stored price rows, each with the sector its ticker had that day."""
    return read_months(state.spark, list(state.monthly.get("sector_prices", {}).values()), SECTOR_PRICES)


def run_listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Store dated listings and prices, merge all landed lines, and sum up each sector's months.

    Columns: sector, month (its first day), n_rows, n_tickers, volume.
    """
    table = f"listing_history_{uuid.uuid4().hex[:12]}"
    create_listing_history(table, load_prices(spark, root), load_listings(spark, root))
    drops = [load_drops(spark, root, name) for name in (PRICE_DROPS, LISTING_DROPS)]
    return sector_months(read_sector_prices(update_listing_history(spark, table, *drops)))
