"""A price history stored by month, so that a merge rewrites only the months it changes.

Each month's rows lie in a folder of their own.  A small catalog table lists
every month with its folder, row count and checksum, and is what readers start
from.  A merge writes the restated months to new folders and then points the
catalog table at a new list, in one metadata step: readers see the history before
or after the merge, and the files of all other months stay as they are.  A month
whose rows come out as they were keeps its old folder too, so merging the same
lines again changes nothing.

The lists that pass through the driver have one row per calendar month.
Every row needs a date.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equity_trends.operators.merges import latest_drop_rows
from equity_trends.plans.drops import PRICE_DROPS, replace_table, valid_price_drops
from equity_trends.schemas import PRICE_COLUMNS, PRICE_SCHEMA
from equity_trends.session import fresh_folder, stored
from equity_trends.sources import load_drops, load_prices

MONTHS = "month date, folder string, n_rows long, checksum decimal(38,0)"


class Month(NamedTuple):
    """Where the rows of a month lie, and what tells them from other rows."""

    month: dt.date
    folder: str
    n_rows: int
    checksum: Decimal

    def same_rows(self, other: Month | None) -> bool:
        return other is not None and (self.n_rows, self.checksum) == (other.n_rows, other.checksum)


class Merged(NamedTuple):
    """The months after a merge, those that changed, and how many rows each month was given."""

    months: dict[dt.date, Month]
    changed: list[Month]
    n_added: dict[dt.date, int]


def month_of(day: str = "date") -> Column:
    """The first day of the month of ``day``."""
    return F.trunc(day, "month").alias("month")


def content_checksum(columns: list[str]) -> Column:
    """A checksum of rows that does not depend on their order and counts repeats."""
    return F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("checksum")


def write_months(rows: DataFrame, purpose: str = "price-history", schema: StructType = PRICE_SCHEMA) -> dict[dt.date, Month]:
    """Store dated rows in one new folder per month."""
    spark, columns = rows.sparkSession, schema.names
    location = fresh_folder(spark, purpose)
    # Rebalancing gives each month few files, and a month with very many rows several.
    placed = rows.select(*columns, month_of()).hint("rebalance", F.col("month"))
    placed.write.partitionBy("month").parquet(location)
    written = spark.read.schema(schema).parquet(location).groupBy(month_of())
    found = written.agg(F.count("*").alias("n_rows"), content_checksum(columns)).collect()
    return {r["month"]: Month(r["month"], f"{location}/month={r['month']}", r["n_rows"], r["checksum"]) for r in found}


def read_months(spark: SparkSession, months: list[Month], schema: StructType = PRICE_SCHEMA) -> DataFrame:
    """The rows of ``months``."""
    folders = [m.folder for m in months]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_months(spark: SparkSession, before: dict[dt.date, Month], price_drops: DataFrame) -> Merged:
    """Merge landed price lines into the history made of the months ``before``.

    For each restated (ticker, date) the stored rows give way to the valid rows
    of the file that landed last.  Only restated months are read and written,
    and nothing that readers know of changes.
    """
    added = stored(latest_drop_rows(valid_price_drops(price_drops)).select(*PRICE_COLUMNS), "price-restatements")
    n_added = {r["month"]: r["count"] for r in added.groupBy(month_of()).count().collect()}
    if not n_added:
        return Merged(before, [], {})
    restated = read_months(spark, [m for month, m in before.items() if month in n_added])
    kept = restated.join(added.select("ticker", "date"), ["ticker", "date"], "left_anti")
    written = write_months(kept.select(*PRICE_COLUMNS).unionByName(added))
    changed = [m for month, m in written.items() if not m.same_rows(before.get(month))]
    return Merged(before | {m.month: m for m in changed}, changed, n_added)


def _publish(spark: SparkSession, table: str, months: dict[dt.date, Month]) -> None:
    listed = spark.createDataFrame(sorted(months.values()), MONTHS).coalesce(1)
    replace_table(spark, table, listed, fresh_folder(spark, "price-months"))


def _published(spark: SparkSession, table: str) -> dict[dt.date, Month]:
    return {m["month"]: Month(*m) for m in spark.table(table).collect()}


def store_history(prices: DataFrame, table: str) -> None:
    """Store ``prices`` by month under the catalog table ``table``."""
    _publish(prices.sparkSession, table, write_months(prices))


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The whole history as of now; a later merge does not change what this DataFrame reads."""
    return read_months(spark, list(_published(spark, table).values()))


def merge_by_month(spark: SparkSession, table: str, price_drops: DataFrame) -> DataFrame:
    """Merge landed price lines into the history under ``table`` and publish the result.

    Returns one row per month: month, n_before, n_removed, n_added and n_after.
    """
    before = _published(spark, table)
    merged = merge_months(spark, before, price_drops)
    if merged.changed:
        _publish(spark, table, merged.months)
    rows = []
    for month, after in sorted(merged.months.items()):
        n_before, n_new = before[month].n_rows if month in before else 0, merged.n_added.get(month, 0)
        rows.append((month, n_before, n_before + n_new - after.n_rows, n_new, after.n_rows))
    return spark.createDataFrame(rows, "month date, n_before long, n_removed long, n_added long, n_after long")


def _merged_history(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """Store the price history by month and merge the landed lines; returns its table and the months' counts."""
    table = f"price_months_{uuid.uuid4().hex[:12]}"
    store_history(load_prices(spark, root), table)
    return table, merge_by_month(spark, table, load_drops(spark, root, PRICE_DROPS))


def run_merge_prices_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Store the price history by month, merge the landed price lines and account for each month's rows."""
    return _merged_history(spark, root)[1]


def run_upsert_price_drops(spark: SparkSession, root: str) -> DataFrame:
    """The price history after the landed price lines are merged into its stored months."""
    return read_history(spark, _merged_history(spark, root)[0])
