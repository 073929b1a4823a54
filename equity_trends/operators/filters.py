"""Row filters on price and group tables.

Date bounds are compared as DATE literals against the ``date`` column itself,
so Spark pushes them into the Parquet scan (row-group skipping) instead of
evaluating ``year(date)`` row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DateLike = str | dt.date


def as_date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_window(prices: DataFrame, start: DateLike = "2008-01-01", end: DateLike = "2018-12-31") -> DataFrame:
    """Rows with ``start <= date <= end``; repeated rows stay repeated."""
    return prices.where(F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def date_after(prices: DataFrame, day: DateLike = "2008-01-01") -> DataFrame:
    """Rows dated strictly after ``day``, with no upper bound."""
    return prices.where(F.col("date") > F.lit(as_date(day)))


def year_span(years: tuple[int, ...] | list[int]) -> tuple[dt.date, dt.date]:
    """First and last day of a run of calendar years."""
    return dt.date(min(years), 1, 1), dt.date(max(years), 12, 31)


def price_projection(prices: DataFrame, with_volume: bool = True) -> DataFrame:
    """The price columns the analyses use: ticker, close, volume (optional) and date."""
    return prices.select("ticker", "close", *(["volume"] if with_volume else []), "date")


def shared_trends_only(groups: DataFrame, min_companies: int = 2) -> DataFrame:
    """Trend signatures followed by at least ``min_companies`` companies."""
    return groups.where(F.col("n_companies") >= min_companies)
