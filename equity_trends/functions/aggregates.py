"""Aggregate expressions for price summaries.

A *price summary* holds, for one group of price rows, everything the
analyses need: the earliest and latest ``(date, close)`` pairs, the close
range, the close and volume sums and the row count.  Summaries merge: the
summary of a union is the merge of the summaries, which lets a plan reduce
raw rows to small (ticker, year) summaries before any join and lets a
streaming query keep them as state.

Tie rule: when several rows share the earliest date, the smallest close is
the first close; when several share the latest date, the largest close is the
last close.  Ordering the pair ``(date, close)`` as a struct encodes exactly
that, so the result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMMARY_COLUMNS = ["first", "last", "min_price", "max_price", "close_sum", "volume_sum", "n_rows"]


def _day_close() -> Column:
    return F.struct(F.col("date").alias("date"), F.col("close").alias("close"))


def summary_aggs(include: Column | None = None) -> list[Column]:
    """Aggregates that summarize price rows.

    With ``include``, only rows where it holds contribute; a group where it
    never holds gets ``n_rows = 0``.  This form lets a single scan both check
    every row and summarize a subset of them.
    """

    def only(c: Column) -> Column:
        return c if include is None else F.when(include, c)

    return [
        F.min(only(_day_close())).alias("first"),
        F.max(only(_day_close())).alias("last"),
        F.min(only(F.col("close"))).alias("min_price"),
        F.max(only(F.col("close"))).alias("max_price"),
        F.sum(only(F.col("close"))).alias("close_sum"),
        F.sum(only(F.col("volume"))).alias("volume_sum"),
        F.count(only(F.lit(1))).alias("n_rows"),
    ]


def merge_summary_aggs() -> list[Column]:
    """Aggregates that merge price summaries into the summary of their union."""
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("close_sum").alias("close_sum"),
        F.sum("volume_sum").alias("volume_sum"),
        F.sum("n_rows").alias("n_rows"),
    ]


def integer_mean_volume(volume_sum: str = "volume_sum", n_rows: str = "n_rows") -> Column:
    """Mean volume by integer division, truncated toward zero (BIGINT)."""
    return F.expr(f"`{volume_sum}` div `{n_rows}`")
