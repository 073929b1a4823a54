"""Scalar and aggregate column expressions."""

from equity_trends.functions.aggregates import (
    SUMMARY_COLUMNS,
    integer_mean_volume,
    merge_summary_aggs,
    summary_aggs,
)
from equity_trends.functions.scalar import (
    double_text,
    pct_change,
    round_half_up,
    signed_percent,
    trade_year,
    two_decimals,
)

__all__ = [
    "SUMMARY_COLUMNS",
    "double_text",
    "integer_mean_volume",
    "merge_summary_aggs",
    "pct_change",
    "round_half_up",
    "signed_percent",
    "summary_aggs",
    "trade_year",
    "two_decimals",
]
