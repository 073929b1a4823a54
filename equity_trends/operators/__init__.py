"""DataFrame-to-DataFrame operators: filters, joins, aggregations, ranks, merges, checks."""

from equity_trends.operators.filters import date_after, date_window, price_projection, shared_trends_only
from equity_trends.operators.joins import company_lookup, join_company, join_sector, sector_lookup
from equity_trends.operators.merges import upsert_listing_drops, upsert_price_drops
from equity_trends.operators.quality import (
    company_tickers,
    dedup_daily_prices,
    duplicate_listings,
    repeated_price_rows,
    tied_price_days,
    unlisted_tickers,
)
from equity_trends.operators.ranking import rank_rows, top_k
from equity_trends.operators.summaries import (
    avg_volume,
    first_last_close,
    price_extremes,
    summarize,
    ticker_year_change,
    ticker_year_stats,
    ticker_year_summaries,
)

__all__ = [
    "avg_volume",
    "company_lookup",
    "company_tickers",
    "date_after",
    "date_window",
    "dedup_daily_prices",
    "duplicate_listings",
    "first_last_close",
    "join_company",
    "join_sector",
    "price_extremes",
    "price_projection",
    "rank_rows",
    "repeated_price_rows",
    "sector_lookup",
    "shared_trends_only",
    "summarize",
    "ticker_year_change",
    "ticker_year_stats",
    "ticker_year_summaries",
    "tied_price_days",
    "top_k",
    "unlisted_tickers",
    "upsert_listing_drops",
    "upsert_price_drops",
]
