"""Structured Streaming versions of the analyses and of the landed-file ingest."""

from equity_trends.streaming.analyses import SectorTrendsStream, TickerStatsStream, TrendGroupsStream
from equity_trends.streaming.batches import StoredBatches
from equity_trends.streaming.ingest import PriceDropIngest, PriceFileIngest, landed_lines
from equity_trends.streaming.summaries import SummaryStream

__all__ = [
    "PriceDropIngest",
    "PriceFileIngest",
    "SectorTrendsStream",
    "StoredBatches",
    "SummaryStream",
    "TickerStatsStream",
    "TrendGroupsStream",
    "landed_lines",
]
