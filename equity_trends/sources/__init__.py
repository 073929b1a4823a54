"""Reading stored tables, CSV files and landed raw lines, and checking price rows."""

from equity_trends.sources.lines import (
    drop_header_rows,
    parse_listing_lines,
    parse_price_lines,
    read_listing_csv,
    read_price_csv,
)
from equity_trends.sources.landing import file_records, number_lines, read_landed_files, stream_landed_files
from equity_trends.sources.tables import conform, load_drops, load_listings, load_prices, table_path
from equity_trends.sources.validation import (
    InvalidPriceRow,
    assert_valid_prices,
    failing_on_invalid,
    quarantine_price_lines,
    valid_prices,
    validate_prices,
)

__all__ = [
    "InvalidPriceRow",
    "assert_valid_prices",
    "conform",
    "drop_header_rows",
    "failing_on_invalid",
    "load_drops",
    "load_listings",
    "file_records",
    "load_prices",
    "number_lines",
    "parse_listing_lines",
    "parse_price_lines",
    "quarantine_price_lines",
    "read_landed_files",
    "read_listing_csv",
    "read_price_csv",
    "stream_landed_files",
    "table_path",
    "valid_prices",
    "validate_prices",
]
