"""Which price rows the analyses can use.

A row is usable when ticker, close, volume and date are present and the
close is a number (not NaN).  Bad values in open, adj_close, low or high do
not matter, because no analysis reads them except the low/high variant,
which skips NULLs.

Three ways to apply the rule:

* ``valid_prices``: keep usable rows (the dropping mode);
* ``quarantine_prices``: the rejected rows with the first failing check;
* ``assert_valid_prices`` / ``first_invalid``: stop at an unusable row (the
  failing mode).  The jobs in ``plans.jobs`` fold the same check into their
  first aggregation instead, so the history is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def rejection_reason() -> Column:
    """The first failing check among ticker, close, volume, date; NULL for a usable row."""
    return (
        F.when(F.col("ticker").isNull(), F.lit("ticker"))
        .when(F.col("close").isNull() | F.isnan("close"), F.lit("close"))
        .when(F.col("volume").isNull(), F.lit("volume"))
        .when(F.col("date").isNull(), F.lit("date"))
    )


def is_valid() -> Column:
    return rejection_reason().isNull()


def row_description() -> Column:
    """Text naming a price row by its key and checked values."""
    return F.format_string(
        "ticker=%s, date=%s, close=%s, volume=%s",
        F.col("ticker"),
        F.col("date").cast("string"),
        F.col("close").cast("string"),
        F.col("volume").cast("string"),
    )


def valid_prices(parsed: DataFrame) -> DataFrame:
    """Usable rows, unchanged; repeated rows stay repeated."""
    return parsed.where(is_valid())


def quarantine_prices(parsed: DataFrame) -> DataFrame:
    """Rejected rows with ``reason``, the first failing check."""
    return parsed.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def quarantine_price_lines(raw: DataFrame) -> DataFrame:
    """Rejected landed price lines: file_name, line_no, the raw line and its reason.

    Header lines are not rejected, they are dropped; every other line is
    either in ``valid_prices(parse_price_lines(raw))`` or here.
    """
    from equity_trends.sources.lines import parse_price_lines

    rejected = quarantine_prices(parse_price_lines(raw, keep_line=True))
    return rejected.select("file_name", "line_no", "line", "reason")


def validate_prices(prices: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Usable rows.  ``on_malformed='fail'`` first checks every row and raises
    ``InvalidPriceRow`` naming one if any is unusable; ``'drop'`` keeps the usable ones."""
    if on_malformed == "drop":
        return valid_prices(prices)
    if on_malformed != "fail":
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    assert_valid_prices(prices)
    return prices


class InvalidPriceRow(ValueError):
    """Raised when a price row lacks ticker, close, volume or date, or has a NaN close."""


def first_invalid(prices: DataFrame) -> str | None:
    """Description of some unusable row, or None when every row is usable."""
    bad = prices.where(~is_valid()).select(rejection_reason().alias("reason"), row_description().alias("row"))
    found = bad.limit(1).collect()
    return f"{found[0]['reason']} check failed for price row {found[0]['row']}" if found else None


def assert_valid_prices(prices: DataFrame) -> None:
    """Stop with ``InvalidPriceRow`` naming a row if any row is unusable."""
    problem = first_invalid(prices)
    if problem:
        raise InvalidPriceRow(problem)


def failing_on_invalid(prices: DataFrame) -> DataFrame:
    """The rows unchanged, but evaluation stops with an error at an unusable row.

    The check covers the rows that reach it; a later filter that Spark pushes
    into the scan can keep rows from reaching it.  Use ``assert_valid_prices``
    when every stored row must be checked.
    """
    message = F.concat(rejection_reason(), F.lit(" check failed for price row "), row_description())
    return prices.where(F.when(is_valid(), F.lit(True)).otherwise(F.raise_error(message)))
