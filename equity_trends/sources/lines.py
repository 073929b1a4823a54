"""Parsing raw CSV text into typed price and listing rows.

Both price and listing files are comma-separated, with double-quote quoting
in which a doubled quote stands for one quote.  Fields are taken by position;
header lines are recognised by content, so a header repeated in the middle of
a file is dropped too.  Values that do not parse become NULL here and are
judged by ``sources.validation``.

The same rules serve landed lines stored one per row (``parse_price_lines``,
``parse_listing_lines``) and whole CSV files (``read_price_csv``,
``read_listing_csv``).  Everything is a built-in expression, so parsing is
distributed with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_trends.schemas import LISTING_COLUMNS, PARSED_PRICE_SCHEMA, PRICE_COLUMNS
from equity_trends.sources.validation import is_valid, rejection_reason

# CSV dialect of the price and listing files.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

PRICE_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PRICE_COLUMNS])
LISTING_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LISTING_COLUMNS])

# What becomes of a landed line, and the columns of lines that have been judged.
LOADED, REJECTED, HEADER = "loaded", "rejected", "header"
JUDGED = T.StructType(
    PARSED_PRICE_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in ("outcome", "reason", "line")]
)

# Accepted spellings of numbers and dates.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_DOUBLE_TEXT = r"^[+-]?(NaN|Infinity)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd"

# A double-quoted CSV field, including doubled quotes inside it, after its
# separator.  A quote further on in a field is plain text.
QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+(?:"|$)'


def parse_double(text: Column) -> Column:
    """A decimal number (optionally with exponent), NaN or Infinity; else NULL."""
    ok = text.rlike(DECIMAL_TEXT) | text.rlike(SPECIAL_DOUBLE_TEXT)
    return F.when(ok, text.try_cast("double"))


def parse_long(text: Column) -> Column:
    """A 64-bit integer written with digits only; ``1.5`` and overflow give NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """A real calendar date written yyyy-MM-dd; ``2019-02-30`` gives NULL."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, DATE_FORMAT))


def _blank_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def field_count(line: Column) -> Column:
    """Number of CSV fields in a line: commas outside quoted fields, plus one."""
    unquoted = F.regexp_replace(line, QUOTED_FIELD, "$1")
    return F.size(F.split(unquoted, ",", -1)).cast("int")


def typed_price_fields(text: Column) -> list[Column]:
    """Typed price columns from a struct of eight text fields."""
    return [
        _blank_to_null(text["ticker"]).alias("ticker"),
        parse_double(text["open"]).alias("open"),
        parse_double(text["close"]).alias("close"),
        parse_double(text["adj_close"]).alias("adj_close"),
        parse_double(text["low"]).alias("low"),
        parse_double(text["high"]).alias("high"),
        parse_long(text["volume"]).alias("volume"),
        parse_date(text["date"]).alias("date"),
    ]


def is_price_header(text: Column) -> Column:
    """A price header line: first field ``ticker`` or eighth field ``date``."""
    return text["ticker"].eqNullSafe("ticker") | text["date"].eqNullSafe("date")


def is_listing_header(text: Column) -> Column:
    """A listing header line: first field ``ticker``."""
    return text["ticker"].eqNullSafe("ticker")


def _split_prices(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_f", F.from_csv(F.col("line"), PRICE_TEXT_SCHEMA.simpleString(), CSV_OPTIONS))


def drop_header_rows(raw: DataFrame) -> DataFrame:
    """Landed price lines without their header lines, wherever they occur.

    Keeps file_name, line_no and the raw line; malformed and repeated lines stay.
    """
    split = _split_prices(raw)
    return split.where(~is_price_header(F.col("_f"))).select("file_name", "line_no", "line")


def parse_price_lines(raw: DataFrame, keep_line: bool = False) -> DataFrame:
    """Landed price lines parsed by position, header lines dropped.

    Output: file_name, line_no, landed_at and the eight typed price columns,
    plus the raw ``line`` when ``keep_line``.  Missing or unparsable fields
    are NULL; fields after the eighth are ignored.
    """
    split = _split_prices(raw)
    extra = ["line"] if keep_line else []
    return split.where(~is_price_header(F.col("_f"))).select(
        "file_name", "line_no", "landed_at", *typed_price_fields(F.col("_f")), *extra
    )


def judge_price_lines(raw: DataFrame) -> DataFrame:
    """Every landed price line, header lines too, parsed once and with its ``outcome``.

    Columns: file_name, line_no, landed_at, the eight typed price columns, outcome
    (``LOADED``, ``REJECTED`` or ``HEADER``) and, for rejected lines, the reason
    and the raw line.
    """
    header = F.coalesce(is_price_header(F.col("_f")), F.lit(False)).alias("_header")
    typed = _split_prices(raw).select(
        "file_name", "line_no", "landed_at", "line", header, *typed_price_fields(F.col("_f"))
    )
    outcome = F.when(F.col("_header"), HEADER).when(is_valid(), LOADED).otherwise(REJECTED)
    rejected = lambda value: F.when(F.col("outcome") == REJECTED, value)
    return typed.withColumn("outcome", outcome).select(
        "file_name",
        "line_no",
        "landed_at",
        *PRICE_COLUMNS,
        "outcome",
        rejected(rejection_reason()).alias("reason"),
        rejected(F.col("line")).alias("line"),
    )


def parse_listing_lines(raw: DataFrame) -> DataFrame:
    """Landed listing lines parsed with proper quoting, header lines dropped.

    Output: file_name, line_no, landed_at, the five listing fields (empty or
    missing as NULL, text otherwise exact) and ``n_fields``, the line's field count.
    """
    split = raw.withColumn("_f", F.from_csv(F.col("line"), LISTING_TEXT_SCHEMA.simpleString(), CSV_OPTIONS))
    return split.where(~is_listing_header(F.col("_f"))).select(
        "file_name",
        "line_no",
        "landed_at",
        *[_blank_to_null(F.col("_f")[c]).alias(c) for c in LISTING_COLUMNS],
        field_count(F.col("line")).alias("n_fields"),
    )


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """Price CSV files (eight columns by position) as typed rows, headers dropped."""
    text = spark.read.schema(PRICE_TEXT_SCHEMA).options(**CSV_OPTIONS).csv(path)
    packed = text.select(F.struct(*PRICE_COLUMNS).alias("_f"))
    return packed.where(~is_price_header(F.col("_f"))).select(*typed_price_fields(F.col("_f")))


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Listing CSV files (five columns by position), headers dropped; empty fields NULL."""
    text = spark.read.schema(LISTING_TEXT_SCHEMA).options(**CSV_OPTIONS).csv(path)
    return text.where(~F.col("ticker").eqNullSafe("ticker")).select(
        *[_blank_to_null(F.col(c)).alias(c) for c in LISTING_COLUMNS]
    )
