"""Column layouts of the tables the analyses read and write."""

from pyspark.sql import types as T

PRICE_COLUMNS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]
LISTING_COLUMNS = ["ticker", "exchange", "name", "sector", "industry"]
DROP_COLUMNS = ["file_name", "line_no", "line", "landed_at"]

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)

LISTING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LISTING_COLUMNS])

# Raw lines of landed files: one row per text line, with its file and position.
DROP_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Parsed price lines keep their file, line number and landing time.
PARSED_PRICE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        *PRICE_SCHEMA.fields,
    ]
)
