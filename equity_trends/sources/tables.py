"""Reading the stored tables.

Tables are read with their documented schema, which Parquet resolves by
column name: extra columns and a different column order in the files do not
matter, no file footer has to be read to infer a schema, and only the
columns a plan uses are read.  ``conform`` serves inputs of unknown origin,
casting whatever types they were written with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_trends.schemas import DROP_SCHEMA, LISTING_SCHEMA, PRICE_SCHEMA


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def load_prices(spark: SparkSession, root: str, name: str = "daily_prices") -> DataFrame:
    """The daily price history: ticker, open, close, adj_close, low, high, volume, date."""
    return read_parquet_table(spark, table_path(root, name), PRICE_SCHEMA)


def load_listings(spark: SparkSession, root: str, name: str = "stock_listings") -> DataFrame:
    """The company listings: ticker, exchange, name, sector, industry."""
    return read_parquet_table(spark, table_path(root, name), LISTING_SCHEMA)


def load_drops(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw landed lines (file_name, line_no, line, landed_at), e.g. ``price_drops``."""
    return read_parquet_table(spark, table_path(root, name), DROP_SCHEMA)
