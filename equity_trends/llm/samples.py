"""Repeatable samples of a fixed greatest size, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept from fitting, by a checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, by: str, most: int) -> DataFrame:
    """At most ``most`` rows for each value of ``by``, chosen by a hash of the whole row.

    Rows are thinned where they are read, at a rate taken from the counts, so
    only about the sample itself is sorted and moved.  ``by`` must have few
    distinct values, such as languages or class labels.
    """
    counts = {r[by]: r["n"] for r in rows.groupBy(by).agg(F.count("*").alias("n")).collect()}
    rate = F.lit(1.0)
    for value, n in counts.items():
        rate = F.when(F.col(by) == value, F.lit(min(1.0, (1.2 * most + 50) / n))).otherwise(rate)
    place = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30))
    thinned = rows.withColumn("_place", place).where(F.col("_place") < rate * (1 << 30))
    first = Window.partitionBy(by).orderBy("_place", *[c for c in rows.columns if c != by])
    return thinned.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= most).select(*rows.columns)
