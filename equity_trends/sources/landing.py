"""Landed CSV files as raw lines with their file, line number and landing time.

Files land under a folder (``incoming/prices/2019-04-01/batch-007-12.csv``).
They are read as ordinary text records, split like any large file, so no
file -- however many lines it holds -- passes through one task.  Line numbers
are rebuilt without gathering a file:

* on the scan, ``monotonically_increasing_id`` records each record's position
  inside its split (records of one split are consecutive and in file order);
* one row per split (file, split start) counts its records, and a window per
  file sums the counts of the earlier splits;
* a line's number is that sum plus its position inside its split.

The file name is the path below the landing folder and the landing time is
the file's modification time.  The result has the raw-lines layout that
``sources.lines`` parses.  The scan is evaluated twice (counts and lines);
file splits and record order are fixed by the file listing, so both
evaluations agree.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _below(path, folder: str):
    """The part of a file URI below ``folder`` (scheme and authority ignored), with its characters restored."""
    path = F.url_decode(F.regexp_replace(path, r"\+", "%2B"))  # a plus sign would become a blank
    base = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", folder.rstrip("/"))
    return F.regexp_extract(path, re.escape(base) + "/(.*)$", 1)


def file_records(text: DataFrame, folder: str) -> DataFrame:
    """Text records with their file, split start and landing time (no line numbers yet)."""
    return text.select(
        _below(F.col("_metadata.file_path"), folder).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def number_lines(records: DataFrame) -> DataFrame:
    """file_name, line_no, line, landed_at from records in storage order.

    ``records`` must come straight from a file scan (``file_records``), so
    that the position id below follows the order of records in each split.
    """
    placed = records.withColumn("_id", F.monotonically_increasing_id())
    splits = placed.groupBy("file_name", "_split").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = F.sum("_n").over(Window.partitionBy("file_name").orderBy("_split")) - F.col("_n")
    offsets = splits.select("file_name", "_split", "_first", earlier.alias("_before"))
    numbered = placed.join(offsets, ["file_name", "_split"])
    line_no = (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int")
    return numbered.select("file_name", line_no.alias("line_no"), "line", "landed_at")


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` as numbered raw lines."""
    return number_lines(file_records(spark.read.text(folder, recursiveFileLookup=True), folder))


def stream_landed_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Text records of files arriving under ``folder``; each file lands whole in one micro-batch.

    Line numbers need the whole batch, so they are assigned per micro-batch
    with ``number_lines`` (see ``streaming.PriceFileIngest``).
    """
    # Without an age limit, a file that keeps an old time stamp when it is copied is still new.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return file_records(reader.text(folder, recursiveFileLookup=True), folder)
