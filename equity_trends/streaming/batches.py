"""Rows stored batch by batch, each batch once however often it is replayed.

A stream that stops between writing a batch and noting its progress runs that
batch again.  So each attempt writes to a folder of its own, and a log then names
the folder of the batch.  The first folder named counts: what a stopped attempt
left behind is never read, and a repeat of a finished batch changes nothing.
Readers look up the folders first and then read plain files, without removing
repeated rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "batch_id long, folder string, stored_at timestamp"


class StoredBatches:
    """Batches of rows under ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Store ``rows`` as the batch ``batch_id``, unless that is stored already."""
        spark = rows.sparkSession
        if batch_id in self.folders(spark):
            return
        folder = f"{self.folder}/rows/{batch_id}-{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        entry = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(folder).alias("folder"))
        entry = entry.withColumn("stored_at", F.current_timestamp()).coalesce(1)
        entry.write.mode("append").parquet(f"{self.folder}/log")

    def folders(self, spark: SparkSession) -> dict[int, str]:
        """Where each stored batch lies, in the order of their ids."""
        try:
            log = spark.read.schema(LOG).parquet(f"{self.folder}/log")
        except AnalysisException:  # nothing is stored yet
            return {}
        first = log.groupBy("batch_id").agg(F.min_by("folder", F.struct("stored_at", "folder")).alias("folder"))
        return {r["batch_id"]: r["folder"] for r in sorted(first.collect())}

    def read(self, spark: SparkSession, after: int = -1, upto: int | None = None) -> DataFrame | None:
        """The rows of all batches after ``after`` and up to ``upto``; None if there is no such batch."""
        chosen = [f for b, f in self.folders(spark).items() if b > after and (upto is None or b <= upto)]
        return spark.read.parquet(*chosen) if chosen else None
