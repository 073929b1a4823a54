"""Price summaries kept current from a stream of price rows.

Price summaries merge (see ``functions.aggregates``), so a streaming
aggregation can hold them as state: each micro-batch folds its rows into the
summaries of the keys it touches, whatever the arrival order, and a late
row is simply one more row for its key -- no watermark, nothing dropped.

Durability: Spark's state store lives in the query's checkpoint folder.  In
update mode each batch emits the full current summary of every key it
changed, and ``foreachBatch`` stores them as one batch (see ``batches``).  After a
stop, the restarted query resumes from its last committed batch; one that was
stored but not committed runs again without effect.  Readers take, per key, the
summary of its latest batch, so none loses or double-counts a row.

Every ``compact_every`` batches the latest summary per key is stored as a
snapshot.  Readers start from the newest snapshot and read only the batches after
it, so reading stays proportional to the number of keys plus recent changes
instead of growing with the stream's age.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equity_trends.functions import SUMMARY_COLUMNS, summary_aggs
from equity_trends.streaming.batches import StoredBatches


class SummaryStream:
    """Per-key price summaries maintained by one streaming query.

    ``folder`` holds the checkpoint and the appended updates; ``prepare`` maps
    the raw stream to the rows to summarize (filters, derived key columns).
    """

    def __init__(
        self,
        folder: str,
        keys: list[str],
        prepare: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 20,
    ):
        self.folder = folder.rstrip("/")
        self.keys = keys
        self.prepare = prepare or (lambda df: df)
        self.compact_every = compact_every

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    @property
    def updates(self) -> StoredBatches:
        """The summaries that each batch changed."""
        return StoredBatches(f"{self.folder}/updates")

    @property
    def snapshots(self) -> StoredBatches:
        """The latest summary per key as of some batches."""
        return StoredBatches(f"{self.folder}/snapshots")

    def start(
        self,
        prices: DataFrame,
        trigger: dict | None = None,
        on_batch: Callable[[SparkSession, int], None] | None = None,
    ) -> StreamingQuery:
        """Start (or resume, from the checkpoint) the streaming aggregation.

        ``on_batch(spark, batch_id)`` runs after each batch's updates are
        stored, e.g. to publish a result.
        """
        state = self.prepare(prices).groupBy(*self.keys).agg(*summary_aggs())

        def store(batch: DataFrame, batch_id: int) -> None:
            self.updates.write(batch_id, batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                self.compact(batch.sparkSession, batch_id)
            if on_batch is not None:
                on_batch(batch.sparkSession, batch_id)

        writer = state.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", self.checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Store the latest summary per key as of ``batch_id`` as a snapshot."""
        self.snapshots.write(batch_id, self._latest(spark, batch_id))

    def _latest(self, spark: SparkSession, as_of: int | None) -> DataFrame:
        """Keys, summary columns and the batch id of each key's latest summary."""
        marks = [b for b in self.snapshots.folders(spark) if as_of is None or b <= as_of]
        upto = max(marks, default=-1)
        rows = self.updates.read(spark, after=upto, upto=as_of)
        if marks:
            snapshot = self.snapshots.read(spark, after=upto - 1, upto=upto)
            rows = snapshot if rows is None else snapshot.unionByName(rows)
        if rows is None:
            raise ValueError("the stream has not stored a batch yet")
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*SUMMARY_COLUMNS, "batch_id"), "batch_id").alias("_s"))
        return latest.select(*self.keys, "_s.*")

    def current(self, spark: SparkSession, as_of: int | None = None) -> DataFrame:
        """The latest summary per key (up to batch ``as_of`` when given)."""
        return self._latest(spark, as_of).select(*self.keys, *SUMMARY_COLUMNS)
