"""Continuous ingest of landed price files.

Landed files arrive in a folder, either as one Parquet file of raw lines
(file_name, line_no, line, landed_at) per landed file, or as the CSV files
themselves.  Usable rows are appended, typed, to a price table and rejected
lines with their reason to a quarantine table.

* Raw-line files (``landed_lines`` + ``PriceDropIngest.start``): two
  streaming queries write through Spark's file sink, whose commit log makes
  each output exactly-once.
* CSV files (``PriceFileIngest``): line numbers need a whole micro-batch, so each
  batch is numbered, parsed and checked in ``foreachBatch`` and stored once (see
  ``batches``), every line with its outcome: loaded, rejected or header.  The
  checkpoint is the ledger of the files that were loaded.

Either way a stop and restart resumes from the checkpoint, and a file is
never skipped, however late or out of order it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equity_trends.schemas import DROP_SCHEMA
from equity_trends.sources.landing import number_lines, stream_landed_files
from equity_trends.sources.lines import HEADER, JUDGED, LOADED, REJECTED, judge_price_lines, parse_price_lines
from equity_trends.sources.validation import quarantine_prices, valid_prices
from equity_trends.streaming.batches import StoredBatches


def landed_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw landed lines from the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(DROP_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class PriceDropIngest:
    """Parse, check and append landed price lines under ``out``.

    ``out/prices`` receives the usable rows, ``out/quarantine`` the rejected
    lines with their reason; ``out/_checkpoints`` keeps each query's progress.
    """

    def __init__(self, out: str):
        self.out = out.rstrip("/")

    @property
    def prices_path(self) -> str:
        return f"{self.out}/prices"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out}/quarantine"

    def start(self, lines: DataFrame, trigger: dict | None = None) -> list[StreamingQuery]:
        parsed = parse_price_lines(lines, keep_line=True)
        outputs = {
            "prices": valid_prices(parsed).drop("line"),
            "quarantine": quarantine_prices(parsed).select("file_name", "line_no", "line", "reason"),
        }
        queries = []
        for name, rows in outputs.items():
            writer = (
                rows.writeStream.format("parquet")
                .outputMode("append")
                .option("path", f"{self.out}/{name}")
                .option("checkpointLocation", f"{self.out}/_checkpoints/{name}")
            )
            if trigger:
                writer = writer.trigger(**trigger)
            queries.append(writer.start())
        return queries

    def prices(self, spark: SparkSession) -> DataFrame:
        """The appended price rows, one per landed line."""
        return spark.read.parquet(self.prices_path)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine_path)


class PriceFileIngest:
    """Load landed price CSV files into typed rows under ``out``, each file once.

    Run it as a stream or, with ``load_new``, once for the files that are there.
    """

    def __init__(self, out: str):
        self.out = out.rstrip("/")
        self.lines = StoredBatches(f"{self.out}/lines")

    def start(self, records: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Ingest a stream of landed CSV file records (``sources.stream_landed_files``)."""

        def store(batch: DataFrame, batch_id: int) -> None:
            self.lines.write(batch_id, judge_price_lines(number_lines(batch)))

        writer = records.writeStream.foreachBatch(store).option("checkpointLocation", f"{self.out}/_checkpoint")
        return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()

    def load_new(self, spark: SparkSession, folder: str) -> None:
        """Load every file under ``folder`` that no earlier run has loaded, then return."""
        self.start(stream_landed_files(spark, folder), {"availableNow": True}).awaitTermination()

    def _read(self, spark: SparkSession) -> DataFrame:
        rows = self.lines.read(spark)
        return spark.createDataFrame([], JUDGED) if rows is None else rows

    def prices(self, spark: SparkSession) -> DataFrame:
        """The typed rows of all loaded lines with their file, line number and landing time."""
        return self._read(spark).where(F.col("outcome") == LOADED).drop("outcome", "reason", "line")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """The rejected lines with the first check that they fail."""
        return self._read(spark).where(F.col("outcome") == REJECTED).select("file_name", "line_no", "line", "reason")

    def files(self, spark: SparkSession) -> DataFrame:
        """An account of each file: its lines by outcome, the first rejected one, the first and last date loaded."""
        of = lambda outcome: F.col("outcome") == outcome
        counts = [F.count_if(of(o)).alias(n) for o, n in ((HEADER, "n_headers"), (LOADED, "n_valid"), (REJECTED, "n_rejected"))]
        return self._read(spark).groupBy("file_name").agg(
            F.count("*").alias("n_lines"),
            *counts,
            F.min(F.when(of(REJECTED), F.col("line_no").cast("long"))).alias("first_rejected"),
            F.min(F.when(of(LOADED), F.col("date"))).alias("first_date"),
            F.max(F.when(of(LOADED), F.col("date"))).alias("last_date"),
        )
