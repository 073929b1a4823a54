"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
as Parquet and read again for the next.  All but the last return the columns of
``docs``.  Rows are told apart by where they are stored, so missing or repeated
ids do no harm.  An empty table passes through as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.llm.language import UNDETERMINED, fit_languages, language_column
from equity_trends.llm.mixing import mix_sources
from equity_trends.llm.near_duplicates import find_near_duplicates
from equity_trends.llm.packing import default_tokenizer, pack_documents
from equity_trends.llm.secret_scan import fit_secrets, redacted, secrets_column
from equity_trends.session import stored
from equity_trends.sources.tables import table_path

ROW = "_stored_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, stored so that it is the same in every reading.

    The numbers follow from how files are split among tasks, which changes with the cores at hand.
    """
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus-rows")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or without a letter.

    If no document names its language there is nothing to learn from, and all stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    return docs.where(language_column(spark, model)["lang"] != UNDETERMINED)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the first stored."""
    rows = _numbered(docs)
    found = find_near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    kept = found.where("kept").select(F.col("doc_id").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret in the texts by a mark; ``n_chars`` follows the new text."""
    found = docs.withColumn("_secrets", secrets_column(spark, fit_secrets(docs)))
    changed = found.withColumn("text", redacted(F.col("text"), F.col("_secrets")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.size("_secrets") > 0, length).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def weigh_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as its source's target asks: not at all, once or twice."""
    rows = _numbered(docs)
    mixed = mix_sources(rows, carry=(ROW,)).where("taken > 0")
    times = mixed.select(ROW, F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int")).alias("_times"))
    return rows.join(times, ROW).withColumn("_time", F.explode("_times")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 2048."""
    return pack_documents(docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("source weights", weigh_sources),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
