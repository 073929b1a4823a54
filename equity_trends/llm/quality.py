"""Text quality by compression against dictionaries of good and bad text.

Two Zstandard dictionaries are built, one from labelled good text and one
from labelled bad text.  A text that compresses better with the good
dictionary resembles good text.  Its signal is the difference of the two
compressed sizes over their sum.  Texts are compressed in pieces of
``PIECE_BYTES``: in a long piece the compressor learns the text itself and the
dictionary stops mattering.  A logistic curve, fitted on labelled texts that
are in neither dictionary, turns the signal into the probability that the text
is good, given how common good texts are among all labelled ones.

Dictionaries and curve are fitted on at most ``SAMPLE_PER_CLASS`` labelled
texts per class; every text is scored whole.

Edge cases: null, empty and blank texts have no signal; their score is the share of
good ones among such labelled texts, near the common share where there are few.
With texts of one class only there is nothing to tell them apart, and every text
gets the common share; without any label every score is 0.5.
Rows are scored one by one, so repeated rows and extra columns have no effect.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.llm.samples import bounded_sample, held_out
from equity_trends.sources.tables import table_path

SAMPLE_PER_CLASS = 2_000
DICTIONARY_BYTES = 409_600
PIECE_BYTES = 256
LEVEL = 9


@dataclass
class QualityModel:
    """Dictionary contents for good and bad text and the calibration curve."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0
    blank: float = 0.5  # the score of a text without content

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        raw = zstandard.DICT_TYPE_RAWCONTENT
        dictionaries = [zstandard.ZstdCompressionDict(content, dict_type=raw) for content in (self.good, self.bad)]
        for dictionary in dictionaries:
            dictionary.precompute_compress(level=LEVEL)
        return [
            zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False) for d in dictionaries
        ]

    def signal(self, text: str | None) -> float:
        """How much better the good dictionary compresses the text, from -1 to 1."""
        if not text or not self.good or not self.bad:
            return 0.0
        data = text.encode("utf-8", "replace")
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        good, bad = (sum(len(c.compress(piece)) for piece in pieces) for c in self._compressors)
        return (bad - good) / (bad + good)

    def score(self, text: str | None) -> float:
        """The probability that the text is good."""
        return self.calibrated(self.signal(text)) if text and text.strip() else self.blank

    def calibrated(self, signal: float) -> float:
        """The probability that a text with this signal is good."""
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, self.slope * signal + self.intercept))))

    def __getstate__(self) -> tuple:
        return self.good, self.bad, self.slope, self.intercept, self.blank

    def __setstate__(self, state: tuple) -> None:
        self.good, self.bad, self.slope, self.intercept, self.blank = state


def _dictionary(texts: list[str]) -> bytes:
    """An equal share of each text, in pieces from all over it, up to the dictionary's size."""
    pieces = max(1, DICTIONARY_BYTES // max(1, len(texts)) // PIECE_BYTES)
    taken = []
    for data in (t.encode("utf-8", "replace") for t in texts):
        starts = np.linspace(0, max(0, len(data) - PIECE_BYTES), min(pieces, len(data) // PIECE_BYTES + 1))
        taken += [data[int(s) : int(s) + PIECE_BYTES] for s in starts]
    return b"\n".join(taken)[-DICTIONARY_BYTES:]


def _fit_curve(signals: np.ndarray, labels: np.ndarray, good_share: float) -> tuple[float, float]:
    """Logistic regression on one feature by Newton steps, each class weighing its share of all labels."""
    scale = signals.std() or 1.0
    x = np.stack([signals / scale, np.ones(len(signals))], axis=1)
    weight = np.where(labels == 1, good_share / max(1, labels.sum()), (1 - good_share) / max(1, (1 - labels).sum()))
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (weight * (labels - p)) - 1e-3 * theta
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        theta += step
        if np.abs(step).max() < 1e-9:
            break
    return float(theta[0] / scale), float(theta[1])


def fit_quality(labelled: DataFrame, per_class: int = SAMPLE_PER_CLASS, good_share: float | None = None) -> QualityModel:
    """Fit on at most ``per_class`` texts of each value of ``quality`` (1 good, 0 bad).

    Half of the sample fills the dictionaries, the other half fits the curve.
    ``good_share`` is how many of all labels are good, by default as in ``labelled``.
    """
    usable = labelled.where(F.col("quality").isin(0, 1)).select("quality", F.coalesce("text", F.lit("")).alias("text"))
    if good_share is None:
        good_share = usable.agg(F.avg("quality")).first()[0]
    sample = sorted((r.text, r.quality) for r in bounded_sample(usable, "quality", per_class).toLocalIterator())
    if not sample:
        return QualityModel(b"", b"")
    # Among texts without content only their labels tell; one made-up text with the common share joins them.
    weight = {q: share / max(1, sum(x == q for _, x in sample)) for q, share in ((1, good_share), (0, 1 - good_share))}
    blank = [weight[q] * q for t, q in sample if not t.strip()], [weight[q] for t, q in sample if not t.strip()]
    one = 1 / len(sample)
    score_of_blank = (sum(blank[0]) + one * good_share) / (sum(blank[1]) + one)
    of = {label: [t for t, q in sample if q == label and t.strip()] for label in (0, 1)}
    if not of[0] or not of[1]:
        return QualityModel(b"", b"", intercept=math.log((good_share + 1e-9) / (1 - good_share + 1e-9)), blank=score_of_blank)
    model = QualityModel(_dictionary(of[1][::2]), _dictionary(of[0][::2]), blank=score_of_blank)
    rest = [(t, q) for q in (0, 1) for t in (of[q][1::2] or of[q])]
    signals = np.array([model.signal(t) for t, _ in rest])
    model.slope, model.intercept = _fit_curve(signals, np.array([q for _, q in rest]), good_share)
    return model


def quality_column(spark: SparkSession, model: QualityModel, text: Column | str = "text") -> Column:
    """The probability, from 0 to 1, that ``text`` is good."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        fitted = shared.value
        return pa.array([fitted.score(t.as_py()) for t in texts], pa.float64())

    return score(text)


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, from a model fitted on labels of two thirds of them.

    Columns: doc_id, held_out (not used for fitting), score, predicted.
    """
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", "quality")
    known = labels.where(~held_out("doc_id", 3, 1) & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    good_share = known.agg(F.avg("quality")).first()[0]
    picked = bounded_sample(known, "quality", SAMPLE_PER_CLASS)
    # At most SAMPLE_PER_CLASS ids for each class, so the texts stay where they are.
    model = fit_quality(docs.join(F.broadcast(picked), "doc_id"), good_share=good_share)
    scored = docs.select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), quality_column(spark, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
