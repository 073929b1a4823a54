"""Language identification by known words, backing off to shorter and shorter n-grams.

Each language has the relative log frequency of its words.  A word of the
text that the model knows adds its log frequency in each language.  A word
it does not know is scored by the mean log frequency of its character
4-grams; if none of these is known by its 3-grams, then 2-grams, then single
characters.  The language with the highest sum wins, and the score is its
share of the probability.

The model is fitted on all words of a bounded sample of labelled texts
(``SAMPLE_PER_LANGUAGE`` per language, chosen by a hash), so its size does not
grow with the corpus.  Every text is scored whole.

Edge cases: a null text, or one without a letter, is ``und`` with score 0.
Texts in which nothing is known get the first language in code point order
with an even share.  Rows are scored one by one, so repeated rows, extra
columns and nulls elsewhere have no effect.  With no labelled text at all,
every text is ``und``.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.llm.samples import bounded_sample, held_out
from equity_trends.llm.words import split_words, text_blocks
from equity_trends.sources.tables import table_path

SAMPLE_PER_LANGUAGE = 500
LONGEST_GRAM = 4
UNDETERMINED = "und"
BLOCK_BYTES = 2 << 20


def bare(word: str) -> str:
    """The word in lower case without the punctuation around it."""
    word = word.lower()
    start, stop = 0, len(word)
    while start < stop and not word[start].isalpha():
        start += 1
    while stop > start and not word[stop - 1].isalpha():
        stop -= 1
    return word[start:stop]


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of the word with a blank at either end."""
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


@dataclass
class Frequencies:
    """Log frequencies in each language: the row of ``scores`` for each key."""

    place: dict[str, int]
    scores: np.ndarray

    @staticmethod
    def of(counts: dict[str, Counter], languages: list[str]) -> Frequencies:
        """Add-half smoothed log frequencies of all counted keys."""
        place = {key: i for i, key in enumerate(sorted(set().union(*counts.values())))}
        cells = np.full((len(place), len(languages)), 0.5)
        for column, language in enumerate(languages):
            for key, n in counts[language].items():
                cells[place[key], column] += n
        return Frequencies(place, np.log(cells / cells.sum(axis=0)))


@dataclass
class LanguageModel:
    """Log frequencies per language, by word and by n-gram length."""

    languages: list[str]
    words: Frequencies
    by_length: dict[int, Frequencies]
    _last: tuple[pa.Array, np.ndarray] | None = None  # words of the last block of texts and their scores

    def word_scores(self, word: str) -> np.ndarray:
        """The word's log frequency in each language, or that of its longest known n-grams."""
        core = bare(word)
        if not core:
            return np.zeros(len(self.languages))
        if (known := self.words.place.get(core)) is not None:
            return self.words.scores[known]
        for n in range(LONGEST_GRAM, 0, -1):
            table = self.by_length[n]
            if found := [table.place[g] for g in grams(core, n) if g in table.place]:
                return table.scores[found].mean(axis=0)
        return np.zeros(len(self.languages))

    def _score_words(self, words: pa.Array) -> np.ndarray:
        """Scores of distinct words, taken from the last block where that had them."""
        scores = np.empty((len(words), len(self.languages)))
        new = np.ones(len(words), dtype=bool)
        if self._last:
            known = pc.index_in(words, value_set=self._last[0])
            new = known.is_null().to_numpy(zero_copy_only=False)
            scores[~new] = self._last[1][known.drop_null().to_numpy()]
        for i, word in zip(np.flatnonzero(new), words.filter(pa.array(new)).to_pylist()):
            scores[i] = self.word_scores(word)
        self._last = words, scores
        return scores

    def classify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words = split_words(texts)
        table = self._score_words(words.vocabulary)
        sums = np.stack(
            [np.bincount(words.owners, weights=column[words.codes], minlength=len(texts)) for column in table.T], axis=1
        )
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        shares = odds / odds.sum(axis=1, keepdims=True)
        best = shares.argmax(axis=1)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        found = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
        return found, np.where(lettered, shares[np.arange(len(texts)), best], 0.0)


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on at most ``per_language`` texts of each value of ``lang``.

    Words are counted on the executors; the counts of the sample reach the driver.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    sample = bounded_sample(usable, "lang", per_language)
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}]*\s+[^\p{L}]*")).alias("word")
    counted = sample.select("lang", word).where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
    counts: dict[str, Counter] = {}
    for row in counted.toLocalIterator():
        if core := bare(row.word):
            counts.setdefault(row.lang, Counter())[core] += row.n
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], Frequencies({}, np.empty((0, 0))), {})
    pieces = {n: {lang: Counter() for lang in languages} for n in range(1, LONGEST_GRAM + 1)}
    for length, by_language in pieces.items():
        for lang in languages:
            for core, n in counts[lang].items():
                for gram in grams(core, length):
                    by_language[lang][gram] += n
    by_length = {n: Frequencies.of(counted, languages) for n, counted in pieces.items()}
    return LanguageModel(languages, Frequencies.of(counts, languages), by_length)


def language_column(spark: SparkSession, model: LanguageModel, text: Column | str = "text") -> Column:
    """A struct column (lang, score) that identifies the language of ``text``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        langs: list[str] = []
        scores = [np.empty(0)]
        for _, block in text_blocks(texts, BLOCK_BYTES):
            found, score = shared.value.classify(block)
            langs += found
            scores.append(score)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"]
        )

    return identify(text)


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, from a model fitted on three quarters of them.

    Columns: doc_id, held_out (not used for fitting), lang_pred, score.
    """
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out("doc_id", 4, 2))
    model = fit_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_column(spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
