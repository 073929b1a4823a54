"""Phrases whose words occur together more often than apart, mined from stripes.

A stripe is a prefix of words with a counter of the words that follow it.  The
stripe of the empty prefix counts single words, those of one word count pairs and
those of two words triples; merged over all texts, the stripes hold every count
that a score needs: how often a phrase occurs, how often its prefix and its
rest do, and, as the largest counter around a phrase, how much of it a longer
phrase covers.

1. Tasks count a block of texts at a time and write each stripe in up to
   ``STRIPE_PARTS`` parts by a hash of the following word, so that the stripe of a
   very common prefix is merged by many tasks.
2. The parts are merged element by element, and counts under ``least`` go.
3. A phrase is no more common than any phrase inside it.  So the next length
   counts only phrases whose two shorter parts are common.  Tasks see these
   as a table of hash bits of at most ``MOST_BITS``.  A hash that two
   phrases share, or a table too small for its corpus, costs work but no phrase.

A cut after the first words of a phrase compares it with chance:
``a * a / (l * r)`` for a phrase that occurs a times, its first part l and its rest
r times.  The lowest cut counts, so no part of a phrase is there by accident.
Numbers are exact decimals of 38 digits.

Edge cases: null and empty texts have no words; a null language is ``und``;
rows that repeat a text count as often as they occur; texts are read whole
whatever their length.  Without texts the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equity_trends.llm.byte_words import byte_classes, find_words, text_bytes
from equity_trends.llm.words import text_blocks
from equity_trends.session import stored
from equity_trends.sources.tables import table_path

LONGEST = 3
LEAST_COUNT = 10
COVERED_PERCENT = 50
REPORTED = 2_000
SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
STRIPE_PARTS = 32
FEWEST_BITS, MOST_BITS = 1 << 20, 1 << 28
TEXT_BYTES = 8 << 20
PHRASE_BYTES = byte_classes(" \t", ".,;:!?\n\v\f\r")
STRIPES = "lang string, prefix string, part int, words array<string>, counts array<long>"


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One well mixed hash for each pair of hashes."""
    with np.errstate(over="ignore"):
        x = left * np.uint64(0x9E3779B97F4A7C15) + right
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def _hashes(words: pa.Array) -> np.ndarray:
    """A hash of each word: the mixed sum of its bytes, each mixed with its place."""
    bounds, letters = text_bytes(words)
    places = np.arange(len(letters)) - np.repeat(bounds[:-1], np.diff(bounds))
    sums = np.append(np.uint64(0), np.cumsum(_mix(letters.astype(np.uint64), places.astype(np.uint64))))
    return _mix(sums[bounds[1:]] - sums[bounds[:-1]], np.diff(bounds).astype(np.uint64))


class CommonPhrases:
    """A table of bits, set at the hash of every common phrase; a few others may hit one too."""

    def __init__(self, chunks: list[tuple[int, bytes]], bits: int):
        self.table = np.zeros(bits // 8, dtype=np.uint8)
        for chunk, part in chunks:
            self.table[chunk * len(part) : (chunk + 1) * len(part)] = np.frombuffer(part, dtype=np.uint8)
        self.last = np.uint64(bits - 1)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & self.last
        return (self.table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def common_phrases(phrases: DataFrame) -> CommonPhrases:
    """The table of ``phrases`` (lang, phrase)."""
    bits = FEWEST_BITS
    while bits < min(MOST_BITS, 16 * phrases.count()):
        bits *= 2

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed, lists = _hashes(batch.column(0)), pc.split_pattern(batch.column(1), " ")
            words, starts = _hashes(lists.flatten()), lists.offsets.to_numpy()[:-1]
            lengths = np.diff(lists.offsets.to_numpy())
            for i in range(lengths.max(initial=0)):
                more = lengths > i
                hashed[more] = _mix(hashed[more], words[starts[more] - lists.offsets[0].as_py() + i])
            yield pa.RecordBatch.from_pydict({"place": (hashed & np.uint64(bits - 1)).astype(np.int64) + 1})

    placed = phrases.select("lang", "phrase").mapInArrow(places, "place long")
    chunks = placed.groupBy((F.bitmap_bucket_number("place") - 1).alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("part")
    )
    return CommonPhrases([tuple(c) for c in chunks.collect()], bits)


def _stripes_of_block(langs: pa.Array, texts: pa.Array, length: int, common: CommonPhrases | None) -> pa.RecordBatch:
    """The stripes of all prefixes of ``length - 1`` words, counted over a block of texts."""
    found = find_words(texts, PHRASE_BYTES)
    langs = langs.dictionary_encode()
    lang = langs.indices.to_numpy()[found.owners].astype(np.int64)
    word_hash = _hashes(found.vocabulary)
    starts = np.arange(max(0, len(found.codes) - length + 1))
    starts = starts[found.pieces[starts] == found.pieces[starts + length - 1]]
    if common is not None:
        hashed = _hashes(langs.dictionary)[lang]
        for i in range(length - 1):  # of the phrase one word shorter that starts at each word
            hashed = _mix(hashed[: len(found.codes) - i], word_hash[found.codes[i:]])
        known = common.holds(hashed)
        starts = starts[known[starts] & known[starts + 1]]
    last = found.codes[starts + length - 1]
    part = (word_hash[last] % np.uint64(STRIPE_PARTS)).astype(np.int64)
    stripe = lang[starts]
    for column in [found.codes[starts + i] for i in range(length - 1)] + [part]:
        stripe = np.unique(stripe, return_inverse=True)[1] * (column.max(initial=0) + 1) + column
    stripe = np.unique(stripe, return_inverse=True)[1]
    _, first, counts = np.unique(stripe * (len(found.vocabulary) + 1) + last, return_index=True, return_counts=True)
    opening = np.flatnonzero(np.diff(stripe[first], prepend=-1))
    at = starts[first[opening]]
    ends = pa.array(np.append(opening, len(first)), pa.int32())
    words = [found.vocabulary.take(pa.array(found.codes[at + i])) for i in range(length - 1)]
    prefix = pc.binary_join_element_wise(*words, " ") if words else pa.array([""] * len(at), pa.string())
    return pa.RecordBatch.from_pydict(
        {
            "lang": langs.dictionary.take(pa.array(lang[at])),
            "prefix": prefix,
            "part": pa.array(part[first[opening]], pa.int32()),
            "words": pa.ListArray.from_arrays(ends, found.vocabulary.take(pa.array(last[first]))),
            "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())),
        }
    )


def count_stripes(texts: DataFrame, length: int, common: Broadcast | None = None) -> DataFrame:
    """Stripes of ``texts`` (lang, text) before merging, for phrases of ``length`` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in text_blocks(batch.column(1), TEXT_BYTES):
                langs = batch.column(0).slice(start, len(block))
                yield _stripes_of_block(langs, block, length, common.value if common else None)

    return texts.mapInArrow(count, STRIPES)


def merge_stripes(stripes: DataFrame, least: int) -> DataFrame:
    """Stripes merged element by element: lang, phrase and n, where n is ``least`` or more."""
    together = stripes.repartition("lang", "prefix", "part")
    each = together.select("lang", "prefix", "part", F.explode(F.arrays_zip("words", "counts")).alias("next"))
    merged = each.groupBy("lang", "prefix", "part", F.col("next.words").alias("word")).agg(F.sum("next.counts").alias("n"))
    phrase = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word"))
    return merged.where(F.col("n") >= least).select("lang", phrase.alias("phrase"), "n")


def _parts(sizes: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(sizes, start, size), " ")


def find_collocations(
    docs: DataFrame,
    longest: int = LONGEST,
    least: int = LEAST_COUNT,
    covered_percent: int = COVERED_PERCENT,
    reported: int = REPORTED,
) -> DataFrame:
    """The best phrases of two to ``longest`` words of each language in ``docs`` (lang, text).

    Phrases that occur at least ``least`` times are scored, and dropped if a
    longer one covers ``covered_percent`` of their occurrences.  Returns lang,
    rank (from 1), phrase, a (its occurrences), l and r (those of the two sides of
    its lowest cut), n (words of the language) and score (``SCALE`` for words
    that never occur apart).
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    texts = docs.where("text IS NOT NULL").select(lang, F.col("text").cast("string").alias("text"))
    singles = stored(count_stripes(texts, 1), "phrase-stripes")
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = singles.groupBy("lang").agg(F.sum(size).alias("n"))
    by_length = [stored(merge_stripes(singles, least), "phrases")]
    for length in range(2, longest + 1):
        common = texts.sparkSession.sparkContext.broadcast(common_phrases(by_length[-1]))
        by_length.append(stored(merge_stripes(count_stripes(texts, length, common), least), "phrases"))
    counted = reduce(DataFrame.unionByName, by_length)
    candidates = reduce(DataFrame.unionByName, by_length[1:]).withColumn("words", F.split("phrase", " "))
    return _rank(_score(_uncovered(candidates, covered_percent), counted), totals, reported)


def _uncovered(candidates: DataFrame, percent: int) -> DataFrame:
    """The candidates without those that a longer one covers."""
    size = F.size("words")
    inner = F.explode(
        F.flatten(
            F.transform(
                F.sequence(F.lit(2), size - 1),
                lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: _parts(F.col("words"), i, k)),
            )
        )
    )
    covers = candidates.where(size > 2).select("lang", inner.alias("phrase"), F.col("n").alias("covered"))
    most = covers.groupBy("lang", "phrase").agg(F.max("covered").alias("covered"))
    kept = F.col("covered").isNull() | (100 * F.col("covered") < percent * F.col("n"))
    return candidates.join(most, ["lang", "phrase"], "left").where(kept).drop("covered")


def _score(candidates: DataFrame, counted: DataFrame) -> DataFrame:
    """Each candidate with the score, l and r of its lowest cut."""
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    sides = cuts.select(
        "lang",
        "phrase",
        F.col("n").alias("a"),
        "k",
        _parts(F.col("words"), F.lit(1), F.col("k")).alias("left"),
        _parts(F.col("words"), F.col("k") + 1, F.size("words")).alias("right"),
    )
    of = lambda side, count: counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
    known = sides.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    known = known.select("*", (exact("a") * exact("a") * SCALE).alias("_met"), (exact("l") * exact("r")).alias("_chance"))
    cut = F.struct(F.expr("_met div _chance").alias("score"), "k", "l", "r")
    lowest = known.groupBy("lang", "phrase", "a").agg(F.min(cut).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _rank(scored: DataFrame, totals: DataFrame, reported: int) -> DataFrame:
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    found = first.join(totals, "lang")
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of each language of all documents; columns as ``find_collocations``."""
    return find_collocations(spark.read.parquet(table_path(root, "documents")))
