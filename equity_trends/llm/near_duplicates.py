"""Near-duplicate texts by DartMinHash signatures and banded joins.

A text is a weighted set of shingles of ``SHINGLE_WORDS`` words, weighing as
often as they occur.  Every unit of weight is a region at which hashed darts are
thrown, at times that depend on the region alone; a signature keeps the earliest
dart of each of its ``COORDINATES`` coordinates.  Two texts agree in a coordinate
with the probability of their weighted Jaccard similarity, and only as many darts
are thrown as it takes to fill the signature, however long the text is.

1. Equal word sequences form one class, represented by its smallest id.
2. Representatives that agree in a whole band of coordinates meet in a bucket.
   Each is compared with the bucket's smallest id, which joins dense groups of
   near copies without comparing all their pairs.
3. In buckets that still hold several components, pairs across components are
   compared too, in blocks.  So no pair that met in a bucket is left unjudged.
4. Links are judged on the exact similarity of the texts; signatures only sort
   out hopeless pairs.

With 20 bands of 4 coordinates a pair at similarity 0.8 is missed with a
probability of 3 in 100,000, and more similar pairs less often.

Edge cases: words are compared in lower case and split at white space.  Texts
with fewer than ``SHINGLE_WORDS`` words are one shingle.  Null texts and texts
without words resemble nothing and stay.  Rows that share text and id are
copies like any other.  A row without an id takes the class of its text, if
that has one.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.llm.components import components
from equity_trends.llm.words import split_words, text_blocks
from equity_trends.session import stored
from equity_trends.sources.tables import table_path

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 4
COORDINATES = BANDS * BAND_ROWS
LEAST_AGREEMENT = 0.6  # of coordinates; over four standard deviations below the least similarity
BLOCK_ROWS = 1_024
BLOCK_BYTES = 1 << 20
ROWS_TOGETHER = 4_096
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(values: np.ndarray, salt: int) -> np.ndarray:
    """A well mixed 64-bit hash of each value."""
    with np.errstate(over="ignore"):
        x = values + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's shingles and the text each belongs to; and the hashed words with their starts."""
    words = split_words(texts)
    names = np.array([xxhash.xxh3_64_intdigest(w) for w in words.vocabulary.to_pylist()], dtype=np.uint64)
    hashed = names[words.codes] if len(words.codes) else np.empty(0, np.uint64)
    counts = np.diff(words.starts)
    each = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    owners = np.repeat(np.arange(len(counts)), each)
    first = np.arange(len(owners)) - np.repeat(np.cumsum(each) - each, each) + words.starts[:-1][owners]
    stop = words.starts[1:][owners]
    rolled = np.full(len(owners), width, dtype=np.uint64)
    for i in range(width):
        place = first + i
        word = np.where(place < stop, hashed[np.minimum(place, len(hashed) - 1)], 0) if len(hashed) else rolled
        rolled = mix(rolled ^ word.astype(np.uint64), i + 1)
    return rolled, owners, hashed, words.starts


def unit_regions(elements: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One region for each occurrence of an element in a text: the n-th has the same hash in every text."""
    order = np.lexsort((elements, owners))
    elements, owners = elements[order], owners[order]
    new = np.ones(len(elements), dtype=bool)
    new[1:] = (elements[1:] != elements[:-1]) | (owners[1:] != owners[:-1])
    runs = np.flatnonzero(new)
    occurrence = np.arange(len(elements)) - np.repeat(runs, np.diff(np.append(runs, len(elements))))
    return mix(elements ^ mix(occurrence.astype(np.uint64), 77), 78), owners


def dart_signatures(regions: np.ndarray, owners: np.ndarray, texts: int, k: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each coordinate, for texts given by regions of unit weight.

    Darts arrive at each region as a Poisson process.  A text takes the darts up
    to a time at which about k (ln k + 4) have arrived, and a later one if a
    coordinate is still empty.  Texts without regions keep the value EMPTY.
    """
    earliest = np.full(texts * k, EMPTY)
    weight = np.bincount(owners, minlength=texts)
    until = k * (np.log(k) + 4) / np.maximum(weight, 1)
    active = np.arange(len(regions))
    while len(active):
        cells, of, time = regions[active], owners[active], np.zeros(len(active))
        throw = 0
        while len(cells):
            throw += 1
            chance = mix(cells, throw)
            time = time - np.log(((chance >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            landed = time < until[of]
            cells, of, time, chance = cells[landed], of[landed], time[landed], chance[landed]
            dart = mix(chance, 1)
            value = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (
                dart & np.uint64(0xFFFFFFFF)
            )
            np.minimum.at(earliest, of * k + ((dart >> np.uint64(32)) % np.uint64(k)).astype(np.int64), value)
        unfilled = (earliest.reshape(texts, k) == EMPTY).any(axis=1)
        until = until * 3
        active = np.flatnonzero(unfilled[owners])
    return (earliest & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(texts, k)


def _sign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in text_blocks(batch.column(1), BLOCK_BYTES):
            elements, owners, hashed, starts = shingles(texts)
            signatures = dart_signatures(*unit_regions(elements, owners), len(texts))
            worded = np.diff(starts) > 0
            bands = signatures.astype(np.uint64).reshape(len(texts), BANDS, BAND_ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
            for i in range(BAND_ROWS):
                keys = mix(keys ^ bands[:, :, i], i + 1)
            keep = lambda values: [v if ok else None for v, ok in zip(values, worded)]
            same = (blake2b(hashed[a:b].tobytes(), digest_size=16).digest() for a, b in zip(starts, starts[1:]))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0).slice(start, len(texts)),
                    "words": pa.array(keep(same), pa.binary()),
                    "signature": pa.array(keep(s.tobytes() for s in signatures), pa.binary()),
                    "bands": pa.array(keep(keys.view(np.int64)), pa.list_(pa.int64())),
                }
            )


def _regions_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its sorted regions, which is all that comparing it exactly takes."""
    for batch in batches:
        for start, texts in text_blocks(batch.column(1), BLOCK_BYTES):
            regions, owners = unit_regions(*shingles(texts)[:2])
            regions = regions[np.lexsort((regions, owners))]
            stops = np.cumsum(np.bincount(owners, minlength=len(texts)))
            sets = [regions[a:b].tobytes() for a, b in zip(np.append(0, stops), stops)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)), pa.array(sets, pa.binary())], ["doc_id", "regions"]
            )


def weighted_jaccard(a: bytes, b: bytes) -> float:
    """Similarity of two texts given by their regions: shared weight over joint weight."""
    shorter, longer = sorted((len(a) // 8, len(b) // 8))
    if shorter < LEAST_AGREEMENT * longer or not longer:
        return 0.0  # low for sure, whatever they share
    both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared / (len(both) - shared)


def _judge(least: float):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch.column("regions_a"), batch.column("regions_b"))
            alike = [weighted_jaccard(a.as_py(), b.as_py()) >= least for a, b in sides]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return judge


def _link_across(task: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between texts that share a block and are in different components.

    ``task`` holds many blocks, most of them small.  A pair is compared in the
    first band it shares only, and not at all once the block's links join it.
    """
    task = task.sort_values(["band", "s", "v"], ignore_index=True)
    keys = task[["band", "s", "v"]].to_numpy()
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    signatures = np.frombuffer(b"".join(task["signature"]), dtype=np.uint32).reshape(-1, BANDS, BAND_ROWS)
    ids, groups, stays, nth, regions = (
        task[c].to_numpy() for c in ("doc_id", "component_id", "stay", "nth", "regions")
    )
    groups = groups.copy()
    found: list[tuple[int, int]] = []
    for start, stop in zip(starts, np.append(starts[1:], len(task))):
        block = np.arange(start, stop)
        here = block[stays[start:stop]]
        for guest in block[~stays[start:stop]]:
            others = here[groups[here] != groups[guest]]
            equal = signatures[others] == signatures[guest]
            agreement = equal.mean(axis=(1, 2))
            first = equal.all(axis=2).argmax(axis=1) == nth[guest]
            hopeful = np.flatnonzero((agreement >= LEAST_AGREEMENT) & first)
            for other in others[hopeful[np.argsort(-agreement[hopeful], kind="stable")]]:
                if groups[other] != groups[guest] and weighted_jaccard(regions[other], regions[guest]) >= least:
                    found.append((ids[guest], ids[other]))
                    groups[start:stop][groups[start:stop] == groups[other]] = groups[guest]
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def find_near_duplicates(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Classes of near-duplicate rows of ``docs`` (doc_id, text).

    Returns one row for each row: doc_id, component_id (the smallest doc_id
    reachable over links of similarity ``least`` or more) and kept (whether the
    row represents its class).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, words binary, signature binary, bands array<long>"
    signed = stored(texts.mapInArrow(_sign_partition, schema), "text-signatures")
    same = signed.where("words IS NOT NULL").groupBy("words").agg(F.min("doc_id").alias("doc_id"))
    first = stored(same.where("doc_id IS NOT NULL"), "text-classes")
    unique = signed.select("doc_id", "words", "signature", "bands").join(first, ["doc_id", "words"], "left_semi")
    unique = stored(unique.dropDuplicates(["doc_id"]).select("doc_id", "signature", "bands"), "text-representatives")

    entries = unique.select("doc_id", F.posexplode("bands").alias("nth", "band"))
    shared = entries.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    buckets = stored(entries.join(shared.select("band", "leader"), "band"), "text-buckets")
    met = texts.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    met = stored(met.mapInArrow(_regions_partition, "doc_id long, regions binary"), "text-regions")

    led = buckets.where("doc_id != leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    side = lambda name: met.select(F.col("doc_id").alias(name), F.col("regions").alias(f"regions_{name}"))
    both = led.join(side("a"), "a").join(side("b"), "b").select("a", "b", "regions_a", "regions_b")
    links = stored(both.mapInArrow(_judge(least), "a long, b long"), "text-links")
    links = links.unionByName(_links_across(buckets, components(links), unique.join(met, "doc_id"), least))

    lowest = components(links).withColumnRenamed("vertex", "doc_id")
    classes = first.join(lowest, "doc_id", "left").select("words", F.coalesce("component_id", "doc_id").alias("of"))
    component = F.coalesce("of", "doc_id")
    return signed.select("doc_id", "words").join(classes, "words", "left").select(
        "doc_id", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.col("of").isNull()).alias("kept")
    )


def _links_across(buckets: DataFrame, found: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links that join different components which share a bucket."""
    placed = buckets.join(found.withColumnRenamed("vertex", "doc_id"), "doc_id", "left").select(
        "band", "nth", "doc_id", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    mixed = placed.groupBy("band").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    placed = stored(placed.join(mixed.where("low != high").select("band"), "band"), "text-mixed")
    # Every such pair has a member outside the bucket's largest component: these visit all others.
    sizes = placed.groupBy("band", "component_id").agg(F.count("*").alias("n"))
    main = F.max_by("component_id", F.struct("n", "component_id")).alias("main")
    largest = sizes.groupBy("band").agg(main, F.sum("n").alias("all"), F.max("n").alias("most"))
    cut = lambda n: F.ceil(n / BLOCK_ROWS).cast("int")
    blocks = largest.select("band", "main", cut(F.col("all")).alias("_s"), cut(F.col("all") - F.col("most")).alias("_v"))
    rows = placed.join(blocks, "band").join(texts.select("doc_id", "signature", "regions"), "doc_id")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    draw = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    columns = ["band", "nth", "doc_id", "component_id", "signature", "regions"]
    stay = rows.select(*columns, F.lit(True).alias("stay"), draw("_s").alias("s"), each("_v").alias("v"))
    visit = rows.where(F.col("component_id") != F.col("main")).select(
        *columns, F.lit(False).alias("stay"), each("_s").alias("s"), draw("_v").alias("v")
    )
    tasks = placed.count() // ROWS_TOGETHER + 1
    together = F.pmod(F.xxhash64("band", "s", "v"), F.lit(tasks)).alias("task")
    found = stay.unionByName(visit).groupBy(together).applyInPandas(lambda t: _link_across(t, least), "a long, b long")
    return stored(found, "text-links")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near copies among all documents: doc_id, component_id, kept."""
    return find_near_duplicates(spark.read.parquet(table_path(root, "documents")))
