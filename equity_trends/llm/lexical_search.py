"""Exact ranked search for words, by multiplying blocks of dense matrices.

Every document gets a score for every query item: over the item's terms, the
term's weight in the corpus times its impact in the document, all whole numbers.

1. Items are taken in blocks of at most ``BLOCK_CELLS`` (items times distinct
   terms), so that a block's term numbers and weights have a bounded size.
2. One pass over the texts counts the block's terms in each document and stores
   the counts; the corpus statistics are sums over them.
3. A tile of documents becomes a dense matrix of impacts, a tile of
   the item vocabulary one of weights, and their product is added to the scores.
   Products run in double precision on BLAS and stay exact: no cell exceeds
   ``MOST_WEIGHT``, so no sum within a tile reaches 2**53.  A term that an item
   repeats often enough to pass that limit takes several columns.
4. Each task keeps the k best documents of each item, and these are merged.

Edge cases: null texts and texts without terms have no score but, like all
texts, may be queries or documents; an item without terms finds nothing.  Ties
go to the smaller doc_id.  A document without a doc_id counts in the statistics
but is not ranked.  Rows that repeat an id are documents, or items, each.
Without documents or without items the result is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equity_trends.llm.byte_words import byte_classes, find_words
from equity_trends.llm.words import text_blocks
from equity_trends.session import stored
from equity_trends.sources.tables import table_path

TERM_BYTES = byte_classes("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
BLOCK_CELLS = 1 << 22
TILE_TERMS = 2_048
TILE_DOCUMENTS = 1_024
MOST_IMPACT = 1_000_000
MOST_WEIGHT = (1 << 53) // MOST_IMPACT // TILE_TERMS - 1
TEXT_BYTES = 4 << 20
COUNTS = "doc_id long, n long, terms array<int>, counts array<int>"


@dataclass
class ItemBlock:
    """Query items with how often each holds each term of their common vocabulary."""

    item_ids: list[int | None]
    vocabulary: dict[str, int]
    entries: list[tuple[int, int, int]]  # item, term, count

    def weights(self, of_term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One row per item; and the term that each column stands for."""
        cells = np.zeros((len(self.item_ids), len(self.vocabulary)), dtype=np.int64)
        for item, term, count in self.entries:
            cells[item, term] = count * int(of_term[term])
        columns = np.maximum(1, -(-cells.max(axis=0, initial=0) // MOST_WEIGHT))
        terms = np.repeat(np.arange(len(columns)), columns)
        place = np.arange(len(terms)) - np.repeat(np.cumsum(columns) - columns, columns)
        share = cells[:, terms] // columns[terms] + (place < cells[:, terms] % columns[terms])
        return share.astype(np.float64), terms


def item_blocks(items: DataFrame, most_cells: int = BLOCK_CELLS) -> Iterator[ItemBlock]:
    """The items (item_id, text) in blocks; a single item may be larger than ``most_cells``."""
    block = ItemBlock([], {}, [])
    for item_id, text in items.toLocalIterator():
        words = find_words(pa.array([text], pa.string()), TERM_BYTES)
        terms, counts = words.vocabulary.to_pylist(), np.bincount(words.codes, minlength=len(words.vocabulary))
        width = len(block.vocabulary) + sum(t not in block.vocabulary for t in terms)
        if block.item_ids and (len(block.item_ids) + 1) * width > most_cells:
            yield block
            block = ItemBlock([], {}, [])
        place = len(block.item_ids)
        block.item_ids.append(item_id)
        numbers = [block.vocabulary.setdefault(t, len(block.vocabulary)) for t in terms]
        block.entries += [(place, number, int(count)) for number, count in zip(numbers, counts)]
    if block.item_ids:
        yield block


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it holds those of ``vocabulary``."""
    width = max(1, len(vocabulary))
    for batch in batches:
        for start, texts in text_blocks(batch.column(1), TEXT_BYTES):
            words = find_words(texts, TERM_BYTES)
            known = pc.fill_null(pc.index_in(words.vocabulary, value_set=vocabulary), -1).to_numpy().astype(np.int64)
            terms = known[words.codes]
            cells, counts = np.unique((words.owners * width + terms)[terms >= 0], return_counts=True)
            ends = np.searchsorted(cells, np.arange(len(texts) + 1) * width).astype(np.int32)
            as_lists = lambda values: pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0).slice(start, len(texts)),
                    "n": np.bincount(words.owners, minlength=len(texts)),
                    "terms": as_lists(cells % width),
                    "counts": as_lists(counts),
                }
            )


def length_penalties(n: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """A quarter of 100 plus three quarters of each length relative to the mean, rounded down."""
    lengths, which = np.unique(n, return_inverse=True)
    return np.array([25 + 75 * int(x) * documents // all_terms for x in lengths], dtype=np.int64)[which]


@dataclass
class Ranker:
    """Scores tiles of documents and keeps the best k of each item."""

    weights: np.ndarray
    terms: np.ndarray
    documents: int
    all_terms: int
    k: int

    def scores(self, n: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Items by documents; document i holds ``terms[starts[i]:starts[i + 1]]``."""
        owners = np.repeat(np.arange(len(n)), np.diff(starts))
        penalty = length_penalties(n, self.documents, self.all_terms)[owners]
        impacts = 1_000_000_000 * counts // (1_000 * counts + 8 * penalty)
        total = np.zeros((len(self.weights), len(n)), dtype=np.int64)
        for left in range(0, len(self.terms), TILE_TERMS):
            columns = self.terms[left : left + TILE_TERMS]
            first, last = columns[0], columns[-1]
            here = (terms >= first) & (terms <= last)
            tile = np.zeros((last - first + 1, len(n)))
            tile[terms[here] - first, owners[here]] = impacts[here]
            if len(columns) != len(tile):
                tile = tile[columns - first]
            total += (self.weights[:, left : left + TILE_TERMS] @ tile).astype(np.int64)
        return total

    def best(self, batches: Iterator[pa.RecordBatch]) -> pd.DataFrame:
        """Item, doc_id and score of the best documents of all ``batches``."""
        kept = pd.DataFrame({"item": [], "doc_id": [], "score": []}, dtype=np.int64)
        least = np.ones(len(self.weights), dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                tile = batch.slice(start, TILE_DOCUMENTS)
                lists = tile.column("terms")
                starts = lists.offsets.to_numpy().astype(np.int64)
                terms, counts = (tile.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                scores = self.scores(tile.column("n").to_numpy(), starts - starts[0], terms, counts)
                item, place = np.nonzero(scores >= least[:, None])
                found = {"item": item, "doc_id": tile.column("doc_id").to_numpy()[place], "score": scores[item, place]}
                kept = self._first(pd.concat([kept, pd.DataFrame(found)], ignore_index=True))
                full = kept.groupby("item")["score"].agg(["size", "min"])
                full = full[full["size"] == self.k]
                least[full.index] = full["min"]
        return kept

    def _first(self, found: pd.DataFrame) -> pd.DataFrame:
        order = np.lexsort((found["doc_id"], -found["score"], found["item"]))
        found = found.iloc[order]
        return found[found.groupby("item").cumcount() < self.k]


def _search_block(docs: DataFrame, block: ItemBlock, k: int) -> DataFrame | None:
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(pa.array(list(block.vocabulary), pa.string()))
    counted = stored(docs.mapInArrow(lambda batches: _count_terms(batches, vocabulary.value), COUNTS), "search-terms")
    documents, all_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return None
    holders = np.zeros(len(block.vocabulary), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    of_term = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holders])
    ranker = context.broadcast(Ranker(*block.weights(of_term), documents, all_terms, k))
    item_ids = context.broadcast(block.item_ids)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = ranker.value.best(batches)
        named = pa.array([item_ids.value[i] for i in best["item"]], pa.int64())
        columns = [pa.array(best[c], pa.int64()) for c in ("item", "doc_id", "score")]
        yield pa.RecordBatch.from_arrays([named, *columns], ["item_id", "item", "doc_id", "score"])

    found = counted.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        rank, "item_id long, item long, doc_id long, score long"
    )
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, for scores above 0.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in item_blocks(asked):
        if (found := _search_block(texts, block, k)) is not None:
            result = result.unionByName(found)
    return result


def run_lexical_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item: item_id, rank, doc_id, score."""
    docs, items = (spark.read.parquet(table_path(root, name)) for name in ("documents", "benchmark"))
    return rank_documents(docs, items)
