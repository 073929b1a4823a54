"""Exact top-k search by inner product over integer vectors, term at a time.

Vectors are cut into blocks of ``BLOCK_ROWS`` and stored by term: for each
dimension the weights of the block's vectors.  Every query visits every block.
There its non-zero terms are taken one after the other, and each adds its
weighted postings to a dense array with one score per vector of the block.  The
best k of each block are selected and merged into the best k of all.

Nothing is approximate and no vector is left out.  Queries are cut into blocks
too, so a task holds one block of either kind at a time.

Edge cases: vectors that are null or hold a null or non-finite component take
no part, as query or as candidate; vectors of different length are compared on
the terms both have; ties go to the smaller id; a query with fewer than k
candidates gets them all.  Rows that repeat an id are candidates each, and no
query meets a candidate of its own id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equity_trends.session import stored
from equity_trends.sources.tables import table_path

BLOCK_ROWS = 16_384
QUERY_ROWS = 1_024
SCALE = 1_024


def whole_terms(vector: str = "embedding", scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component, in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def is_complete(vector: str = "embedding") -> Column:
    """Whether the vector and all its components are there and finite."""
    infinity = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < infinity))
    return F.coalesce(F.col(vector).isNotNull() & finite, F.lit(False))


def _matrix(rows: list) -> np.ndarray:
    """Vectors as rows, filled up with zeros to the longest."""
    width = max((len(r) for r in rows), default=0)
    if all(len(r) == width for r in rows):
        return np.array(rows, dtype=np.int64).reshape(len(rows), width)
    return np.array([np.pad(r, (0, width - len(r))) for r in rows], dtype=np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id, without the query's own id."""
    allowed = np.flatnonzero(ids != own)
    if len(allowed) > k:
        least = np.partition(scores[allowed], len(allowed) - k)[len(allowed) - k]
        allowed = allowed[scores[allowed] >= least]
    return allowed[np.lexsort((ids[allowed], -scores[allowed]))[:k]]


def _search_block(k: int):
    def search(_: tuple, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(queries) and len(candidates):
            ids = candidates["vec_id"].to_numpy()
            postings = np.ascontiguousarray(_matrix(candidates["terms"].tolist()).T)
            for own, terms in zip(queries["vec_id"].tolist(), queries["terms"]):
                scores = np.zeros(len(ids), dtype=np.int64)
                for term in np.flatnonzero(terms[: len(postings)]):
                    scores += terms[term] * postings[term]
                found += [(own, int(ids[i]), int(scores[i])) for i in _best(scores, ids, own, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def _each(n: int) -> Column:
    """One copy of the row for each number below n."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def top_k_products(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both sides have vec_id and terms (whole numbers).  Returns query_id, rank
    (from 1), vec_id and score.
    """
    stocked = stored(candidates.select("vec_id", "terms"), "search-candidates")
    asked = stored(queries.select("vec_id", "terms"), "search-queries")
    blocks = max(1, -(-stocked.count() // BLOCK_ROWS))
    waves = max(1, -(-asked.count() // QUERY_ROWS))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    wave = F.pmod(F.xxhash64("vec_id"), F.lit(waves)).alias("wave")
    right = stocked.select("vec_id", "terms", block, _each(waves).alias("wave")).groupBy("block", "wave")
    left = asked.select("vec_id", "terms", wave, _each(blocks).alias("block")).groupBy("block", "wave")
    found = left.cogroup(right).applyInPandas(_search_block(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector: query_id, rank, vec_id, score."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).where(is_complete() & F.col("vec_id").isNotNull())
    whole = vectors.select("vec_id", whole_terms().alias("terms"))
    return top_k_products(whole.where(F.col("vec_id") % 100 == 0), whole)
