"""Near-duplicate vectors by product quantisation over inverted lists.

1. A coarse codebook cuts the vectors into lists; in each list a vector is
   stored as codes of its residual, one per subspace.  Both codebooks are fitted
   on about ``SAMPLE_ROWS`` vectors at most; every vector is indexed.
2. A vector looks into the lists nearest to it.  How many follows from the table
   itself: ``TRIED`` vectors are compared with all others, and their true links
   tell how far down the order of lists a linked vector can lie.  Enough lists are
   taken for ``RECALL`` of these links, and half as many again.
3. In a list, tables of inner products with the codewords give the approximate
   cosine to each stored vector.  Each vector's quantisation error is known, so no
   pair that could reach the least cosine is dropped here.
4. What is left is compared exactly, in double precision.

Large lists and their visitors are cut into blocks, so a dense group of near
copies is spread over many tasks.  A task gives each vector's number of links
and a spanning forest of them, never all pairs.

Edge cases: vectors that are null, empty, zero or hold a null or non-finite
component link with nothing, and so do vectors of different length; rows
without an id keep their row and link with nothing.  Rows that repeat an id
are one vertex, with the links of each.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.llm.components import components
from equity_trends.llm.vector_search import is_complete
from equity_trends.session import stored
from equity_trends.sources.tables import table_path

LEAST_COSINE = 0.9
SAMPLE_ROWS = 65_536
ROWS_PER_CENTROID = 8  # of the sample, at least
LIST_ROWS = 256
SUBSPACES = 8
CODEWORDS = 16
TRIED = 1_024
RECALL = 0.999
FEWEST_PROBES = 3
BLOCK_ROWS = 2_048
SLACK = 1e-5  # for single-precision sums


@dataclass
class Index:
    """Coarse centroids and, for each subspace, codewords of the residuals."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.array_split(vectors, len(self.codebooks), axis=1)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        return _nearest(vectors, self.centroids)

    def encode(self, residuals: np.ndarray) -> np.ndarray:
        return np.stack([_nearest(p, book) for p, book in zip(self.split(residuals), self.codebooks)], axis=1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([book[c] for book, c in zip(self.codebooks, codes.T)], axis=1)

    def by_distance(self, vectors: np.ndarray) -> np.ndarray:
        """The lists of each vector, nearest first."""
        return np.argsort((self.centroids**2).sum(axis=1) - 2 * vectors @ self.centroids.T, axis=1, kind="stable")


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    norms = (centres**2).sum(axis=1)
    blocks = [vectors[i : i + 4_096] for i in range(0, len(vectors), 4_096)]
    return np.concatenate([(norms - 2 * b @ centres.T).argmin(axis=1) for b in blocks] or [np.empty(0, np.int64)])


def _k_means(vectors: np.ndarray, k: int, passes: int = 8) -> np.ndarray:
    centres = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)].copy()
    for _ in range(passes):
        own = _nearest(vectors, centres)
        order = np.argsort(own, kind="stable")
        filled, starts = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(vectors[order], starts, axis=0)
        centres[filled] = sums / np.diff(np.append(starts, len(vectors)))[:, None]
    return centres


def fit_index(vectors: np.ndarray, rows: int) -> Index:
    """Fit codebooks for a table of ``rows`` vectors on a sample of them."""
    lists = int(np.clip(rows // LIST_ROWS, 1, max(1, len(vectors) // ROWS_PER_CENTROID)))
    centroids = _k_means(vectors, lists)
    residuals = vectors - centroids[_nearest(vectors, centroids)]
    parts = np.array_split(residuals, min(SUBSPACES, vectors.shape[1]), axis=1)
    return Index(centroids, [_k_means(part, CODEWORDS) for part in parts])


def _unit_rows(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _probes_needed(vectors: DataFrame, index: Index, least: float) -> int:
    """How many lists a vector must look into to meet its links, by the true links of some vectors."""
    rate = min(1.0, TRIED / max(1, vectors.count()))
    tried = vectors.where(F.rand(1) < rate).limit(2 * TRIED).toArrow()
    if not tried.num_rows:
        return FEWEST_PROBES
    ids, unit = tried.column("vec_id").to_numpy(), _unit_rows(tried.column("vector").combine_chunks())
    place = np.argsort(index.by_distance(unit), axis=1)  # of each list in the order of each tried vector
    shared = vectors.sparkSession.sparkContext.broadcast((index, ids, unit, place))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, ids, unit, place = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 4_096):
                part = batch.slice(start, 4_096)
                others = _unit_rows(part.column("vector"))
                i, j = np.nonzero(unit @ others.T >= least)
                other = part.column("vec_id").to_numpy()[j] != ids[i]
                i, j = i[other], j[other]
                places = place[i, index.assign(others)[j]]
                found, n = np.unique(i * place.shape[1] + places, return_counts=True)
                yield pa.RecordBatch.from_pydict({"tried": found // place.shape[1], "place": found % place.shape[1], "n": n})

    met = vectors.mapInArrow(compare, "tried long, place long, n long").groupBy("tried", "place").agg(F.sum("n").alias("n"))
    share = met.groupBy("tried").agg(F.sum("n").alias("all")).join(met, "tried")
    by_place = dict(share.groupBy("place").agg(F.sum(F.col("n") / F.col("all")).alias("share")).collect())
    reached, total = 0.0, sum(by_place.values())
    for probes in range(1, len(index.centroids) + 1):
        reached += by_place.get(probes - 1, 0.0)
        if reached >= RECALL * total - 1e-9:
            return max(FEWEST_PROBES, -(-3 * probes // 2))
    return len(index.centroids)


def _index_partition(batches: Iterator[pa.RecordBatch], index: Index, probes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 4_096):
            part = batch.slice(start, 4_096)
            unit = _unit_rows(part.column("vector"))
            own = index.assign(unit)
            residuals = unit - index.centroids[own]
            codes = index.encode(residuals)
            error = np.linalg.norm(residuals - index.decode(codes), axis=1)
            visits = index.by_distance(unit)[:, :probes].astype(np.int32)
            visits[:, 0] = own
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": part.column("vec_id"),
                    "vector": part.column("vector"),
                    "own": pa.array(own, pa.int32()),
                    "codes": pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()),
                    "error": pa.array(error, pa.float64()),
                    "visits": pa.array(list(visits), pa.list_(pa.int32())),
                }
            )


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (vertex, smallest vertex reached) that connect what the links a-b connect."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(names))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(names))
    return names[moved], names[label[moved]]


def _link_block(block: pd.DataFrame, index: Index, least: float) -> pd.DataFrame:
    """Links between the visitors and the stored vectors of one block of one list."""
    stored_here, visitors = block[block["stored"]], block[~block["stored"]]
    empty = pd.DataFrame({"vec_id": [], "n_links": [], "linked_to": []}).astype("int64")
    if stored_here.empty or visitors.empty:
        return empty
    here = int(block["list"].iloc[0])
    unit = lambda rows: (v := np.array(rows.tolist(), dtype=np.float64)) / np.linalg.norm(v, axis=1, keepdims=True)
    right, left = unit(stored_here["vector"]), unit(visitors["vector"])
    codes = np.frombuffer(b"".join(stored_here["codes"]), dtype=np.uint8).reshape(len(right), -1)
    needed = (least - SLACK - stored_here["error"].to_numpy()).astype(np.float32)
    ids, guests = stored_here["vec_id"].to_numpy(), visitors["vec_id"].to_numpy()
    guest_lists = visitors["own"].to_numpy()
    looks = np.stack(stored_here["visits"].to_numpy())
    tables = [part @ book.T for part, book in zip(index.split(left), index.codebooks)]
    base = left @ index.centroids[here]
    found_a, found_b = [], []
    for start in range(0, len(left), 256):
        stop = start + 256
        close = np.repeat(base[start:stop, None].astype(np.float32), len(right), axis=1)
        for table, code in zip(tables, codes.T):
            close += table[start:stop].astype(np.float32)[:, code]
        i, j = np.nonzero(close >= needed)
        i += start
        exact = np.concatenate(
            [np.einsum("ij,ij->i", left[i[c : c + 65_536]], right[j[c : c + 65_536]]) for c in range(0, len(i), 65_536)]
            or [np.empty(0)]
        )
        # A pair meets in either list if both look into the other's: it counts in the smaller one only.
        same = guest_lists[i] == here
        once = np.where(same, guests[i] < ids[j], True)
        keep = (exact >= least) & once & (guests[i] != ids[j])
        i, j = i[keep], j[keep]
        abroad = np.flatnonzero(guest_lists[i] < here)
        if len(abroad):
            twice = abroad[(looks[j[abroad]] == guest_lists[i[abroad]][:, None]).any(axis=1)]
            i, j = np.delete(i, twice), np.delete(j, twice)
        found_a.append(guests[i])
        found_b.append(ids[j])
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    if not len(a):
        return empty
    linked, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    vertex, lowest = _forest(a, b)
    to = np.full(len(linked), -1, dtype=np.int64)
    joined = np.zeros(len(linked), dtype=bool)
    place = np.searchsorted(linked, vertex)
    to[place], joined[place] = lowest, True
    out = pd.DataFrame({"vec_id": linked, "n_links": counts, "linked_to": np.where(joined, to, linked)})
    return out.astype("int64")


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Links and components of ``vectors`` (vec_id, embedding) by cosine.

    Returns one row for each row: vec_id, n_links (other vectors with a cosine of
    ``least`` or more), component_id (smallest vec_id reachable by links) and kept
    (whether the vector is the smallest itself).
    """
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = is_complete("embedding") & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
    whole = vectors.where(F.when(usable, norm > 0).otherwise(False))
    whole = whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    links = [_links_of_length(whole, length, n, least, sample_rows) for length, n in _lengths(whole)]
    result = vectors.select("vec_id")
    if not links:
        alone = F.col("vec_id")
        return result.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone.alias("component_id"), F.lit(True).alias("kept"))
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    lowest = components(found.select("vec_id", "linked_to")).withColumnRenamed("vertex", "vec_id")
    joined = result.join(counts, "vec_id", "left").join(lowest, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _lengths(vectors: DataFrame) -> list[tuple[int, int]]:
    """The lengths of the vectors, one for most tables, and how many have each."""
    return sorted(tuple(r) for r in vectors.groupBy(F.size("vector")).count().collect())


def _links_of_length(vectors: DataFrame, length: int, rows: int, least: float, sample_rows: int) -> DataFrame:
    spark = vectors.sparkSession
    alike = vectors.where(F.size("vector") == length)
    chosen = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1 << 30)) < int(min(1.0, sample_rows / rows) * (1 << 30))
    sample = alike.where(chosen).select("vector").toArrow().column("vector").combine_chunks()
    index = spark.sparkContext.broadcast(fit_index(_unit_rows(sample), rows))
    schema = "vec_id long, vector array<float>, own int, codes binary, error double, visits array<int>"
    typed = alike.select("vec_id", F.col("vector").cast("array<float>").alias("vector"))
    probes = _probes_needed(typed, index.value, least)
    indexed = stored(typed.mapInArrow(lambda b: _index_partition(b, index.value, probes), schema), "vector-index")
    held = indexed.groupBy(F.col("own").alias("list")).agg(F.count("*").alias("held"))
    seen = indexed.select(F.explode("visits").alias("list")).groupBy("list").agg(F.count("*").alias("seen"))
    cut = lambda n: F.ceil(F.coalesce(n, F.lit(1)) / BLOCK_ROWS).cast("int")
    # One row per list, of which there are at most SAMPLE_ROWS / ROWS_PER_CENTROID.
    blocks = F.broadcast(seen.join(held, "list").select("list", cut("held").alias("_s"), cut("seen").alias("_v")))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    draw = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    columns = ["list", "vec_id", "vector", "own"]
    stay = indexed.withColumn("list", F.col("own")).join(blocks, "list").select(
        *columns, "codes", "error", "visits", F.lit(True).alias("stored"), draw("_s").alias("s"), each("_v").alias("v")
    )
    visit = indexed.withColumn("list", F.explode("visits")).join(blocks, "list").select(
        *columns, F.lit(None).cast("binary").alias("codes"), F.lit(0.0).alias("error"),
        F.lit(None).cast("array<int>").alias("visits"), F.lit(False).alias("stored"),
        each("_s").alias("s"), draw("_v").alias("v"),
    )
    groups = stay.unionByName(visit).groupBy("list", "s", "v")
    found = groups.applyInPandas(
        lambda block: _link_block(block, index.value, least), "vec_id long, n_links long, linked_to long"
    )
    return stored(found, "vector-links")


def run_vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links by cosine >= 0.9 among all vectors: vec_id, n_links, component_id, kept."""
    return link_vectors(spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding"))
