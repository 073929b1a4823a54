"""Mixing the sources of a corpus to target weights, to the word.

``source_targets`` shares a budget of words among the sources by weight, with
no source above a multiple of its own size.  ``fit_budget`` then meets one
source's target.  Whole passes over the source come first.  What remains is a
subset-sum problem: documents are counted by exact length, each length gives
its proportional number of documents from the longest to the shortest, and a
bounded-knapsack dynamic programme over the counts left fits the last
``FITTED_WORDS`` words exactly, or as nearly as the lengths allow.  Last,
``mix_sources`` picks that many documents of each length in a seeded order.

Only counts per (source, length) are gathered, one source at a time, so
neither a source nor a length that holds a large share of all documents passes
through one task: long runs of equal length are ranked in buckets.

Edge cases: a null source is a source of its own, the last in order; null and
empty texts have size 0 and nothing is taken from them; an empty table gives
an empty mix.  Equal documents with different ids are separate documents.  The
choice depends only on the rows and the seed, so a rerun takes the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equity_trends.operators.ranking import rank_rows
from equity_trends.session import stored
from equity_trends.sources.tables import table_path

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET_SHARE = 1.5
MOST_REPEATS = 2
FITTED_WORDS = 4_096
RANKED_TOGETHER = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = BUDGET_SHARE, repeats: float = MOST_REPEATS
) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has source and source_size.  Sources in code point order (null
    last) weigh ``weights``, over and over.  They share ``share`` times all
    words; a source stops at ``repeats`` times its size and the others share
    the excess by weight.  Each pass is one aggregation over the sources, and
    passes end when no further source stops.
    """
    ranked = rank_rows(sizes, [F.asc_nulls_last("source")], "_place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_place") - 1, len(weights)) + 1).cast("int"))
    weighed = stored(ranked.withColumn("_weight", weight).drop("_place"), "source-weights")
    most = F.col("source_size") * float(repeats)
    budget = (weighed.agg(F.sum("source_size")).first()[0] or 0) * share
    rate, full = 0.0, -1
    while True:
        stopped = (F.col("_weight") * rate >= most) if full >= 0 else F.lit(False)
        found = weighed.agg(
            F.count_if(stopped).alias("full"),
            F.sum(F.when(stopped, most)).alias("held"),
            F.sum(F.when(~stopped, F.col("_weight"))).alias("open"),
        ).first()
        if found.full == full or not found.open:
            break
        full, rate = found.full, max(rate, (budget - (found.held or 0.0)) / found.open)
    return weighed.select("source", "source_size", F.least(most, F.col("_weight") * rate).alias("target"))


def subset_sum(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their total is nearest to ``budget`` from below.

    Bounded knapsack: each count is split into powers of two, and ``first[t]``
    remembers the bundle that first reached the total t.
    """
    taken = np.zeros(len(lengths), dtype=np.int64)
    first = np.full(budget + 1, -1, dtype=np.int64)
    first[0] = 0
    bundles = [(0, 0)]
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        left, size = min(count, budget // length), 1
        while left and first[budget] < 0:
            size = min(size, left)
            weight = size * length
            new = np.flatnonzero((first[weight:] < 0) & (first[:-weight] >= 0)) + weight
            first[new] = len(bundles)
            bundles.append((i, size))
            left, size = left - size, size * 2
    total = int(np.flatnonzero(first >= 0)[-1])
    while total:
        i, size = bundles[first[total]]
        taken[i] += size
        total -= size * int(lengths[i])
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, target: float) -> tuple[int, np.ndarray]:
    """Whole passes over the source, and the documents of each length to take once more.

    ``lengths`` are distinct and positive; ``counts`` says how many documents have each.
    """
    whole = int((lengths * counts).sum())
    if not whole:
        return 0, np.zeros(len(lengths), dtype=np.int64)
    passes = int(target / whole + 1e-12)
    budget = max(0, min(whole, round(target - passes * whole)))
    spread = max(0, budget - FITTED_WORDS)
    taken = np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths)
    due = np.cumsum((lengths * counts)[order]) * (spread / whole)
    used = 0
    for i, so_far in zip(order, due):
        taken[i] = min(counts[i], int(max(0.0, so_far - used) // lengths[i]))
        used += int(taken[i] * lengths[i])
    rest = budget - used
    for i in order:  # what the shares left over, down to a budget that the programme can fit
        if rest <= 2 * FITTED_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (rest - FITTED_WORDS) // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    if rest > 0:
        taken += subset_sum(lengths, counts - taken, rest)
    return passes, taken


def _fit_source(counted: pd.DataFrame) -> pd.DataFrame:
    counted = counted.sort_values("size", ignore_index=True)
    real = counted["size"].to_numpy() > 0
    extra = np.zeros(len(counted), dtype=np.int64)
    passes, extra[real] = fit_budget(
        counted["size"].to_numpy()[real], counted["n"].to_numpy()[real], float(counted["target"].iloc[0])
    )
    return counted.assign(passes=passes, extra=extra)


def mix_sources(docs: DataFrame, seed: int = 11, carry: tuple[str, ...] = (), **targets) -> DataFrame:
    """How many words to take from each row of ``docs`` (doc_id, source, text).

    Returns doc_id, source, size, source_size, target and taken, one row for
    each input row; ``taken`` is a multiple of ``size``.  Columns named in
    ``carry`` come along.  ``targets`` are the parameters of ``source_targets``.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(1 << 40))
    sized = stored(docs.select("doc_id", "source", word_count().alias("size"), draw.alias("_draw"), *carry), "mixing-sizes")
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    goals = source_targets(sizes, **targets)
    counted = counts.join(goals.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
    plan = counted.groupBy("source").applyInPandas(
        _fit_source,
        "source string, size long, n long, source_size long, target double, passes long, extra long",
    )
    plan = stored(plan.withColumnsRenamed({"source": "_source", "size": "_size"}), "mixing-plan")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    planned = sized.join(plan, same).drop("_source", "_size")
    settled = planned.where((F.col("extra") == 0) | (F.col("extra") == F.col("n")))
    settled = settled.withColumn("_repeats", F.col("passes") + (F.col("extra") > 0).cast("long"))
    chosen = _rank_by_draw(planned.where((F.col("extra") > 0) & (F.col("extra") < F.col("n"))))
    chosen = chosen.withColumn("_repeats", F.col("passes") + (F.col("_rank") <= F.col("extra")).cast("long"))
    columns = [*carry, "doc_id", "source", "size", "source_size", "target", (F.col("_repeats") * F.col("size")).alias("taken")]
    return settled.select(*columns).unionByName(chosen.select(*columns))


def _rank_by_draw(rows: DataFrame) -> DataFrame:
    """Number the documents of each (source, size) by their draw, in buckets of about ``RANKED_TOGETHER``."""
    buckets = F.ceil(F.col("n") / RANKED_TOGETHER)
    rows = rows.withColumn("_bucket", F.floor(F.col("_draw") * buckets / F.lit(float(1 << 40))))
    keys = ["source", "size", "_bucket"]
    inside = Window.partitionBy(*keys).orderBy("_draw", "doc_id")
    ranked = rows.withColumn("_rank", F.row_number().over(inside))
    split = rows.where(buckets > 1).groupBy(*keys).agg(F.count("*").alias("_held"))
    before = F.sum("_held").over(Window.partitionBy("source", "size").orderBy("_bucket")) - F.col("_held")
    offsets = split.select(*[F.col(k).alias(f"{k}_of") for k in keys], before.alias("_before"))
    same = F.col("source").eqNullSafe(F.col("source_of"))
    for key in keys[1:]:
        same = same & (F.col(key) == F.col(f"{key}_of"))
    joined = ranked.join(offsets, same, "left")
    return joined.withColumn("_rank", F.col("_rank") + F.coalesce("_before", F.lit(0)))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words to take from every document so that the sources weigh 3, 1, 2, repeating.

    Columns: doc_id, size, source_size, target, taken, source.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
