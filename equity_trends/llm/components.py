"""Connected components of a graph of links, by alternating star steps.

The edges are rewritten until every vertex points at the smallest vertex it
can reach.  A large-star step links each neighbour above a vertex to the
smallest of its neighbourhood, a small-star step does so for the neighbours
below it; each shortens paths and neither changes what is connected.  The
number of edges never grows, the minima are combined before they are shuffled,
and every step is stored, so a popular vertex or a lost executor costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_trends.session import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step over edges (high, low) with high > low."""
    forward = edges.select(F.col("high").alias("at"), F.col("low").alias("to"))
    if large:
        around = forward.unionByName(edges.select(F.col("low").alias("at"), F.col("high").alias("to")))
    else:
        around = forward
    least = around.groupBy("at").agg(F.min("to").alias("least")).withColumn("least", F.least("at", "least"))
    linked = around.join(least, "at")
    if large:
        moved = linked.where(F.col("to") > F.col("at")).select(F.col("to").alias("high"), F.col("least").alias("low"))
    else:
        moved = linked.select(F.col("to").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("at").alias("high"), F.col("least").alias("low"))
        )
    return moved.where(F.col("high") > F.col("low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each linked vertex.

    ``links`` has two whole-number columns, in any order and with repeats.
    Returns vertex and component_id, where component_id < vertex: vertices
    without links and the smallest of each component have no row.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    proper = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = stored(proper.distinct(), "links")
    state = _state(edges)
    while True:
        edges = stored(_star(_star(edges, large=True), large=False), "links")
        if (state_now := _state(edges)) == state:
            return edges.select(F.col("high").alias("vertex"), F.col("low").alias("component_id"))
        state = state_now


def _state(edges: DataFrame) -> tuple:
    """A checksum of the edges, to see when a step changes nothing."""
    mixed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())
