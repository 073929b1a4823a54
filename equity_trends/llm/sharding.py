"""Cutting a corpus into shards of near equal bytes by histogram sort.

Documents are ordered by a hash of their text, then by a hash of their id, so
equal texts lie side by side.  The boundaries between shards are found by
counting: every pass takes one aggregation over the stored keys and yields the
exact bytes below each of ``CELLS`` candidate boundaries in the ranges that
still hold an unsettled one.  A boundary is settled once the bytes below it
are within ``TOLERANCE`` of its goal; otherwise its range is cut finer.  Only
then do rows move, once, each to its place.

A group of equal texts stays in one shard unless it is so large that no
boundary beside it meets the tolerance; such a group is cut by the id's hash.
The rows of a shard are numbered in parts of about ``PART_ROWS`` rows, drawn by a
hash of the id and offset by the counts of the parts before.  Neither a large shard
nor a third of all texts being empty thus needs more than one part in a task, and
the plan has the same size for any number of rows.

Edge cases: a document's size is its UTF-8 bytes plus 1, so null and empty
texts have size 1 and a slot of their own; an empty
table gives an empty result; with fewer documents than shards some shards stay
empty.  A single document larger than a shard is never cut.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equity_trends.session import stored
from equity_trends.sources.tables import table_path

TOLERANCE = 0.01
PART_ROWS = 500_000
DIGIT_BITS = 12
CELLS = 1 << DIGIT_BITS
DIGITS = 5  # of DIGIT_BITS each, in either hash


@dataclass(frozen=True, order=True)
class Boundary:
    """Rows whose (text key, id key) is smaller lie below; with the exact rows and bytes of those."""

    text_key: int
    id_key: int
    rows: int
    size: int


def _key(*columns: Column) -> Column:
    """A hash of DIGITS * DIGIT_BITS bits."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - DIGITS * DIGIT_BITS)


def find_boundaries(keyed: DataFrame, goals: list[float], tolerance: float) -> list[Boundary]:
    """For each goal the boundary whose bytes below are within ``tolerance`` bytes of it, or the nearest there is.

    ``keyed`` has text_key, id_key and size.  At most ``CELLS`` counts per
    unsettled goal reach the driver in each pass.
    """
    found: dict[float, Boundary] = {}
    # Unsettled goals by the range that holds them: the digits fixed so far, and rows and bytes below it.
    ranges: dict[int, tuple[int, int, list[float]]] = {0: (0, 0, goals)}
    for depth in range(1, 2 * DIGITS + 1):
        place = _digits(depth)
        held = _digits(depth - 1).isin([Decimal(r) for r in ranges]) if depth > 1 else F.lit(True)
        counts = keyed.where(held).groupBy(place.alias("cell")).agg(F.count("*").alias("n"), F.sum("size").alias("size"))
        cells: dict[int, list] = {}
        for row in sorted(counts.collect(), key=lambda r: int(r["cell"])):
            cells.setdefault(int(row["cell"]) >> DIGIT_BITS, []).append((int(row["cell"]), row["n"], row["size"]))
        finer: dict[int, tuple[int, int, list[float]]] = {}
        for prefix, (rows, size, wanted) in ranges.items():
            starts = []
            for cell, n, held_bytes in cells.get(prefix, []):
                starts.append((size, rows, cell))
                rows, size = rows + n, size + held_bytes
            ends = [*starts[1:], (size, rows, starts[-1][2] + 1)] if starts else []
            for goal in wanted:
                if not starts:
                    found[goal] = Boundary(0, 0, 0, 0)
                    continue
                i = min(max(bisect_right([s[0] for s in starts], goal) - 1, 0), len(starts) - 1)
                best = min(starts[i], ends[i], key=lambda edge: abs(edge[0] - goal))
                if abs(best[0] - goal) <= tolerance or depth == 2 * DIGITS:
                    found[goal] = _boundary(best, depth)
                else:
                    finer.setdefault(starts[i][2], (starts[i][1], starts[i][0], []))[2].append(goal)
        ranges = finer
        if not ranges:
            break
    return [found[goal] for goal in goals]


def _digits(depth: int) -> Column:
    """The first ``depth`` digits of the two keys, as one whole number."""
    if depth <= DIGITS:
        return F.shiftright("text_key", (DIGITS - depth) * DIGIT_BITS).cast("decimal(38,0)")
    below = (depth - DIGITS) * DIGIT_BITS
    id_digits = F.shiftright("id_key", DIGITS * DIGIT_BITS - below)
    return F.col("text_key").cast("decimal(20,0)") * F.lit(1 << below).cast("decimal(19,0)") + id_digits


def _boundary(edge: tuple[int, int, int], depth: int) -> Boundary:
    size, rows, cell = edge
    whole = DIGITS * DIGIT_BITS
    key = cell << (2 * DIGITS - depth) * DIGIT_BITS
    return Boundary(key >> whole, key & ((1 << whole) - 1), rows, size)


def _cut(keyed: DataFrame, shards: int, tolerance: float) -> tuple[list[Boundary], int]:
    """Where each shard starts, and the number of rows."""
    rows, size = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    goals = [size * s / shards for s in range(1, shards)]
    return [Boundary(0, 0, 0, 0), *sorted(find_boundaries(keyed, goals, tolerance * size / shards))], rows


def shard_documents(
    docs: DataFrame, shards: int = 16, tolerance: float = TOLERANCE, part_rows: int = PART_ROWS
) -> DataFrame:
    """Give each row of ``docs`` (doc_id, text) a shard and a slot in it.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    (from 0) and slot (from 0, without gaps).  About ``part_rows`` rows are numbered at a time.
    """
    keyed = stored(_sized(docs).drop("text"), "shard-keys")
    edges, rows = _cut(keyed, shards, tolerance)
    part = F.pmod(F.xxhash64("id_key", "text_crc32"), F.lit(-(-rows // part_rows) or 1))
    placed = keyed.withColumns({"shard": _shard_of(edges), "part": part})
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("_rows"))
    starts = counts.select("shard", "part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("shard", "part").orderBy("text_key", "id_key", "doc_id")
    slot = F.col("_before") + F.row_number().over(inside) - 1
    return placed.join(starts, ["shard", "part"]).select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def _sized(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        "text",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        _key(text).alias("text_key"),
        _key(F.lit(7), F.col("doc_id")).alias("id_key"),
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, tolerance: float = TOLERANCE) -> None:
    """Write doc_id and text into one folder per shard, as sorted files of about ``PART_ROWS`` rows at most."""
    sized = _sized(docs)
    edges, rows = _cut(stored(sized.drop("text"), "shard-keys"), shards, tolerance)
    order = ["shard", "text_key", "id_key"]
    whole = sized.select("doc_id", "text", "text_key", "id_key", _shard_of(edges).alias("shard"))
    ordered = whole.repartitionByRange(max(shards, -(-rows // PART_ROWS)), *order).sortWithinPartitions(*order)
    ordered.select("doc_id", "text", "shard").write.partitionBy("shard").parquet(path)


def _shard_of(edges: list[Boundary]) -> Column:
    """The last shard that starts at or below the row's keys, by binary search."""

    def search(low: int, high: int) -> Column:
        if high - low == 1:
            return F.lit(low)
        middle = (low + high) // 2
        edge = edges[middle]
        same = (F.col("text_key") == edge.text_key) & (F.col("id_key") < edge.id_key)
        below = (F.col("text_key") < edge.text_key) | same
        return F.when(below, search(low, middle)).otherwise(search(middle, high))

    return search(0, len(edges))


def run_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes.

    Columns: doc_id, size, text_crc32, law (always ``bytes``), shard, slot,
    grown_shard (always null: with another shard count the boundaries move).
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    placed = shard_documents(docs.select("doc_id", "text"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
