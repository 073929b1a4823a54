"""Global ranks and top-k without funnelling rows through one task.

``rank_rows`` numbers every row 1..n in a total order.  A window with no
partitioning would move all rows into a single task; instead:

1. the rows are range-partitioned on the order and sorted inside each
   partition, and ``monotonically_increasing_id`` -- the partition index in
   its upper bits, the row's position in the partition in its lower bits --
   records where each row sits;
2. that numbered result is checkpointed (into the session's shared
   checkpoint folder), so everything after it sees one fixed partitioning:
   range bounds come from sampling, and a second evaluation could draw
   different bounds;
3. one count per partition gives each partition's offset (a window over as
   many rows as there are partitions, then a broadcast of that many rows),
   and a row's rank is its partition's offset plus its position.

Nothing but one count per partition is gathered, and the only shuffle is
the range exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equity_trends.session import shared_root

# monotonically_increasing_id keeps the row's position in its partition in
# the lower 33 bits.
POSITION_BITS = 33


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with a BIGINT column ``name``: the 1-based position in ``order``.

    ``order`` must be a total order (end it with a unique key) for ranks to be
    reproducible.  Adaptive execution may coalesce the range partitions; the
    numbering follows the partitions as executed.
    """
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ranged.select(
        *df.columns, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")
    ).checkpoint(eager=True)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    position = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), POSITION_BITS)
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.select(*df.columns, (F.col("_offset") + position + 1).cast("bigint").alias(name))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its best k), so only k rows per partition move; numbering the k survivors
    in one task is bounded by k.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(name), *df.columns)
