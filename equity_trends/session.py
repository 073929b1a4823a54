"""Session settings the analyses are tuned for, and shared storage locations.

The caller owns the session.  ``build_session`` is a convenience for
command-line runs and tests; on a cluster the same settings normally come
from the submit configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for these plans at any scale:
# - adaptive execution re-plans joins and coalesces small shuffle partitions,
#   and splits skewed join partitions (one ticker may hold a large share of rows);
# - a UTC session time zone keeps landing timestamps stable;
# - the web UI stays off for batch runs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "equity-trends", **conf: str) -> SparkSession:
    """Create or reuse a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for materialized intermediate data.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context).  A local-mode session without one gets a fresh temporary
    folder, registered as its checkpoint folder; on a cluster a machine-local
    folder would not survive the loss of an executor, so there the setting
    is required.
    """
    context = _context(spark)
    current = context.getCheckpointDir() if context else None
    root = spark.conf.get("spark.checkpoint.dir", None) or current
    if not root:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (e.g. on HDFS or object storage)")
        root = tempfile.mkdtemp(prefix="equity-trends-")
    if context is not None and not current:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The session's SparkContext, or None where there is none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared root for one run's output."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: later steps read files every executor can reach, so a
    lost executor costs a re-read, and nothing is computed twice.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
