"""A local session without any settings can run what writes intermediate data."""

import os
import subprocess
import sys
from pathlib import Path

from conftest import data_root

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from equity_trends.plans import drops, jobs, ticker_stats
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
for run in (ticker_stats.run_rank_by_change, jobs.run_ticker_stats_job, drops.run_upsert_listing_drops):
    assert run(spark, sys.argv[1]).count() > 0
"""


def test_runs_without_a_checkpoint_folder(scratch):
    library = str(Path(__file__).parents[1])
    path = os.pathsep.join([library, os.environ.get("PYTHONPATH", "")])
    env = os.environ | {"SPARK_CONF_DIR": scratch, "PYTHONPATH": path}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, data_root("sf0.001")], env=env, cwd=scratch, capture_output=True, text=True
    )
    assert done.returncode == 0, done.stderr[-2000:]
