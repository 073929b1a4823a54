"""Counting the fields of CSV lines, against Python's csv module."""

import csv
import random

from pyspark.sql import functions as F

from equity_trends.sources.lines import field_count


def test_field_count_agrees_with_a_csv_reader(spark):
    # Made-up lines, many of them with quotes in odd places.
    rng = random.Random(7)
    lines = ['X,NYSE,5" PIPE, 6" CO,S,I', 'X,NYSE,"A, ""B"" CO",S,I', "", ",", '"open, to the end']
    lines += ["".join(rng.choice('ab ,,""') for _ in range(rng.randint(1, 14))) for _ in range(20_000)]
    got = spark.createDataFrame([(x,) for x in lines], "line string").select("line", field_count(F.col("line")).alias("n"))
    wrong = [r for r in got.collect() if r["n"] != max(1, len(next(csv.reader([r["line"]]))))]
    assert not wrong
