"""Properties: summaries merge, and the text parsers follow their rules on arbitrary text."""

import brute
from conftest import data_root
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from oracle import assert_same_rows
from pyspark.sql import functions as F

from equity_trends.operators import summarize, ticker_year_summaries
from equity_trends.operators.summaries import merge_summaries
from equity_trends.sources import load_prices
from equity_trends.sources.lines import parse_date, parse_double, parse_long


def test_merged_yearly_summaries_equal_direct_summaries(spark):
    prices = load_prices(spark, data_root("odd"))
    direct = summarize(prices, ["ticker"])
    merged = merge_summaries(ticker_year_summaries(prices), ["ticker"])
    cols = ["ticker", "first", "last", "min_price", "max_price", "volume_sum", "n_rows"]
    assert_same_rows(merged.select(*cols).toPandas(), direct.select(*cols).toPandas())
    close_gap = merged.join(direct.withColumnRenamed("close_sum", "d"), "ticker").select(
        F.max(F.abs(F.col("close_sum") - F.col("d")) / F.greatest(F.abs("d"), F.lit(1.0))).alias("gap")
    )
    assert close_gap.first()["gap"] < 1e-12


TOKENS = st.sampled_from(["1", "0", "9", ".", "-", "+", "e", "E", "NaN", "Infinity", "inf", "d", " ", "/", "x", "2019", "-02-", "-30", "04"])
TEXT = st.lists(TOKENS, min_size=0, max_size=6).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_parsers_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_double(F.col("t")).alias("d"), parse_long(F.col("t")).alias("l"), parse_date(F.col("t")).alias("day")).collect()
    for row in got:
        want_d = brute.to_double(row["t"])
        assert (row["d"] is None) == (want_d is None), row
        if want_d is not None and want_d == want_d:
            assert row["d"] == want_d, row
        assert row["l"] == brute.to_long(row["t"]), row
        assert row["day"] == brute.to_date(row["t"]), row


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-3, 3).map(float)), min_size=0, max_size=300))
def test_rank_rows_matches_a_sort(spark, values):
    from pyspark.sql import types as T

    from equity_trends.operators import rank_rows

    rows = [(v, f"t{i:04d}") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("v", T.DoubleType()), T.StructField("k", T.StringType())]))
    ranked = rank_rows(df.repartition(5), [F.col("v").desc_nulls_last(), F.col("k")]).collect()
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0.0), r[1]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(rows) + 1))
    assert [(r["v"], r["k"]) for r in got] == want
