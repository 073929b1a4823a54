"""Hand-computed results on a small made-up market, covering the semantic edge cases."""

import datetime as dt
import os

import pytest

from equity_trends.plans import reports
from equity_trends.plans import sector_trends as st
from equity_trends.plans import ticker_stats as ts
from equity_trends.plans import trend_groups as tg
from equity_trends.schemas import LISTING_SCHEMA, PRICE_SCHEMA
from equity_trends.sources import InvalidPriceRow, assert_valid_prices, read_listing_csv, read_price_csv, valid_prices

# Made-up prices and listings for these tests (CSV text as the files hold it).
PRICES_CSV = """ticker,open,close,adj_close,low,high,volume,date
AAA,1,1,1,1,1,9,2007-12-31
AAA,50,50,50,49,51,100,2008-01-01
AAA,100,100,100,99,101,100,2016-01-04
AAA,110,110,110,109,111,200,2016-12-30
AAA,200,200,200,199,201,300,2017-01-03
AAA,195,195,195,194,196,400,2017-12-29
AAA,100,100,100,99,101,500,2018-01-02
AAA,100,100,100,99,101,600,2018-12-31
AAA,999,999,999,998,1000,9,2019-01-01
BB1,10,10,10,9,11,10,2016-01-04
BB1,12,12,12,11,13,20,2016-12-30
BB1,50,50,50,49,51,30,2017-01-03
BB1,49,49,49,48,50,40,2017-12-29
BB1,20,20,20,19,21,50,2018-01-02
BB1,21,21,21,20,22,61,2018-12-31
BB2,40,40,40,39,41,10,2016-06-01
BB2,100,100,100,99,101,10,2017-01-03
BB2,98,98,98,97,99,10,2017-12-29
BB2,20,20,20,19,21,10,2018-01-02
BB2,19,19,19,18,20,10,2018-12-31
CCC,8,8,8,7,9,5,2016-01-04
CCC,10,10,10,9,11,6,2016-12-30
DDD,7,7,7,6,8,70,2017-06-01
ZZZ,0,0,0,0,1,1,2016-01-04
ZZZ,5,5,5,4,6,2,2016-12-30
"""

LISTINGS_CSV = """ticker,exchange,name,sector,industry
AAA,NYSE,"ALPHA, INC.",TECH,SOFTWARE
BB1,NASDAQ,BETA CORP,TECH,"CHIPS, BOARDS"
BB2,NASDAQ,BETA CORP,TECH,HARDWARE
CCC,NYSE,GAMMA; SONS,ENERGY,OIL
DDD,NYSE,DELTA LTD,N/A,N/A
EEE,NYSE,EPSILON,ENERGY,GAS
"""


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


@pytest.fixture()
def market(spark, scratch):
    prices = read_price_csv(spark, _write(scratch, "prices.csv", PRICES_CSV))
    listings = read_listing_csv(spark, _write(scratch, "listings.csv", LISTINGS_CSV))
    return prices, listings


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_ticker_stats(market):
    prices, _ = market
    got = _rows(ts.ticker_stats(prices).orderBy(*ts.rank_order()), *ts.STATS_COLUMNS)
    assert got == [
        ("BB1", 110.00000000000001, 10.0, 50.0, 35),
        ("AAA", 100.0, 50.0, 200.0, 314),
        ("CCC", 25.0, 8.0, 10.0, 5),
        ("DDD", 0.0, 7.0, 7.0, 70),
        ("BB2", -52.5, 19.0, 100.0, 10),
        ("ZZZ", None, 0.0, 5.0, 1),
    ]


def test_ticker_stats_variants(market):
    prices, _ = market
    rounded = dict(_rows(ts.ticker_stats(prices, rounded=True), "ticker", "pct_change"))
    assert rounded == {"BB1": 110, "AAA": 100, "CCC": 25, "DDD": 0, "BB2": -52, "ZZZ": None}
    low_high = {r[0]: r[1:] for r in _rows(ts.ticker_stats(prices, extremes="low_high"), "ticker", "min_price", "max_price")}
    assert low_high == {"BB1": (9.0, 51.0), "AAA": (49.0, 201.0), "CCC": (7.0, 11.0), "DDD": (6.0, 8.0), "BB2": (18.0, 101.0), "ZZZ": (0.0, 6.0)}


def test_rank_and_top(market):
    prices, _ = market
    ranked = _rows(ts.rank_by_change(ts.ticker_stats(prices)).orderBy("rank"), "rank", "ticker")
    assert ranked == [(1, "BB1"), (2, "AAA"), (3, "CCC"), (4, "DDD"), (5, "BB2"), (6, "ZZZ")]
    assert _rows(ts.top_movers(ts.ticker_stats(prices), k=2).orderBy("rank"), "rank", "ticker") == [(1, "BB1"), (2, "AAA")]


def test_sector_trends(market):
    prices, listings = market
    got = {(r[0], r[1]): r[2:] for r in _rows(st.sector_trends(prices, listings), *st.TREND_COLUMNS)}
    want = {
        ("ENERGY", 2016): (5.5, 25.0, 9.0),
        ("N/A", 2017): (70.0, 0.0, 7.0),
        ("TECH", 2016): (68.0, 10.0, 54.4),
        ("TECH", 2017): (131.666667, -2.166667, 115.333333),
        ("TECH", 2018): (205.166667, 0.0, 46.666667),
        ("TECH", 2019): (9.0, 0.0, 999.0),
    }
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-6)


def test_sector_variants(market):
    prices, listings = market
    annual = {(r[0], r[1]): r[2] for r in _rows(st.sector_annual_volume(prices, listings), "sector", "year", "avg_volume")}
    assert annual[("TECH", 2016)] == pytest.approx(113.333333, abs=1e-6)
    assert annual[("TECH", 2018)] == pytest.approx(410.333333, abs=1e-6)
    company = {(r[0], r[1]): r[2] for r in _rows(st.sector_company_change(prices, listings), "sector", "year", "avg_pct_change")}
    assert company[("TECH", 2017)] == pytest.approx(-2.25)
    assert company[("ENERGY", 2016)] == pytest.approx(25.0)


def test_company_trend_and_groups(market):
    prices, listings = market
    grid = {(r[0], r[1]): r[2:] for r in _rows(tg.ticker_trend_grid(prices, listings), "name", "ticker", *tg.pct_columns(tg.YEARS))}
    assert grid[("BETA CORP", "BB2")] == pytest.approx((0.0, -2.0, -5.0))
    assert grid[("DELTA LTD", "DDD")] == (None, 0.0, None)
    companies = {r[0]: r[1:] for r in _rows(tg.company_trend(prices, listings), "name", "pct_2016", "pct_2017", "pct_2018")}
    assert companies == {
        "ALPHA, INC.": (10, -2, 0),
        "BETA CORP": (10, -2, 0),
        "DELTA LTD": (0, 0, 0),
        "GAMMA; SONS": (25, 0, 0),
    }
    groups = _rows(tg.trend_groups(prices, listings), "pct_2016", "pct_2017", "pct_2018", "n_companies", "companies")
    assert groups == [(10, -2, 0, 2, ["ALPHA, INC.", "BETA CORP"])]


def test_report_lines(market):
    prices, listings = market
    ranked = ts.rank_by_change(ts.ticker_stats(prices))
    lines = dict(_rows(reports.ticker_report(ranked), "rank", "line"))
    assert lines[2] == "(AAA,100.0,50.0,200.0,314)"
    assert lines[6] == "(ZZZ,null,0.0,5.0,1)"
    sector = dict(_rows(reports.sector_report(st.sector_trends(prices, listings)), "sector", "line"))
    assert sector["ENERGY"] == (
        "Risultati per il settore : ENERGY: Per l' anno 2016 : Volume annuale medio: 5.50 , "
        "Percentuale annuale media: 25.00, Quotazione giornaliera media: 9.00"
    )
    assert sector["TECH"].count(" - Per l' anno ") == 3
    groups = tg.trend_groups(prices, listings)
    assert _rows(reports.trend_report(groups), "line") == [("((2016: +10%,2017: -2%,2018: 0%),ALPHA, INC.; BETA CORP)",)]
    assert _rows(reports.trend_report_braces(groups), "line") == [("{ALPHA, INC., BETA CORP}: 2016:+10%, 2017:-2%, 2018:0%",)]


def test_ties_break_by_close(spark):
    # Made-up rows: two closes on the first day and two on the last.
    rows = [
        ("TIE", None, 12.0, None, None, None, 1, dt.date(2016, 1, 4)),
        ("TIE", None, 10.0, None, None, None, 1, dt.date(2016, 1, 4)),
        ("TIE", None, 15.0, None, None, None, 1, dt.date(2016, 12, 30)),
        ("TIE", None, 20.0, None, None, None, 1, dt.date(2016, 12, 30)),
    ]
    prices = spark.createDataFrame(rows, PRICE_SCHEMA)
    assert _rows(ts.ticker_stats(prices), "pct_change") == [(100.0,)]


def test_duplicate_listing_doubles_rows_not_tickers(market, spark):
    prices, listings = market
    twice = listings.unionByName(listings.where("ticker = 'CCC'"))
    got = {(r[0], r[1]): r[2:] for r in _rows(st.sector_trends(prices, twice), *st.TREND_COLUMNS)}
    assert got[("ENERGY", 2016)] == pytest.approx((5.5, 25.0, 9.0))
    counts = {(r[0], r[1]): r[2:] for r in _rows(st.sector_year_counts(prices, twice), "sector", "year", "n_rows", "n_tickers")}
    assert counts[("ENERGY", 2016)] == (4, 1)


def test_gap_zeroes_company_year(market):
    prices, listings = market
    without = prices.where("NOT (ticker = 'BB2' AND year(date) = 2016)")
    companies = {r[0]: r[1:] for r in _rows(tg.company_trend(without, listings), "name", "pct_2016", "pct_2017", "pct_2018")}
    assert companies["BETA CORP"][0] == 0
    assert tg.trend_groups(without, listings).count() == 0
    gaps = _rows(tg.company_trend_gaps(without, listings), "name", "year", "n_tickers", "n_missing")
    assert ("BETA CORP", 2016, 2, 1) in gaps


def test_results_do_not_depend_on_order_or_partitioning(market):
    prices, listings = market
    shuffled = prices.orderBy("date", ascending=False).repartition(5)
    assert _rows(ts.ticker_stats(shuffled).orderBy(*ts.rank_order()), *ts.STATS_COLUMNS) == _rows(
        ts.ticker_stats(prices).orderBy(*ts.rank_order()), *ts.STATS_COLUMNS
    )
    assert sorted(_rows(tg.company_trend(shuffled, listings), "name", "pct_2016")) == sorted(
        _rows(tg.company_trend(prices, listings), "name", "pct_2016")
    )


def test_quoted_listing_fields(spark, scratch):
    # Made-up listing lines with quoting edge cases.
    text = "\n".join(
        [
            "ticker,exchange,name,sector,industry",
            'Q1,NYSE,"ONE, INC.",TECH,"A, B"',
            'Q2,NYSE,TWO,"OIL, GAS",DRILLING',
            'Q4,NYSE,"FOUR, INC.","OIL, GAS","A, B"',
            'Q5,NYSE,"FIVE ""V"", INC.",TECH,SOFTWARE',
            "Q6,NYSE,SIX,,SOFTWARE",
            "ticker,exchange,name,sector,industry",
        ]
    )
    listings = read_listing_csv(spark, _write(scratch, "l.csv", text))
    got = {r[0]: r[1:] for r in _rows(listings, "ticker", "name", "sector")}
    assert got == {
        "Q1": ("ONE, INC.", "TECH"),
        "Q2": ("TWO", "OIL, GAS"),
        "Q4": ("FOUR, INC.", "OIL, GAS"),
        "Q5": ('FIVE "V", INC.', "TECH"),
        "Q6": ("SIX", None),
    }


MALFORMED = """ticker,open,close,adj_close,low,high,volume,date
OK1,1,1,1,1,1,1,2016-01-04
ticker,open,close,adj_close,low,high,volume,date
M1,1,abc,1,1,1,1,2016-01-04
M2,1,1,1,1,1,1.5,2016-01-04
M3,1,1,1,1,1,1,2016-02-30
M4,1,1
M5,abc,1,1,1,1,1,2016-01-04
"""


def test_malformed_prices_drop_or_fail(spark, scratch):
    # Made-up, deliberately malformed price lines.
    prices = read_price_csv(spark, _write(scratch, "bad.csv", MALFORMED))
    assert sorted(r["ticker"] for r in valid_prices(prices).collect()) == ["M5", "OK1"]
    with pytest.raises(InvalidPriceRow, match="check failed for price row"):
        assert_valid_prices(prices)


def test_csv_round_trip_of_stored_tables(spark, scratch):
    from conftest import data_root

    from equity_trends.sources import load_listings, load_prices

    root = data_root("sf0.001")
    prices, listings = load_prices(spark, root), load_listings(spark, root)
    prices.write.option("header", True).csv(os.path.join(scratch, "p"))
    listings.write.option("header", True).option("escape", '"').csv(os.path.join(scratch, "l"))
    back_p = read_price_csv(spark, os.path.join(scratch, "p"))
    back_l = read_listing_csv(spark, os.path.join(scratch, "l"))
    assert [f.name for f in back_p.schema] == [f.name for f in PRICE_SCHEMA]
    assert sorted(map(tuple, back_p.collect()), key=str) == sorted(map(tuple, prices.collect()), key=str)
    assert [f.name for f in back_l.schema] == [f.name for f in LISTING_SCHEMA]
    assert sorted(map(tuple, back_l.collect()), key=str) == sorted(map(tuple, listings.collect()), key=str)


def test_validate_prices_modes(spark, scratch):
    from equity_trends.operators import price_projection
    from equity_trends.sources import validate_prices

    # Made-up, deliberately malformed price lines.
    prices = read_price_csv(spark, _write(scratch, "bad2.csv", MALFORMED))
    assert validate_prices(prices, "drop").count() == 2
    with pytest.raises(InvalidPriceRow):
        validate_prices(prices, "fail")
    good = validate_prices(prices, "drop")
    assert validate_prices(good, "fail").count() == 2
    assert price_projection(good, with_volume=False).columns == ["ticker", "close", "date"]


def test_rank_rows_numbers_every_row_once_across_partitions(spark):
    from pyspark.sql import functions as F

    from equity_trends.operators import ranking

    # Made-up keys with many ties on the value, numbered over several range partitions.
    df = spark.range(0, 5000, numPartitions=6).select((F.col("id") % 7).alias("v"), F.col("id").alias("k"))
    ranked = ranking.rank_rows(df, [F.col("v").desc(), F.col("k")]).collect()
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 5001))
    assert [(r["v"], r["k"]) for r in by_rank] == sorted(((r["v"], r["k"]) for r in ranked), key=lambda t: (-t[0], t[1]))


def test_failing_on_invalid_stops_at_a_bad_row(spark, scratch):
    from equity_trends.sources import failing_on_invalid

    # Made-up, deliberately malformed price lines.
    prices = read_price_csv(spark, _write(scratch, "bad3.csv", MALFORMED))
    with pytest.raises(Exception, match="check failed for price row"):
        failing_on_invalid(prices).collect()
    assert failing_on_invalid(valid_prices(prices)).count() == 2
