"""Streaming analyses and ingest on small made-up rows that arrive late, twice and across restarts."""

import datetime as dt
import os

from oracle import assert_same_rows

from equity_trends.plans import sector_trends as st
from equity_trends.plans import ticker_stats as ts
from equity_trends.plans import trend_groups as tg
from equity_trends.schemas import DROP_SCHEMA, LISTING_SCHEMA, PRICE_SCHEMA
from equity_trends.sources import parse_price_lines, quarantine_price_lines, valid_prices
from equity_trends.sources.landing import read_landed_files, stream_landed_files
from equity_trends.streaming import (
    PriceDropIngest,
    PriceFileIngest,
    SectorTrendsStream,
    StoredBatches,
    TickerStatsStream,
    TrendGroupsStream,
    landed_lines,
)

D = dt.date

# Made-up prices: ties, a zero first close, a repeated row, rows far out of date order.
PRICE_ROWS = [
    ("AAA", 1.0, 50.0, 1.0, 1.0, 1.0, 100, D(2008, 1, 2)),
    ("AAA", 1.0, 100.0, 1.0, 1.0, 1.0, 100, D(2016, 1, 4)),
    ("AAA", 1.0, 110.0, 1.0, 1.0, 1.0, 200, D(2016, 12, 30)),
    ("AAA", 1.0, 200.0, 1.0, 1.0, 1.0, 300, D(2017, 1, 3)),
    ("AAA", 1.0, 195.0, 1.0, 1.0, 1.0, 400, D(2017, 12, 29)),
    ("AAA", 1.0, 100.0, 1.0, 1.0, 1.0, 500, D(2018, 1, 2)),
    ("AAA", 1.0, 100.0, 1.0, 1.0, 1.0, 600, D(2018, 12, 31)),
    ("BBB", 1.0, 10.0, 1.0, 1.0, 1.0, 10, D(2016, 1, 4)),
    ("BBB", 1.0, 11.0, 1.0, 1.0, 1.0, 10, D(2016, 12, 30)),
    ("BBB", 1.0, 11.0, 1.0, 1.0, 1.0, 10, D(2016, 12, 30)),
    ("BBB", 1.0, 20.0, 1.0, 1.0, 1.0, 20, D(2017, 1, 3)),
    ("BBB", 1.0, 19.6, 1.0, 1.0, 1.0, 20, D(2017, 12, 29)),
    ("BBB", 1.0, 30.0, 1.0, 1.0, 1.0, 30, D(2018, 1, 2)),
    ("BBB", 1.0, 30.0, 1.0, 1.0, 1.0, 30, D(2018, 12, 31)),
    ("CCC", 1.0, 0.0, 1.0, 1.0, 1.0, 5, D(2016, 1, 4)),
    ("CCC", 1.0, 4.0, 1.0, 1.0, 1.0, 5, D(2016, 1, 4)),
    ("CCC", 1.0, 9.0, 1.0, 1.0, 1.0, 6, D(2018, 6, 1)),
]
LISTING_ROWS = [
    ("AAA", "NYSE", "Alpha Co", "TECH", "SOFTWARE"),
    ("BBB", "NYSE", "Beta Co", "TECH", "CHIPS"),
    ("CCC", "NASDAQ", "Gamma Co", None, "OIL"),
    ("CCC", "NASDAQ", "Gamma Co", None, "OIL"),
]
# Arrival waves: the latest rows first, the oldest last.
WAVES = [[6, 13, 16, 2], [9, 10, 12, 5, 4, 14], [0, 1, 3, 7, 8, 11, 15]]


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).repartition(1).write.mode("append").parquet(folder)


def _drive(spark, scratch, job, waves):
    landing = os.path.join(scratch, "landing")
    for wave in waves:
        _land(spark, landing, [PRICE_ROWS[i] for i in wave], PRICE_SCHEMA)
        stream = spark.readStream.schema(PRICE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        query = job.start(stream)
        query.processAllAvailable()
        query.stop()


def test_ticker_stats_stream_matches_batch_across_restarts(spark, scratch):
    job = TickerStatsStream(os.path.join(scratch, "job"))
    _drive(spark, scratch, job, WAVES)
    batch = ts.ticker_stats(spark.createDataFrame(PRICE_ROWS, PRICE_SCHEMA)).orderBy(*ts.rank_order())
    assert_same_rows(job.published(spark).toPandas(), batch.toPandas(), ordered=True)


def test_sector_and_trend_streams_match_batch(spark, scratch):
    listings = spark.createDataFrame(LISTING_ROWS, LISTING_SCHEMA)
    prices = spark.createDataFrame(PRICE_ROWS, PRICE_SCHEMA)
    sectors = SectorTrendsStream(os.path.join(scratch, "sectors"))
    groups = TrendGroupsStream(os.path.join(scratch, "groups"))
    landing = os.path.join(scratch, "landing")
    for wave in WAVES:
        _land(spark, landing, [PRICE_ROWS[i] for i in wave], PRICE_SCHEMA)
        for job in (sectors, groups):
            stream = spark.readStream.schema(PRICE_SCHEMA).parquet(landing)
            query = job.start(stream)
            query.processAllAvailable()
            query.stop()
    assert_same_rows(sectors.result(spark, listings).toPandas(), st.sector_trends(prices, listings).toPandas())
    assert_same_rows(groups.result(spark, listings).toPandas(), tg.trend_groups(prices, listings).toPandas())
    assert groups.result(spark, listings).count() == 1


def test_replayed_batch_does_not_double_count(spark, scratch):
    """Re-running the last batch (as after a crash before its commit) leaves results unchanged."""
    job = SectorTrendsStream(os.path.join(scratch, "job"))
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, PRICE_ROWS, PRICE_SCHEMA)
    query = job.start(spark.readStream.schema(PRICE_SCHEMA).parquet(landing))
    query.processAllAvailable()
    query.stop()
    updates = job.summaries.updates
    last, folder = max(updates.folders(spark).items())
    updates.write(last, spark.read.parquet(folder))
    assert len(os.listdir(f"{updates.folder}/rows")) == last + 1
    listings = spark.createDataFrame(LISTING_ROWS, LISTING_SCHEMA)
    prices = spark.createDataFrame(PRICE_ROWS, PRICE_SCHEMA)
    assert_same_rows(job.result(spark, listings).toPandas(), st.sector_trends(prices, listings).toPandas())


def test_a_batch_is_stored_once_and_only_when_finished(spark, scratch, monkeypatch):
    batches = StoredBatches(os.path.join(scratch, "batches"))
    assert batches.read(spark) is None
    read = lambda **of: sorted(r.id for r in batches.read(spark, **of).collect())
    batches.write(0, spark.range(3))
    # A made-up crash: rows of batch 1 are written, but its folder is never named.
    spark.range(100, 105).write.parquet(f"{batches.folder}/rows/1-stopped")
    assert read() == [0, 1, 2]
    batches.write(1, spark.range(10, 12))
    batches.write(1, spark.range(10, 12))
    # Two attempts that finish at the same time both name a folder: the first counts.
    monkeypatch.setattr(StoredBatches, "folders", lambda self, spark: {})
    batches.write(1, spark.range(10, 12))
    monkeypatch.undo()
    assert read() == [0, 1, 2, 10, 11]
    assert read(after=0) == [10, 11] and read(upto=0) == [0, 1, 2]


def test_file_names_keep_their_characters(spark, scratch):
    name = "in coming/a+b %41 é.csv"
    os.makedirs(os.path.join(scratch, "land", "in coming"))
    with open(os.path.join(scratch, "land", name), "w") as f:
        f.write("x\n")
    assert [r.file_name for r in read_landed_files(spark, os.path.join(scratch, "land")).collect()] == [name]


def test_price_drop_ingest_is_exactly_once(spark, scratch):
    at = dt.datetime(2019, 4, 2, 6, 0, 0, 123456)
    # Made-up landed files, one with a malformed line and a mid-file header.
    files = {
        "incoming/a.csv": ["ticker,open,close,adj_close,low,high,volume,date", "AAA,1,2,3,4,5,6,2019-04-01", "BBB,1,abc,3,4,5,6,2019-04-01"],
        "incoming/b.csv": ["ticker,open,close,adj_close,low,high,volume,date", '"CCC",1,2,3,4,5,7,2019-04-02', "ticker,open,close,adj_close,low,high,volume,date", "DDD,1,2,3,4,5,1.5,2019-04-02"],
        "incoming/c.csv": ["ticker,open,close,adj_close,low,high,volume,date", "EEE,1,NaN,3,4,5,6,2019-02-30", "FFF,1,2,3,4,5,6,2019-03-29"],
    }
    rows = {name: [(name, i + 1, line, at + dt.timedelta(hours=k)) for i, line in enumerate(lines)] for k, (name, lines) in enumerate(files.items())}
    landing = os.path.join(scratch, "landing")
    job = PriceDropIngest(os.path.join(scratch, "out"))
    for arrival in (["incoming/c.csv"], ["incoming/a.csv", "incoming/b.csv"]):
        for name in arrival:
            _land(spark, landing, rows[name], DROP_SCHEMA)
        queries = job.start(landed_lines(spark, landing, files_per_batch=1))
        for q in queries:
            q.processAllAvailable()
            q.stop()
    # A restart with nothing new adds nothing.
    for q in job.start(landed_lines(spark, landing)):
        q.processAllAvailable()
        q.stop()
    all_rows = spark.createDataFrame([r for rs in rows.values() for r in rs], DROP_SCHEMA)
    assert_same_rows(job.prices(spark).toPandas(), valid_prices(parse_price_lines(all_rows)).toPandas())
    assert_same_rows(job.quarantine(spark).toPandas(), quarantine_price_lines(all_rows).toPandas())
    assert sorted(r["ticker"] for r in job.prices(spark).collect()) == ["AAA", "CCC", "FFF"]


def test_ingest_straight_from_landed_csv_files(spark, scratch):
    # Made-up landed CSV files, with a mid-file header, a quoted ticker and Windows line breaks.
    files = {
        "incoming/prices/2019-04-01/batch-000-01.csv": "ticker,open,close,adj_close,low,high,volume,date\nAAA,1,2,3,4,5,6,2019-04-01\nBBB,1,abc,3,4,5,6,2019-04-01\n",
        "incoming/prices/2019-04-02/batch-000-01.csv": "ticker,open,close,adj_close,low,high,volume,date\r\n\"CCC\",1,2,3,4,5,7,2019-04-02\r\nticker,open,close,adj_close,low,high,volume,date\r\nDDD,1,2,3,4,5,8,2019-04-02",
    }
    landing = os.path.join(scratch, "landing")
    stamp = dt.datetime(2019, 4, 3, 6, 30, tzinfo=dt.timezone.utc).timestamp()
    job = PriceFileIngest(os.path.join(scratch, "out"))
    for name, text in files.items():
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(text)
        os.utime(path, (stamp, stamp))
        query = job.start(stream_landed_files(spark, landing, files_per_batch=1))
        query.processAllAvailable()
        query.stop()
    lines = read_landed_files(spark, landing)
    got_lines = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    assert got_lines[0] == ("incoming/prices/2019-04-01/batch-000-01.csv", 1, "ticker,open,close,adj_close,low,high,volume,date")
    assert len(got_lines) == 7
    assert {r["landed_at"] for r in lines.collect()} == {dt.datetime(2019, 4, 3, 6, 30)}
    assert sorted((r["ticker"], r["line_no"]) for r in job.prices(spark).collect()) == [("AAA", 2), ("CCC", 2), ("DDD", 4)]
    assert [(r["line_no"], r["reason"]) for r in job.quarantine(spark).collect()] == [(3, "close")]
    first, second = dt.date(2019, 4, 1), dt.date(2019, 4, 2)
    want = [(3, 1, 1, 1, 3, first, first), (4, 2, 2, 0, None, second, second)]
    account = lambda: [tuple(r)[1:] for r in job.files(spark).orderBy("file_name").collect()]
    assert account() == want
    job.load_new(spark, landing)  # every file is loaded already
    assert account() == want


def test_landed_file_lines_are_numbered_across_splits(spark, scratch):
    # Made-up files: one cut into many splits, with empty lines and Windows line breaks.
    want = {}
    for name, n, eol in [("a/big.csv", 3000, "\n"), ("b/win.csv", 400, "\r\n"), ("b/tiny.csv", 2, "\n")]:
        lines = [f"L{i},{'x' * (i % 13)}" if i % 97 else "" for i in range(1, n + 1)]
        path = os.path.join(scratch, "land", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(eol.join(lines) + (eol if n > 2 else ""))
        want.update({(name, i + 1): line for i, line in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r["file_name"], r["line_no"]): r["line"] for r in read_landed_files(spark, os.path.join(scratch, "land")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == want


def test_compacted_summaries_equal_uncompacted(spark, scratch):
    """Snapshots every two batches give the same current summaries as none."""
    from equity_trends.streaming import SummaryStream

    plain = SummaryStream(os.path.join(scratch, "plain"), ["ticker"], compact_every=0)
    compacted = SummaryStream(os.path.join(scratch, "compacted"), ["ticker"], compact_every=2)
    landing = os.path.join(scratch, "landing")
    for wave in WAVES:
        _land(spark, landing, [PRICE_ROWS[i] for i in wave], PRICE_SCHEMA)
        for job in (plain, compacted):
            query = job.start(spark.readStream.schema(PRICE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing))
            query.processAllAvailable()
            query.stop()
    assert compacted.snapshots.folders(spark) and not plain.snapshots.folders(spark)
    cols = ["ticker", "first", "last", "min_price", "max_price", "close_sum", "volume_sum", "n_rows"]
    assert_same_rows(compacted.current(spark).select(*cols).toPandas(), plain.current(spark).select(*cols).toPandas())
    assert_same_rows(compacted.current(spark, as_of=1).select(*cols).toPandas(), plain.current(spark, as_of=1).select(*cols).toPandas())
