"""The command line runs the jobs end to end."""

import os

from conftest import data_root

from equity_trends.__main__ import main
from equity_trends.sources import table_path


def test_job_one_and_sector_trends(spark, scratch, capsys):
    root = data_root("sf0.001")
    assert main(["job", "1", "--prices", table_path(root, "daily_prices"), "--out", os.path.join(scratch, "a")]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert printed[0].endswith("rows written under " + os.path.join(scratch, "a"))
    assert 1 <= len(printed[1:]) <= 10 and printed[1].startswith("(")
    assert main(["sector-trends", table_path(root, "daily_prices"), table_path(root, "stock_listings"), "--out", os.path.join(scratch, "b")]) == 0
    assert "Risultati per il settore" in capsys.readouterr().out


def test_any_other_job_number_finds_trend_groups(spark, scratch, capsys):
    root = data_root("sf0.01")
    out = os.path.join(scratch, "c")
    args = ["job", "7", "--prices", table_path(root, "daily_prices"), "--listings", table_path(root, "stock_listings"), "--out", out]
    assert main(args) == 0
    assert os.path.isdir(os.path.join(out, "trend_groups"))


def test_jobs_read_csv_files_like_parquet(spark, scratch):
    from equity_trends.plans import jobs
    from equity_trends.sources import load_listings, load_prices

    root = data_root("sf0.01")
    prices_csv, listings_csv = os.path.join(scratch, "p"), os.path.join(scratch, "l")
    load_prices(spark, root).write.option("header", True).csv(prices_csv)
    load_listings(spark, root).write.option("header", True).option("escape", '"').csv(listings_csv)
    from_csv = jobs.run_job(spark, 3, prices_csv, listings_csv, os.path.join(scratch, "csv"), fmt="csv")
    from_parquet = jobs.run_job(
        spark, 3, table_path(root, "daily_prices"), table_path(root, "stock_listings"), os.path.join(scratch, "pq")
    )
    assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_parquet.collect()))
    ranked_csv = jobs.run_job(spark, 1, prices_csv, None, os.path.join(scratch, "csv1"), fmt="csv")
    ranked_pq = jobs.run_job(spark, 1, table_path(root, "daily_prices"), None, os.path.join(scratch, "pq1"))
    assert sorted(map(tuple, ranked_csv.collect())) == sorted(map(tuple, ranked_pq.collect()))
