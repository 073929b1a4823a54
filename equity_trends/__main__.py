"""Command line for the three jobs.

    python -m equity_trends job N --prices P [--listings L] --out O [--format csv]
        N = 1 ranks tickers by 2008-2018 change; any other number finds the
        companies sharing the 2016-2018 trend (needs --listings).
    python -m equity_trends sector-trends P L --out O [--format csv]
        Yearly sector trends after 2008-01-01.

``--out`` must be a new folder; the jobs never overwrite.  Spark settings
(master, memory, checkpoint folder) come from the usual submit options.
"""

from __future__ import annotations

import argparse
import sys

from equity_trends.plans import jobs
from equity_trends.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="equity_trends")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run job 1 (ticker ranking) or any other number (trend groups)")
    job.add_argument("number", type=int)
    job.add_argument("--prices", required=True)
    job.add_argument("--listings")
    job.add_argument("--out", required=True)
    job.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    sector = sub.add_parser("sector-trends", help="yearly sector trends")
    sector.add_argument("prices")
    sector.add_argument("listings")
    sector.add_argument("--out", required=True)
    sector.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "job":
        result = jobs.run_job(spark, args.number, args.prices, args.listings, args.out, args.format)
    else:
        result = jobs.run_sector_job(spark, args.prices, args.listings, args.out, args.format)
    print(f"{result.count()} rows written under {args.out}")
    for line in spark.read.text(f"{args.out}/report").collect():
        print(line["value"])
    return 0


if __name__ == "__main__":
    sys.exit(main())
