"""Run one report from the command line and write its rows as JSON lines.

    python -m plowline contractor_performance --tables /data/haulage --out /data/out/cp \\
        --role KGU_ZKH_ADMIN --org 11000001007 --from 2026-01-05T00:00:00Z --to 2026-02-28T00:00:00Z
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from plowline.catalog import REPORTS
from plowline.functions.time import as_utc
from plowline.plans.params import JobParams
from plowline.sources.export import write_rows_json


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plowline", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("--tables", required=True, help="folder with one Parquet table per domain table")
    parser.add_argument("--out", required=True, help="folder to write the report rows to (JSON lines)")
    parser.add_argument("--role", default="AKIMAT_ADMIN")
    parser.add_argument("--org", type=int, default=None)
    parser.add_argument("--from", dest="start", default=None)
    parser.add_argument("--to", dest="end", default=None)
    parser.add_argument("--as-of", dest="as_of", default=None)
    parser.add_argument("--grain", default="day")
    parser.add_argument("--contractor", type=int, default=None)
    parser.add_argument("--driver", type=int, default=None)
    parser.add_argument("--trip", type=int, default=None)
    parser.add_argument("--rebuild", action="store_true")
    args = parser.parse_args(argv)

    params = JobParams(
        role=args.role, org_id=args.org,
        start=as_utc(args.start) if args.start else None,
        end=as_utc(args.end) if args.end else None,
        as_of=as_utc(args.as_of) if args.as_of else None,
        grain=args.grain, contractor_id=args.contractor, driver_id=args.driver, trip_id=args.trip,
        rebuild=args.rebuild,
    )
    spark = SparkSession.builder.appName(f"plowline-{args.report}").getOrCreate()
    write_rows_json(REPORTS[args.report].job(spark, args.tables, params), args.out)


if __name__ == "__main__":
    main()
