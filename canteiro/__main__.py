"""Run a publishing job: ``python -m canteiro <job> ...``, or
``spark-submit canteiro/__main__.py <job> ...`` with the package on the path.

Jobs:
  portfolio    RAW_PATH WAREHOUSE                 processed proposals and the four portfolio tables
  rates        PAYLOADS CATALOG STORE WAREHOUSE   snapshot store, series tables, macro table, quality report
  export       WAREHOUSE JDBC_URL [--driver CLASS] replace the five serving tables in the target database
  rebuild-portfolio WAREHOUSE                      portfolio tables from the published proposals
  check-rates  CATALOG WAREHOUSE                  quality checks on the published rate tables
  land-drafts  DATA_DIR TARGET [--seed N]          underwrite drafts and land them as raw proposals
"""

from __future__ import annotations

import argparse
import sys

from canteiro.schemas import SERIES_CATALOG
from canteiro.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="canteiro", description="construction-credit jobs on Spark")
    jobs = parser.add_subparsers(dest="job", required=True)
    p = jobs.add_parser("portfolio", help="processed proposals and portfolio tables")
    p.add_argument("raw_path")
    p.add_argument("warehouse")
    r = jobs.add_parser("rates", help="rate series, macro table and quality report")
    r.add_argument("payloads")
    r.add_argument("catalog")
    r.add_argument("store")
    r.add_argument("warehouse")
    e = jobs.add_parser("export", help="serving tables to a JDBC database")
    e.add_argument("url")
    e.add_argument("--driver", default=None)
    e.add_argument("--user", default=None)
    e.add_argument("--password", default=None)
    b = jobs.add_parser("rebuild-portfolio", help="portfolio tables from the published proposals")
    b.add_argument("warehouse")
    c = jobs.add_parser("check-rates", help="quality checks on the published rate tables")
    c.add_argument("catalog")
    c.add_argument("warehouse")
    d = jobs.add_parser("land-drafts", help="underwrite drafts and land them as raw proposals")
    d.add_argument("data_dir")
    d.add_argument("target")
    d.add_argument("--seed", type=int, default=42)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"canteiro-{args.job}")
    from canteiro.plans import jobs

    if args.job == "portfolio":
        jobs.run_portfolio_job(spark, args.raw_path, args.warehouse).show(truncate=False)
    elif args.job == "rates":
        jobs.run_macro_rates_job(spark, args.payloads, args.catalog, args.store,
                                 args.warehouse).show(truncate=False)
    elif args.job == "export":
        from canteiro.sources.serving import export_tables

        props = {k: v for k, v in {"driver": args.driver, "user": args.user,
                                   "password": args.password}.items() if v}
        export_tables(spark, args.url, props).show(truncate=False)
    elif args.job == "rebuild-portfolio":
        for name, table in jobs.rebuild_portfolio_tables(spark, args.warehouse).items():
            print(name, table.count())
    elif args.job == "check-rates":
        catalog = spark.read.schema(SERIES_CATALOG).parquet(args.catalog)
        jobs.validate_published_rates(spark, catalog, args.warehouse).show(truncate=False)
    elif args.job == "land-drafts":
        from canteiro.plans import underwriting_queries

        jobs.land_underwritten_drafts(
            underwriting_queries.underwrite_drafts(spark, args.data_dir, seed=args.seed), args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
