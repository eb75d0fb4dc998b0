"""Command line: run the pipeline's jobs on a Spark cluster.

    python -m basketflow reports --tables DIR --as-of 2024-03-10
    python -m basketflow backfill --tables DIR --first 2024-01-01 --last 2024-04-10
    python -m basketflow report view_stats --tables DIR --out PATH

Jobs that stage or load write under ``spark.checkpoint.dir`` (or ``--work``).
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from .plans import DEFAULT_AS_OF, reports
from .plans.load import backfill, new_warehouse
from .plans.pipeline import end_to_end_reports
from .workdirs import new_run_dir

REPORT_JOBS = {
    "conversion_stats": reports.conversion_stats_job,
    "conversion_stats_latest_user": reports.conversion_stats_latest_user_job,
    "product_stats": reports.product_stats_job,
    "view_stats": reports.view_stats_job,
    "view_stats_approx": reports.view_stats_approx_job,
    "view_stats_excluding_crawlers": reports.view_stats_excluding_crawlers_job,
    "action_funnel": reports.action_funnel_job,
    "session_stats": reports.session_stats_job,
    "repeat_purchasers": reports.repeat_purchasers_job,
    "source_attribution": reports.source_attribution_job,
    "product_price_drift": reports.product_price_drift_job,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("reports", help="raw documents to the three report tables for one as_of")
    run.add_argument("--tables", required=True, help="folder with the raw export datasets")
    run.add_argument("--as-of", default=DEFAULT_AS_OF)
    run.add_argument("--work", help="run folder (default: a new folder under spark.checkpoint.dir)")
    fill = sub.add_parser("backfill", help="rebuild the transaction table from daily windows")
    fill.add_argument("--tables", required=True)
    fill.add_argument("--first", required=True)
    fill.add_argument("--last", required=True)
    fill.add_argument("--work")
    one = sub.add_parser("report", help="compute one report and write it as Parquet")
    one.add_argument("name", choices=sorted(REPORT_JOBS))
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> dict:
    """Parse the command line, run one command and print a JSON summary."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"basketflow-{args.command}").getOrCreate()
    if args.command == "reports":
        work = args.work or new_run_dir(spark, "reports")
        result, warehouse = end_to_end_reports(spark, args.tables, work, args.as_of)
        summary = {"work": work, "database": warehouse.database,
                   "reports": {r["report"]: r["rows"] for r in result.collect()}}
    elif args.command == "backfill":
        work = args.work or new_run_dir(spark, "backfill")
        warehouse = new_warehouse(spark, work)
        accepted, rejected = backfill(spark, args.tables, warehouse, args.first, args.last, f"{work}/staging")
        summary = {"work": work, "database": warehouse.database, "accepted": accepted, "rejected": rejected}
    else:
        REPORT_JOBS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
        summary = {"report": args.name, "out": args.out}
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main()
