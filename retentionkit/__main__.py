"""Command line: run a job, rebuild the models, or refresh from CSV exports.

    python -m retentionkit jobs
    python -m retentionkit run monthly_metrics --tables /data/raw --out /data/reports/monthly_metrics
    python -m retentionkit build --tables /data/raw --warehouse /data/warehouse
    python -m retentionkit refresh --csv-dir /data/exports --warehouse /data/warehouse
    python -m retentionkit report monthly_metrics --mart /data/warehouse/fct_customer_monthly_activity

``run`` writes the job's result as Parquet to ``--out`` (replacing it), or
prints all rows, separated by tabs, when no output is given.  The Spark session comes from
the environment (``spark-submit`` or the defaults of the installation).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from retentionkit.plans import build, published, queries
from retentionkit.sources.tables import RawTables


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    )


def _print(df: DataFrame) -> None:
    """All rows, fetched one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="retentionkit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the named jobs")
    run = sub.add_parser("run", help="run one named job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder with customers, activity and acq_orders Parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    b = sub.add_parser("build", help="publish every model from Parquet raw tables")
    b.add_argument("--tables", required=True)
    b.add_argument("--warehouse", required=True)
    rep = sub.add_parser("report", help="run a report over the published mart")
    rep.add_argument("report", help="one of: " + ", ".join(sorted(published.MART_REPORTS)))
    rep.add_argument("--mart", help="Parquet folder of the published mart (default: the catalog table)")
    rep.add_argument("--out", help="write the result here as Parquet")
    r = sub.add_parser("refresh", help="load CSV exports, rebuild, check")
    r.add_argument("--csv-dir", required=True, help="folder with customers.csv, activity.csv, acq_orders.csv")
    r.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name in job_names():
            doc = (getattr(queries, name).__doc__ or "").strip().splitlines()[0]
            print(f"{name:34s} {doc}")
        return 0

    spark = SparkSession.builder.appName(f"retentionkit-{args.command}").getOrCreate()
    if args.command == "run":
        if args.job not in job_names():
            parser.error(f"unknown job {args.job!r}; see 'jobs'")
        df = getattr(queries, args.job)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            _print(df)
    elif args.command == "report":
        df = published.run_report(spark, args.report, args.mart)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            _print(df)
    elif args.command == "build":
        build.build_models(spark, RawTables.from_parquet(spark, args.tables), args.warehouse)
    else:
        csv = {t: f"{args.csv_dir.rstrip('/')}/{t}.csv" for t in build.RAW_TABLES}
        build.full_refresh(spark, csv, args.warehouse).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
