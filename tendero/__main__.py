"""Run the daily sales analytics: ``spark-submit -m tendero`` or ``python -m tendero``.

    python -m tendero --landed /data/landed --out /data/out [--run-id 20250101_000000] [--csv]

Reads product_feed, sales_feed and stock_levels from ``--landed``, writes raw snapshots and every
result stamped with the run id under ``--out`` (and, with ``--csv``, the CSV exports), and prints
the row count of each result.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from tendero.plans.analytics import export_result_csvs, run_sales_analytics
from tendero.sources.sinks import run_stamp
from tendero.sources.tables import read_landed


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tendero", description=__doc__.splitlines()[0])
    parser.add_argument("--landed", required=True, help="folder of landed Parquet tables")
    parser.add_argument("--out", required=True, help="output folder (shared by the cluster)")
    parser.add_argument("--run-id", default=None, help="run stamp yyyyMMdd_HHmmss (default: now)")
    parser.add_argument("--csv", action="store_true", help="also export the result CSV files")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("tendero-daily").getOrCreate()
    run_id = args.run_id or run_stamp()
    landed = read_landed(spark, args.landed)
    run_sales_analytics(spark, landed, args.out, run_id).show(truncate=False)
    if args.csv:
        export_result_csvs(spark, landed, f"{args.out}/csv", run_id).show(truncate=False)


if __name__ == "__main__":
    main()
