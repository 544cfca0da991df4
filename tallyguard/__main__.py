"""Command-line runner for the five-report job.

    python -m tallyguard --orders /data/inbox/orders --clients /data/inbox/clients --out /data/out/run-1
    python -m tallyguard --tables /data/tables --out /data/out/run-1
    python -m tallyguard --tables /data/inbox-tables --out /data/out/run-1 --from-json

``--orders`` and ``--clients`` are folders of JSON Lines files.  ``--tables``
instead is a folder holding the typed tables ``order_book`` and ``client_book``
(or, with ``--from-json``, the delivered line tables ``order_json`` and
``client_json``).  The five reports are written under ``--out`` as Parquet
tables and the number of rows written per report is printed.  The Spark
master and settings come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tallyguard.plans import deliveries, jobs
from tallyguard.sources.tables import read_clients, read_orders


def run(spark: SparkSession, tables: str, out: str, from_json: bool = False):
    """Run the five-report job on a folder of tables and return (report, row_count) rows."""
    if from_json:
        orders = deliveries.delivered_orders(spark, tables)
        clients = deliveries.delivered_clients(spark, tables)
    else:
        orders, clients = read_orders(spark, tables), read_clients(spark, tables)
    return jobs.five_reports(orders, clients, out).collect()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyguard", description=__doc__.split("\n")[0])
    parser.add_argument("--orders", help="folder of order files (JSON Lines)")
    parser.add_argument("--clients", help="folder of client files (JSON Lines)")
    parser.add_argument("--tables", help="folder holding the input tables, instead of files")
    parser.add_argument("--out", required=True, help="new folder for the five report tables")
    parser.add_argument("--from-json", action="store_true", help="read the delivered JSON line tables")
    args = parser.parse_args(argv)
    if bool(args.tables) == bool(args.orders and args.clients):
        parser.error("give either --orders and --clients or --tables")
    spark = SparkSession.builder.appName("tallyguard-five-reports").getOrCreate()
    try:
        if args.tables:
            written = run(spark, args.tables, args.out, args.from_json)
        else:
            written = deliveries.five_reports_from_files(spark, args.clients, args.orders, args.out).collect()
        for row in written:
            print(f"{row['report']}\t{row['row_count']}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
