"""Command line: ``python -m lakecraft refresh TABLES`` or ``python -m lakecraft ingest FOLDER``.

``refresh`` republishes every dataset from a folder of raw feed extracts and recomputes the
dashboard tables; ``ingest`` loads a landing folder of raw files. Both print the per-step report.
The Spark session comes from the environment (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakecraft")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="republish datasets and dashboards from raw extracts")
    refresh.add_argument("tables", help="folder with one Parquet file per raw feed")
    refresh.add_argument("--namespace", default="lake")
    ingest = sub.add_parser("ingest", help="load every file of a landing folder")
    ingest.add_argument("folder")
    ingest.add_argument("--namespace", default="lake")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lakecraft-{args.command}").getOrCreate()
    if args.command == "refresh":
        from lakecraft.plans.refresh import refresh_lake
        report = refresh_lake(spark, args.tables, args.namespace)
    else:
        from lakecraft.plans.ingest import ingest_folder
        report = ingest_folder(spark, args.folder, args.namespace)
    report.show(truncate=False, n=1000)


if __name__ == "__main__":
    main()
