"""Command line: align the readings of one range (Denver wall time, ``yyyy.MM.dd.HH.mm.ss-yyyy.MM.dd.HH.mm.ss``).

``python -m pitwatch align --tables DIR --range START-END [--device D] --out PATH`` reads the
lake's tables and gives the outdoor temperature at the probe's site.

``python -m pitwatch align-files --exports DIR --snapshots DIR [--backfill DIR] --range START-END
--device D --site S --out PATH`` reads plain CSV exports and JSON snapshots and gives the outdoor
temperature at that site and at the one that shares most polls with it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pitwatch.plans import alignment, range_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    tables = sub.add_parser("align", help="align readings with site temperature over a range")
    tables.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    tables.add_argument("--device")
    files = sub.add_parser("align-files", help="the same from plain files, with two sites")
    files.add_argument("--exports", required=True, help="folder of CSV exports")
    files.add_argument("--snapshots", required=True, help="folder of JSON snapshots")
    files.add_argument("--backfill", help="folder of later copies of snapshots")
    files.add_argument("--device", required=True)
    files.add_argument("--site", required=True, help="where the device is installed")
    for command in (tables, files):
        command.add_argument("--range", required=True, dest="range_text")
        command.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("pitwatch-align").getOrCreate()
    if args.command == "align":
        aligned = alignment.align_range(spark, args.tables, args.range_text, args.device)
    else:
        aligned = range_files.align_range(spark, args.range_text, args.device, args.site, args.exports, args.snapshots, args.backfill)
    aligned.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
