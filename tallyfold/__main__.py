"""Command-line entry point for the main jobs, for use with spark-submit.

    spark-submit --py-files tallyfold.zip tallyfold/__main__.py word-count SRC DEST
    python -m tallyfold word-count SRC DEST
    python -m tallyfold apply-changes TABLE CHANGES DEST [--last-id N]
    python -m tallyfold listing TABLE DEST

Paths may be local, HDFS or object-store URIs.  Every job refuses a
destination that overlaps its inputs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tallyfold.plans import jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfold", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    wc = sub.add_parser("word-count", help="count words of text files into one sorted word<TAB>count file")
    wc.add_argument("src", nargs="+", help="input folders or files (plain or .gz)")
    wc.add_argument("dest", help="output folder, replaced if present")
    wc.add_argument("--part-files", action="store_true", help="write ordered part files instead of one file")
    ap = sub.add_parser("apply-changes", help="apply a change log to a stored table, writing a new table")
    ap.add_argument("table")
    ap.add_argument("changes")
    ap.add_argument("dest", help="new folder for the table, the rejected changes and the id counter")
    ap.add_argument("--last-id", type=int, default=None, help="id counter to continue from")
    ls = sub.add_parser("listing", help="check a stored table and write its labelled listing")
    ls.add_argument("table")
    ls.add_argument("dest")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyfold {args.command}").getOrCreate()
    if args.command == "word-count":
        jobs.word_count_job(spark, args.src, args.dest, single_file=not args.part_files)
    elif args.command == "apply-changes":
        out = jobs.apply_change_log_job(spark, args.table, args.changes, args.dest, args.last_id)
        print(f"last_id={out.last_id}")
    elif args.command == "listing":
        jobs.employee_listing_job(spark, args.table, args.dest)
    return 0


if __name__ == "__main__":
    sys.exit(main())
