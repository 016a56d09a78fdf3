"""Run one job over a folder of tables and write its result.

    python -m lectern JOB --input DIR --output DIR [--format parquet|csv|json|text]
    python -m lectern --input DIR --output DIR      (the numeric summary)
    python -m lectern FILE_JOB --input PATH [PATH ...] --output DIR
    python -m lectern --list

File jobs read plain text files; --list names the paths they need, in order.
"""

from __future__ import annotations

import argparse
import sys

from lectern.jobs import FILE_JOBS, JOBS
from lectern.session import build_session

# The job run when none is named: the one-row summary of the numbers table.
DEFAULT_JOB = "numeric_summary"


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lectern", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--input", nargs="+",
                        help="folder with one Parquet file per table, or the paths of a file job")
    parser.add_argument("--output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "text"],
                        help="text writes the last column, one line per row (report jobs)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if not args.job and args.input and args.output:
        args.job = DEFAULT_JOB
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        for name, (fn, paths) in FILE_JOBS.items():
            print(f"{name} --input {' '.join(paths)}: {' '.join(fn.__doc__.split())}")
        return 0
    job, paths = FILE_JOBS.get(args.job) or (JOBS.get(args.job), ["DIR"])
    if not job or not args.input or not args.output:
        parser.error("give a known job, --input and --output")
    if len(args.input) != len(paths):
        parser.error(f"{args.job} needs --input {' '.join(paths)}")
    spark = build_session(args.master, app_name=f"lectern-{args.job}")
    result = job(spark, *args.input)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    elif args.format == "text":
        result.select(result.columns[-1]).write.mode("overwrite").text(args.output)
    else:
        getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
