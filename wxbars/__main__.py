"""Run one report or job over a folder of raw tables and write its result.

    python -m wxbars build_feature_table /data/tables /data/out/features
    python -m wxbars describe_numeric /data/tables /data/out/describe --format csv
    python -m wxbars --list

The job name is any function of `wxbars.plans.runs`; the result is written
with overwrite, as Parquet unless `--format csv` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wxbars.plans import runs
from wxbars.session import build_session


def jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(runs, inspect.isfunction)
            if fn.__module__ == runs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters) == ["spark", "folder"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wxbars", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder with the raw Parquet tables")
    parser.add_argument("output", nargs="?", help="output folder (overwritten)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints and scratch tables "
                             "(otherwise the session's spark.checkpoint.dir)")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, f"wxbars-{args.job}", conf)
    result = available[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
