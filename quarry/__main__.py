"""Run one named job over a folder of Parquet or CSV tables and write its result as Parquet.

Usage: ``python -m quarry <job> <source_dir> <output_dir> [--set lo=100 --set hi=500]``, or
``python -m quarry --list``.
"""

from __future__ import annotations

import argparse
import ast

from quarry.catalog import jobs
from quarry.session import build_session


def parameter(text: str) -> tuple[str, object]:
    """``name=value`` with a Python literal as value; anything else is text."""
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__)
    parser.add_argument("job", nargs="?", help="name of the job to run")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet or <table>.csv inputs")
    parser.add_argument("output_dir", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--set", action="append", default=[], type=parameter, metavar="NAME=VALUE",
                        help="a parameter of the job, such as lo and hi for a range of battle counts")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(registry))
        return
    if not (args.source_dir and args.output_dir):
        parser.error("give a source folder and an output folder")
    spark = build_session(f"quarry-{args.job}")
    registry[args.job](spark, args.source_dir, **dict(args.set)).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
