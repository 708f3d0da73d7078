"""Run one job from the command line.

    python -m opsledger list
    python -m opsledger <job> <folder> [--show N] [--out PATH] [--master URL]

``folder`` holds the raw tables as ``<table>.parquet``. Without ``--out`` the
first ``N`` rows are printed; with it the result is written there as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from opsledger.jobs import registry
from opsledger.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="opsledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing")
    parser.add_argument("--master", default="local[*]", help="Spark master URL")
    parser.add_argument("--checkpoint-dir", help="shared folder if the cluster names none")
    args = parser.parse_args(argv)
    jobs = registry()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
