"""Run one job from the command line and store its result.

    python -m terrastat JOB DATA_DIR --out PATH [--format parquet|csv] [--master local[8]]
    python -m terrastat --list

The result is written to PATH (replaced if present); CSV output has a header.
"""

from __future__ import annotations

import argparse
import sys

from terrastat.plans import (addresses, age, areas, indicators, panel, population, residence, revisions, schools,
                             spatial, territory)
from terrastat.session import build_session

_MODULES = (territory, population, panel, age, schools, spatial, areas, revisions, residence, addresses, indicators)


def jobs() -> dict:
    """Every job of the plan modules by name."""
    return {fn.__name__: fn for module in _MODULES for fn in module.JOBS}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m terrastat", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.data_dir and args.out):
        parser.error("JOB, DATA_DIR and --out are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
