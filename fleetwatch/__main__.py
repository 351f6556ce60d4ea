"""Run one named job over a folder of input tables.

    python -m fleetwatch JOB TABLES_FOLDER [--out PATH] [--master local[8]]

The job is any ``(spark, folder)`` function of ``fleetwatch.plans``, such as
``fleet_report``, ``violation_counts`` or ``ingest_telemetry``.  With
``--out`` the result is written there as Parquet (the folder must not exist
yet); without it the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from fleetwatch.plans import delimited, history, images, messages, streams, telemetry
from fleetwatch.session import build_session

_MODULES = (telemetry, history, images, delimited, streams, messages)


def find_job(name: str):
    """The public ``(spark, folder)`` job called ``name`` in the plans modules."""
    for module in _MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleetwatch", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master)
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
