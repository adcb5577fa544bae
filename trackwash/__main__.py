"""Run one job over a folder of tables and write its result.

    python -m trackwash cleanse_events /data/tables /data/out/cleansed
    python -m trackwash --list
"""

from __future__ import annotations

import argparse
import sys

from trackwash.plans import (
    audits,
    cleanse,
    configured_sql,
    enrich,
    flow,
    functions_jobs,
    identity,
    outcomes,
    outputs,
    region_refresh,
    reports,
    rule_jobs,
    tables,
)


def jobs() -> dict:
    out = {}
    for module in (
        audits, cleanse, configured_sql, enrich, flow, functions_jobs, identity, outcomes, outputs, region_refresh, reports, rule_jobs,
        tables,
    ):
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_") and callable(getattr(module, name)):
                out[name.removesuffix("_job")] = getattr(module, name)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trackwash", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, ...)")
    parser.add_argument(
        "--mode", default="errorifexists", choices=["errorifexists", "append", "ignore"],
        help="what to do when the output exists (it is never overwritten)",
    )
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder or not args.output:
        parser.error("give a known job, an input folder and an output path")
    from trackwash.session import build_session

    spark = build_session(f"trackwash-{args.job}", master=args.master)
    available[args.job](spark, args.folder).write.mode(args.mode).format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
