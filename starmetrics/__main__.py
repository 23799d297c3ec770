"""Command line: run a named job over a folder of star-schema tables.

    python -m starmetrics list
    python -m starmetrics run pcp_continuity_by_region /data/star --show 20
    python -m starmetrics run provider_performance /data/star -p min_encounters=500 --output /out/pp
    python -m starmetrics run verify_conformed_facilities /data/star

A job that raises ends the process with a non-zero status; so does a
verification that finds problems, unless ``-p fail=false`` is given.
"""

from __future__ import annotations

import argparse
import ast
import sys

from starmetrics.jobs import JOBS
from starmetrics.session import build_session


def _value(text: str):
    lowered = text.lower()
    if lowered in ("true", "false"):
        return lowered == "true"
    if lowered in ("none", "null"):
        return None
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmetrics", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding <table>.parquet files")
    run.add_argument("-p", "--param", action="append", default=[], help="job parameter name=value")
    run.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    run.add_argument("--shared-dir", default=None, help="folder for job state that driver and executors share")
    run.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    run.add_argument("--output", default=None, help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0

    params = dict(p.split("=", 1) for p in args.param)
    if args.job == "verify_conformed_facilities":
        params.setdefault("fail", "true")       # a failed verification fails the run
    spark = build_session(master=args.master, conf={"spark.checkpoint.dir": args.shared_dir} if args.shared_dir else None)
    try:
        df = JOBS[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
        if args.output:
            df.write.mode("errorifexists").format(args.format).option("header", True).save(args.output)
        else:
            df.show(args.show, truncate=False)
    except Exception as err:
        print(f"{args.job} failed: {err}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
