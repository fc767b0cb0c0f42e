"""Command line: run one named report and export it as CSV into a stamped folder.

    python -m cardroom.cli --scope EVENT --job get_players_with_most_events -a CALL \\
        --inputfiles events.json players.json --exportpath ./export/

The session comes from spark-submit (or a local default when run directly).
"""

from __future__ import annotations

import argparse
import sys

from cardroom.jobs import REPORT_JOBS, run_report


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cardroom", description="Run a card-game activity report.")
    parser.add_argument("--scope", "-s", required=True, help="EVENT or GAME (any case)")
    parser.add_argument("--job", "-j", help="report job name within the scope")
    parser.add_argument("--arguments", "-a", nargs="*", default=[], help="job arguments")
    parser.add_argument("--inputfiles", "-files", nargs="*", default=[],
                        help="inputs: the scope's own table first, then others (players for the players report)")
    parser.add_argument("--exportpath", "-ep", help="export path; a trailing slash writes inside it")
    parser.add_argument("--format", default="json", choices=("json", "parquet"), help="input format")
    parser.add_argument("--listjobs", "-l", action="store_true", help="list the jobs of the scope")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    scope = str(args.scope).upper()
    if args.listjobs:
        if scope not in REPORT_JOBS:
            raise ValueError(f"unknown scope {args.scope!r}; use one of {', '.join(REPORT_JOBS)}")
        print(f"Scope: {scope} Jobs: {', '.join(REPORT_JOBS[scope])}")
        if not args.job:
            return 0
    if not args.job:
        raise ValueError("give a job name, or --listjobs")
    if not args.exportpath:
        raise ValueError("give an export path")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cardroom-{args.job}").getOrCreate()
    folder = run_report(spark, scope, args.job, args.inputfiles, args.exportpath, args.arguments, args.format)
    print(folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
