"""Command-line entry: run a file-to-file job, exiting non-zero on any failure.

    python -m linetally word-count INPUT OUTPUT [--single-file]
    python -m linetally flow-totals INPUT OUTPUT

INPUT is a file, folder or glob; OUTPUT must not exist yet.  Malformed traffic
lines go to the table OUTPUT/_quarantine.
"""

from __future__ import annotations

import argparse
import sys

from linetally.plans.jobs import flow_totals_file_job, word_count_job
from linetally.session import build_session


def parse_args(argv: list[str]) -> argparse.Namespace:
    """Parse the job name and its paths."""
    parser = argparse.ArgumentParser(prog="linetally", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    words = jobs.add_parser("word-count", help="count tokens into word<TAB>count lines")
    words.add_argument("input")
    words.add_argument("output")
    words.add_argument("--single-file", action="store_true",
                       help="write one part file (only for outputs one task can sort)")
    flows = jobs.add_parser("flow-totals", help="total byte fields per phone of traffic logs")
    flows.add_argument("input")
    flows.add_argument("output")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run the named job; any failure propagates and exits non-zero."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(app_name=f"linetally-{args.job}")
    if args.job == "word-count":
        word_count_job(spark, args.input, args.output, single_file=args.single_file)
    else:
        flow_totals_file_job(spark, args.input, args.output)
    return 0
