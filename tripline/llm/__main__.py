"""Run a corpus job on a data directory and save its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripline.llm.queries import JOBS
from tripline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected job."""
    parser = ArgumentParser(prog="tripline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(job.__name__, help=summary)
        subparser.add_argument(
            "--data", required=True, help="folder with the corpus tables"
        )
        subparser.add_argument(
            "--save", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.save)


if __name__ == "__main__":
    main()
