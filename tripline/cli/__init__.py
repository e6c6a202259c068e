"""Log ingestion, alerting, retention and analysis on Apache Spark."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripline.cli import analysis, streams, upkeep
from tripline.cli.options import OPTIONS, Command
from tripline.session import build_session


def build_parser() -> ArgumentParser:
    """Build an argument parser with a subcommand for every `Command` in this package."""
    parser = ArgumentParser(
        prog="tripline",
        description=__doc__,
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument("--verbose", action="store_true", help="log every micro-batch")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    members = (
        member
        for module in (streams, upkeep, analysis)
        for member in vars(module).values()
    )
    for command in (member for member in members if isinstance(member, Command)):
        subparser = subparsers.add_parser(
            command.name, help=command.help, description=command.help
        )
        subparser.set_defaults(command=command)
        for option in command.options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if args.verbose:
        logging.getLogger("tripline").setLevel(logging.INFO)
    if args.command.needs_spark:
        args.command.function(SparkSession.getActiveSession() or build_session(), args)
    else:
        args.command.function(args)
