"""Command-line interface: run ``python -m edgetally COMMAND``, or spark-submit ``__main__.py``."""

import argparse
import logging
from collections.abc import Sequence

from edgetally.cli.commands import COMMANDS
from edgetally.cli.options import OPTIONS
from edgetally.plans.catalog import all_plans
from edgetally.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each entry in ``COMMANDS``, plus ``plans``."""
    parser = argparse.ArgumentParser(
        prog="edgetally", description="Analyse CDN access logs."
    )
    parser.add_argument("--verbose", action="store_true", help="log Spark's progress")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in command.options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(run=command.run, **command.presets)
    subparsers.add_parser("plans", help="List the named reports.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, plan in sorted(all_plans().items()):
            print(f"{name}: {plan.__doc__}")
        return
    spark = build_session()
    if args.verbose:
        logging.basicConfig(level=logging.INFO)
        spark.sparkContext.setLogLevel("INFO")
    args.run(spark, args)
