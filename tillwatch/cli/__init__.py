"""Command-line interface with one subcommand per job."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from tillwatch.cli import batch, streams
from tillwatch.cli.options import add_key_value_option
from tillwatch.session import build_session


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets `run` to a handler that takes a session and the parsed arguments."""
    parser = ArgumentParser(
        prog="tillwatch",
        description="Find suspicious mobile-money payments with Spark.",
    )
    add_key_value_option(parser, "--conf", "a Spark setting")
    parser.set_defaults(settings={})
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    batch.add_commands(subparsers)
    streams.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status. Invalid input is reported as a one-line error."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    spark = build_session(
        f"tillwatch {arguments.command}", {**arguments.settings, **dict(arguments.conf)}
    )
    try:
        arguments.run(spark, arguments)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"tillwatch {arguments.command}: {error}", file=sys.stderr)
        return 1
    return 0
