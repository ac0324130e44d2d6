"""Profile, clean and model tables or CSV files with headers, in batch or streaming mode."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tablewright.cli import batch, streams
from tablewright.cli.arguments import BATCH_ARGUMENTS, STREAM_ARGUMENTS
from tablewright.errors import DataError
from tablewright.session import build_session

MAX_DISPLAY_ROWS = 50


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for commands, specs in (
        (batch.COMMANDS, BATCH_ARGUMENTS),
        (streams.COMMANDS, STREAM_ARGUMENTS),
    ):
        for name, (handler, arg_names) in commands.items():
            subparser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            subparser.set_defaults(run=handler)
            for arg_name in arg_names:
                subparser.add_argument(arg_name, **specs[arg_name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, print the first rows of its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args).show(MAX_DISPLAY_ROWS, truncate=40)
    except (DataError, FileNotFoundError, FileExistsError) as error:
        print(f"tablewright: {error}", file=sys.stderr)
        return 1
    return 0
