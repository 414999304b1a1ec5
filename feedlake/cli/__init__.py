"""Command-line interface. Run ``feedlake <command> --help`` for details on each job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedlake.cli import cdc, entities, loading, tables
from feedlake.session import start_session

COMMANDS = (*loading.COMMANDS, *cdc.COMMANDS, *entities.COMMANDS, *tables.COMMANDS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in COMMANDS:
        command.add_to(subparsers.add_parser(command.name, help=command.summary))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, starting a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("feedlake").setLevel(logging.INFO)
    args.run(spark or start_session(args.master), args)
