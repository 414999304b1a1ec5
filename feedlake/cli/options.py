"""Helpers for defining CLI commands and their shared options."""

import argparse
import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.user_code import ScriptFunction
from feedlake.sources import text_files
from feedlake.sources.scripts import load_function
from feedlake.sources.table import Table
from feedlake.streaming.batches import Schedule

ParsedArgs = argparse.Namespace
Option = Callable[[argparse.ArgumentParser], object]
CommandHandler = Callable[[SparkSession, ParsedArgs], None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand whose name and help text come from its handler function."""

    run: CommandHandler
    options: Sequence[Option]

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.run.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        """The first line of the help text."""
        return (self.run.__doc__ or "").partition("\n")[0]

    def add_to(self, parser: argparse.ArgumentParser) -> None:
        """Register the command's description, handler and options on its subparser."""
        parser.description = self.run.__doc__
        parser.set_defaults(run=self.run)
        for add_option in self.options:
            add_option(parser)


def command(*options: Option) -> Callable[[CommandHandler], Command]:
    """Return a decorator that turns a handler into a command with the given options."""
    return lambda handler: Command(handler, options)


def optional(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define an optional argument. ``kwargs`` are passed to ``add_argument``."""
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def required(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define a required argument."""
    return optional(flag, help_text, required=True, **kwargs)


def boolean_flag(flag: str, help_text: str) -> Option:
    """Define a boolean flag that takes no value."""
    return optional(flag, help_text, action="store_true")


def key_value_option(flag: str, metavar: str, help_text: str) -> Option:
    """Define a repeatable ``name=value`` option."""

    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    return optional(
        flag, help_text, metavar=metavar, type=pair, action="append", default=[]
    )


def day(text: str) -> datetime.date:
    """Parse a ``yyyy-MM-dd`` option value as a date."""
    return datetime.date.fromisoformat(text)


INPUT_FILES = required("--input", "the pattern of the text files to read")
OUTPUT_TABLE = required("--output", "the folder of the table to write")
OUTPUT_FOLDER = required("--output", "a new folder for the text files")
DEAD_LETTERS = optional(
    "--dead-letters", "the dead-letter table; by default beside the output"
)
CHECKPOINT = required("--checkpoint", "where the stream keeps its place")
INTERVAL = optional(
    "--interval", "keep the stream running, with a batch every '5 minutes', say"
)
FILES_PER_BATCH = optional(
    "--files-per-batch", "the most files that one batch takes", type=int
)
STREAMING = (
    optional(
        "--checkpoint",
        "run as a stream that reads each file once, and keep its place here",
    ),
    INTERVAL,
    FILES_PER_BATCH,
)
USER_FUNCTION = (
    optional("--scripts", "the pattern of Python files that define --function"),
    optional(
        "--function",
        "the function that rewrites or drops each record",
        default="transform",
    ),
)


def read_input_lines(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Read lines from ``--input``, as a stream if ``--checkpoint`` is set."""
    if args.checkpoint:
        return text_files.stream_lines(spark, args.input, args.files_per_batch)
    if args.interval or args.files_per_batch:
        raise SystemExit("--interval and --files-per-batch need a --checkpoint")
    return text_files.read_lines(spark, args.input)


def build_schedule(args: ParsedArgs) -> Schedule:
    """Build a schedule from the streaming options."""
    return Schedule(args.checkpoint, args.interval)


def load_user_function(spark: SparkSession, args: ParsedArgs) -> ScriptFunction | None:
    """Load ``--function`` from ``--scripts``, or return None if no scripts are specified."""
    return load_function(spark, args.scripts, args.function) if args.scripts else None


def dead_letters(spark: SparkSession, args: ParsedArgs) -> Table | None:
    """Return the dead-letter table, or None if ``--dead-letters`` is not set."""
    return Table(spark, args.dead_letters) if args.dead_letters else None


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a feedlake table, a CSV file with a header, or Parquet files."""
    if path.endswith(".csv"):
        return spark.read.csv(path, header=True)
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
