"""Load the order-book feed into its table."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.user_code import TextFunction
from feedlake.operators import conform, dead_letters, feed, user_functions
from feedlake.plans import loading
from feedlake.sources import text_files
from feedlake.sources.schema_file import FEED_SCHEMA_FILE, read_schema
from feedlake.sources.table import BatchId, Table


@dataclass(frozen=True)
class FeedLoadConfig:
    """Target table and parsing options, shared by batch and streaming feed loads."""

    table: Table
    trading_date: datetime.date
    schema_file: str = FEED_SCHEMA_FILE
    codes: DataFrame | None = None
    """Lookup table with ``code_set``, ``code`` and ``description`` columns."""
    describe: bool = True
    """Whether to look up code descriptions. Must be explicitly disabled to leave them NULL."""
    kinds: str = feed.LOADED_KINDS
    layouts: feed.Layouts | None = None
    time_of_day: bool = False
    """Whether ``date`` holds the line's timestamp rather than midnight on the trading date."""
    strict: bool = False
    """Whether an empty or malformed line fails the job rather than becoming a dead letter."""
    dead_letters: Table | None = None

    def __post_init__(self) -> None:
        if self.describe and self.codes is None:
            raise ValueError(
                "Give a table of codes, or decline descriptions with describe=False"
            )

    @property
    def descriptions(self) -> DataFrame | None:
        """The code lookup table, or None if descriptions are disabled."""
        return self.codes if self.describe else None


def load_lines(
    lines: DataFrame,
    job: FeedLoadConfig,
    *,
    append: bool = False,
    batch: BatchId | None = None
) -> None:
    """Decode lines and overwrite or append to the table, in one scan with no shuffle.

    If the input has a ``file_name`` column, it is included in the dead-letter attributes.
    """
    schema = read_schema(lines.sparkSession, job.schema_file)
    attributes_expr = (
        "map('file_name', file_name)" if "file_name" in lines.columns else "NULL"
    )
    decoded = feed.decode(
        lines, job.kinds, layouts=job.layouts, attributes=attributes_expr
    )
    records = feed.to_records(
        decoded, job.descriptions, job.trading_date, time_of_day=job.time_of_day
    )
    loading.load(
        conform.conform_columns(records, schema),
        job.table,
        schema=schema,
        replace=not append,
        strict=job.strict,
        dead_letters=job.dead_letters,
        batch=batch,
    )


def load_files(
    spark: SparkSession,
    input_pattern: str,
    job: FeedLoadConfig,
    *,
    append: bool = False
) -> None:
    """Run :func:`load_lines` on the headerless text files matching ``input_pattern``."""
    load_lines(text_files.read_lines(spark, input_pattern), job, append=append)


def load_repaired(
    dead_letter_df: DataFrame, repair: TextFunction, job: FeedLoadConfig
) -> None:
    """Apply ``repair`` to quarantined lines and append them. Failures are quarantined again."""
    repaired = user_functions.map_text(
        dead_letters.to_lines(dead_letter_df), "line", repair
    )
    load_lines(
        repaired.selectExpr("result_text AS line", "received_at"), job, append=True
    )


def export_json(
    records: DataFrame, folder: str, schema_file: str = FEED_SCHEMA_FILE
) -> None:
    """Write decoded records to a new folder as JSON lines, using the columns in ``schema_file``."""
    columns = read_schema(records.sparkSession, schema_file).names
    text_files.write_lines(records, feed.to_json_line(columns), folder)


def write_routes(lines: DataFrame, path: str) -> Table:
    """Write raw lines partitioned by ``route`` and quarantine empty lines."""
    table = Table(lines.sparkSession, path, partition_by="route")
    routed = dead_letters.quarantine(feed.wrap_with_errors(feed.route_lines(lines)))
    loading.load(routed.select("line_id", "route", "line"), table, replace=True)
    return table
