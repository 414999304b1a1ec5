"""Commands for inspecting and maintaining tables and running the built-in queries."""

from pyspark.sql import SparkSession

from feedlake.cli.options import OUTPUT_FOLDER, ParsedArgs, command, optional, required
from feedlake.operators import dead_letters
from feedlake.queries.catalog import QUERIES
from feedlake.sources.table import Table
from feedlake.sources.text_files import write_lines

_TABLE_OPTION = required("--table", "the folder of the table")


@command(
    _TABLE_OPTION, optional("--rows", "how many rows to print", type=int, default=20)
)
def show(spark: SparkSession, given: ParsedArgs) -> None:
    """Print a table's schema and its first rows."""
    df = Table(spark, given.table).read()
    df.printSchema()
    df.show(given.rows)


@command(_TABLE_OPTION)
def compact(spark: SparkSession, given: ParsedArgs) -> None:
    """Compact a table's data files and print the directories it no longer references."""
    table = Table(spark, given.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


@command(required("--table", "the dead-letter table"), OUTPUT_FOLDER)
def export_dead_letters(spark: SparkSession, given: ParsedArgs) -> None:
    """Export rejected lines in their original form so they can be fixed and reloaded."""
    write_lines(
        dead_letters.to_lines(Table(spark, given.table).read()), "line", given.output
    )


@command(
    required("--name", "one of %(choices)s", choices=QUERIES, metavar="NAME"),
    required("--data", "the folder of the raw tables"),
    optional(
        "--output", "a table to store the result in, instead of printing its first rows"
    ),
)
def query(spark: SparkSession, given: ParsedArgs) -> None:
    """Run one of the built-in queries."""
    result_df = QUERIES[given.name](spark, given.data)
    if given.output:
        Table(spark, given.output).replace(result_df)
    else:
        result_df.show()


COMMANDS = (show, compact, export_dead_letters, query)
