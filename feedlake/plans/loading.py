"""Load validated rows into a table and route rejected rows to a dead-letter table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlake.functions import times
from feedlake.functions.sql import Sql
from feedlake.operators import conform, envelopes, json_rows
from feedlake.operators.cdc import INGEST_DATE
from feedlake.operators.frames import Split, with_columns
from feedlake.sources import text_files
from feedlake.sources.schema_file import DEAD_LETTER_SCHEMA_FILE, read_schema
from feedlake.sources.table import BatchId, Table

DEAD_LETTER_SUFFIX = "_error_records"


def dead_letter_table(
    output_table: Table, path: str | None = None, suffix: str = DEAD_LETTER_SUFFIX
) -> Table:
    """Return the dead-letter table at ``path``, defaulting to the output path plus ``suffix``."""
    return Table(output_table.spark, path or output_table.path + suffix)


def append_dead_letters(
    letters: DataFrame | None,
    table: Table,
    batch: BatchId | None = None,
    schema_file: str = DEAD_LETTER_SCHEMA_FILE,
) -> None:
    """Append dead letters to ``table``, creating it from the schema file if it does not exist."""
    if table.version().has(batch):
        return
    schema = table.version().schema or read_schema(table.spark, schema_file)
    if letters is None:
        table.create(schema)
    else:
        conformed = conform.conform_to_schema(letters, schema).or_raise()
        table.commit(table.write(conformed, schema), batch=batch)


def load(
    split: Split,
    table: Table,
    *,
    schema: StructType | None = None,
    replace: bool = False,
    strict: bool = False,
    dead_letters: Table | None = None,
    batch: BatchId | None = None,
) -> None:
    """Write valid rows to ``table`` and failed rows to its dead-letter table in one pass.

    With ``strict``, a failed row fails the job instead. The table is committed last and atomically,
    so an interrupted job leaves it unchanged.
    """
    if table.version().has(batch):
        return
    staged_load = table.write(split.or_raise() if strict else split, schema)
    if not strict:
        append_dead_letters(
            staged_load.failed, dead_letters or dead_letter_table(table), batch
        )
    table.commit(staged_load, replace=replace, batch=batch)


def append_split(split: Split, output_table: Table, error_table: Table) -> None:
    """Append valid rows and failure records of any schema to separate tables in one pass."""
    staged_load = output_table.write(split)
    if staged_load.failed is None:
        error_table.create(split.failed.schema)
    else:
        error_table.append(staged_load.failed)
    output_table.commit(staged_load)


def load_json(
    spark: SparkSession,
    input_pattern: str,
    schema_file: str,
    output_table: Table,
    *,
    strict: bool = False,
    dead_letters: Table | None = None,
) -> None:
    """Overwrite a table with records from JSON lines files, using the schema in ``schema_file``.

    A line is rejected if it is not a valid JSON row, lacks a required field or fails type
    conversion. Fields not in the schema are ignored.
    """
    schema = read_schema(spark, schema_file)
    lines = envelopes.wrap(
        text_files.read_lines(spark, input_pattern), "line", "received_at"
    )
    conformed = conform.conform_fields(json_rows.parse(lines), schema)
    load(
        conformed,
        output_table,
        schema=schema,
        replace=True,
        strict=strict,
        dead_letters=dead_letters,
    )


def append_by_day(
    df: DataFrame, table: Table, ingested_at: Sql = "current_timestamp()"
) -> None:
    """Add the UTC ingestion date and append the rows to a table partitioned by that date."""
    if table.version().partition_by != INGEST_DATE:
        raise ValueError(f"{table.path} is not partitioned by {INGEST_DATE}")
    table.append(with_columns(df, {INGEST_DATE: times.utc_date(ingested_at)}))
