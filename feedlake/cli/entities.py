"""Commands that load, modify and export an entity store."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.cli import options
from feedlake.cli.options import ParsedArgs, command, optional, required, boolean_flag
from feedlake.operators.entities import normalise_store
from feedlake.operators.entity_conversion import rows_to_entities
from feedlake.plans import entities
from feedlake.plans.entities import EntityStore
from feedlake.sources.table import Table
from feedlake.sources.text_files import read_lines

_STORE_WRITE_OPTIONS = (
    required("--store", "the folder of the table of entities"),
    optional("--errors", "the folder of the error log; by default beside the store"),
)
_SELECTION_OPTIONS = (
    required("--store", "the table of entities"),
    optional(
        "--namespace", "the namespace to read; by default the empty one", default=""
    ),
    optional(
        "--where",
        "a Spark SQL condition on the properties, the variant column 'document'",
    ),
)


def _open_store(spark: SparkSession, given: ParsedArgs) -> EntityStore:
    return EntityStore(Table(spark, given.store), error_path=given.errors)


def _stored(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    return normalise_store(options.read_rows(spark, given.store))


@command(
    required("--query", "the Spark SQL query whose rows become entities"),
    options.key_value_option(
        "--view", "NAME=PATH", "a table for the query to read under that name"
    ),
    required("--kind", "the kind of the entities"),
    required("--key-column", "the column that names each entity"),
    optional("--namespace", "their namespace; by default the empty one", default=""),
    *_STORE_WRITE_OPTIONS,
)
def query_to_entities(spark: SparkSession, given: ParsedArgs) -> None:
    """Upsert the results of a SQL query as entities, logging rows that fail conversion."""
    for name, path in given.view:
        options.read_rows(spark, path).createOrReplaceTempView(name)
    result_df = spark.sql(given.query)
    entities_df = rows_to_entities(
        result_df, given.kind, given.key_column, given.namespace
    )
    entities.upsert(_open_store(spark, given), entities_df)


@command(
    options.INPUT_FILES,
    *_STORE_WRITE_OPTIONS,
    boolean_flag(
        "--strict", "fail at a line that is no JSON row instead of quarantining it"
    ),
)
def import_entities(spark: SparkSession, given: ParsedArgs) -> None:
    """Import entities from JSON lines, rejecting all lines that share a duplicate key."""
    lines_df = read_lines(spark, given.input)
    entities.import_lines(_open_store(spark, given), lines_df, strict=given.strict)


@command(
    options.INPUT_FILES,
    *_STORE_WRITE_OPTIONS,
    boolean_flag(
        "--cascade", "also delete everything that is stored below a listed key"
    ),
)
def delete_entities(spark: SparkSession, given: ParsedArgs) -> None:
    """Delete the entities whose keys appear in JSON lines."""
    delete_fn = entities.delete_cascade if given.cascade else entities.delete_listed
    delete_fn(_open_store(spark, given), read_lines(spark, given.input))


@command(
    *_SELECTION_OPTIONS,
    optional("--kind", "the kind to export; by default all"),
    optional("--project", "the project to write into the keys", default=""),
    options.OUTPUT_FOLDER,
)
def export_entities(spark: SparkSession, given: ParsedArgs) -> None:
    """Export the selected entities of one namespace as JSON lines."""
    filters = (given.namespace, given.kind, given.where)
    entities.export(_stored(spark, given), given.output, given.project, *filters)


@command(*_SELECTION_OPTIONS, options.OUTPUT_FOLDER)
def count_schemas(spark: SparkSession, given: ParsedArgs) -> None:
    """Count the selected entities by their nested schema."""
    entities_df = _stored(spark, given)
    entities.export_schema_census(
        entities_df, given.output, given.namespace, given.where
    )


COMMANDS = (
    query_to_entities,
    import_entities,
    delete_entities,
    export_entities,
    count_schemas,
)
