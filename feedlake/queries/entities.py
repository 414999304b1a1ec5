"""Queries to load, update, export and profile the account, portfolio and holding entity store."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from feedlake.functions import entity_keys
from feedlake.functions.entity_values import array_length, property_value
from feedlake.functions.sql import Sql, literal
from feedlake.operators import entities, entity_conversion, entity_links, entity_shapes
from feedlake.operators.entities import PATH_TEXT, PROPERTY_NAMES
from feedlake.operators.frames import FAILURE, Split
from feedlake.plans import entities as jobs
from feedlake.plans import loading
from feedlake.plans.entities import EntityStore
from feedlake.queries import inputs
from feedlake.sources import text_files
from feedlake.sources.scripts import load_function
from feedlake.sources.workspace import materialize, new_work_folder, scratch_folder

_PROJECT = "ledger-prod"
_CREATED_TEXT = property_value("created", StringType(), "timestampValue")
_DISPLAY_NAME = property_value("display_name", StringType(), "stringValue")


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.normalise_store(
        inputs.read_repartitioned(spark, data_dir, "entity_store")
    )


def _create_store(spark: SparkSession, data_dir: str) -> EntityStore:
    initial_df = inputs.read_repartitioned(spark, data_dir, "entity_store")
    return EntityStore(inputs.new_table(spark, "entities"), initial_df)


def _read_import_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.from_json_lines(
        inputs.read_repartitioned(spark, data_dir, "entity_lines")
    )


def _read_store_contents(store: EntityStore, **columns: Sql) -> DataFrame:
    parsed_df = entities.with_document(store.read())
    return entities.flatten(parsed_df, {"property_names": PROPERTY_NAMES} | columns)


def _convert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles_df = inputs.account_profiles(spark, data_dir)
    return entity_conversion.rows_to_entities(
        profiles_df, "Account", "login", "retail", keep=["account_id"]
    )


def _conversion_report(converted_df: DataFrame) -> DataFrame:
    return converted_df.selectExpr(
        "account_id",
        f"{PATH_TEXT} AS path_text",
        f"if(cause IS NULL, {entities.to_json_line()}, NULL) AS entity_json",
        "unindexed_count",
        "cause",
    )


def _rejection_report(split: Split, id_column: str) -> DataFrame:
    error_expr = f"{FAILURE}.message AS error"
    return split.rows.selectExpr(
        id_column, "namespace_id", f"{PATH_TEXT} AS path_text", error_expr
    )


def typed_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type-tagged property value for each cell of the account table."""
    profiles_df = inputs.account_profiles(spark, data_dir)
    return entity_conversion.typed_properties(profiles_df, "account_id")


def validate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the account table as a candidate entity key."""
    return entity_conversion.profile_key_candidates(
        inputs.account_profiles(spark, data_dir)
    )


def rows_to_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each account to an entity keyed by login, or report why conversion failed."""
    return _conversion_report(_convert_accounts(spark, data_dir))


def query_to_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accounts selected by a SQL query as entities and log conversion failures."""
    view_name = f"account_profiles_{uuid.uuid4().hex}"
    inputs.account_profiles(spark, data_dir).createTempView(view_name)
    try:
        converted_df = jobs.query_to_entities(
            spark,
            query=f"SELECT * FROM {view_name} WHERE active IS NOT FALSE",
            kind="Account",
            key_column="login",
            namespace="retail",
            output=inputs.new_table(spark, "accounts"),
            error_path=new_work_folder(spark, "errors"),
            keep=("account_id",),
        )
    finally:
        spark.catalog.dropTempView(view_name)
    return _conversion_report(converted_df)


def reject_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts with a missing entity key."""
    return _rejection_report(
        entities.reject_missing_keys(_convert_accounts(spark, data_dir)), "account_id"
    )


def reject_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every import line that shares its key with another line."""
    entities_df = materialize(json_to_entities(spark, data_dir))
    return _rejection_report(entities.reject_duplicate_keys(entities_df), "line_id")


def json_to_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse import lines with a complete key into entities, dropping the project ID."""
    import_df = _read_import_entities(spark, data_dir)
    return import_df.where("key_error IS NULL").select(
        "line_id", *entities.STORE_COLUMNS
    )


def json_to_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the full key, including the project ID, from each purge line with a valid key."""
    purge_df = entities.from_json_lines(
        inputs.read_repartitioned(spark, data_dir, "purge_lines")
    )
    return purge_df.where("key_error IS NULL").select(
        "line_id", *entities.KEY_WITH_PROJECT
    )


def entities_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each stored entity as a JSON line."""
    json_expr = entities.to_json_line(literal(_PROJECT))
    return entities.flatten(
        entities.select(_stored(spark, data_dir)), {"entity_json": json_expr}
    )


def entity_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split import lines into valid entities and those with a missing or duplicate key."""
    valid_table = inputs.new_table(spark, "good")
    rejected_table = inputs.new_table(spark, "rejected")
    with scratch_folder(spark, "keys") as scratch_dir:
        import_df = materialize(
            entities.clear_keyed_lines(_read_import_entities(spark, data_dir)),
            scratch_dir,
        )
        loading.append_split(
            entities.check_keys(import_df, scratch_dir), valid_table, rejected_table
        )
    combined_df = valid_table.read().unionByName(
        rejected_table.read(), allowMissingColumns=True
    )
    return combined_df.selectExpr(
        "line_id", "project_id", "namespace_id", f"{PATH_TEXT} AS path_text", "verdict"
    )


def entity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account table into the store, replacing entities with matching keys."""
    store = _create_store(spark, data_dir)
    jobs.upsert(store, _convert_accounts(spark, data_dir))
    account_id = property_value("account_id", LongType(), "integerValue")
    return _read_store_contents(
        store, display_name=_DISPLAY_NAME, account_id=account_id
    )


def entity_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import JSON Lines files into the store."""
    store = _create_store(spark, data_dir)
    file_pattern = inputs.write_as_text_files(spark, data_dir, "entity_lines")
    jobs.import_lines(store, text_files.read_lines(spark, file_pattern))
    return _read_store_contents(store, created=_CREATED_TEXT, properties="properties")


def entity_import_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the import and report the action it would take for each key."""
    import_df = _read_import_entities(spark, data_dir)
    return entities.preview_import(_stored(spark, data_dir), import_df).selectExpr(
        "namespace_id", f"{PATH_TEXT} AS path_text", "* EXCEPT (namespace_id, key_path)"
    )


def entity_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the entities listed in JSON Lines files and return the remaining entities."""
    store = _create_store(spark, data_dir)
    file_pattern = inputs.write_as_text_files(spark, data_dir, "purge_lines")
    jobs.delete_listed(store, text_files.read_lines(spark, file_pattern))
    return _read_store_contents(store)


def entity_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the listed entities and their descendants, and return the deleted entities."""
    lines_df = inputs.read_repartitioned(spark, data_dir, "purge_lines")
    deleted_df = jobs.delete_cascade(_create_store(spark, data_dir), lines_df)
    listed_path = entity_keys.path_text("listed_key_path")
    return entities.flatten(
        deleted_df, {"listed_path": listed_path, "steps_below": "steps_below"}
    )


def entity_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate entities from the default namespace to 'retail', excluding inactive ones."""
    store = _create_store(spark, data_dir)
    transform_fn = load_function(spark, inputs.SCRIPTS, "move_to_retail")
    jobs.migrate(store, "", transform_fn, new_work_folder(spark, "export"))
    return _read_store_contents(store, created=_CREATED_TEXT)


def entity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export retail holdings of at least 1,000 shares as JSON Lines and read them back."""
    shares = property_value("shares", LongType(), "integerValue")
    stored_df = _stored(spark, data_dir)
    prefix = new_work_folder(spark, "export")
    jobs.export(
        stored_df, prefix, _PROJECT, "retail", "Holding", where=f"{shares} >= 1000"
    )
    exported_df = entities.from_json_lines(text_files.read_lines(spark, prefix))
    return entities.with_document(exported_df).selectExpr(
        f"{PATH_TEXT} AS path_text",
        f"{shares} AS shares",
        f"{PROPERTY_NAMES} AS property_names",
        f"{entity_keys.to_key_json(*entities.KEY_WITH_PROJECT)} AS key_json",
        "line AS entity_json",
    )


def entity_export_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 'pro' namespace and every entity it transitively depends on."""
    prefix = new_work_folder(spark, "export")
    closure_df = jobs.export_closure(_stored(spark, data_dir), prefix, _PROJECT, "pro")
    return entities.flatten(closure_df, {"hops": "hops"})


def entities_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accounts from all namespaces into a typed table for analysis."""
    columns = {
        "display_name": _DISPLAY_NAME,
        "active": property_value("active", BooleanType(), "booleanValue"),
        "tier": property_value("tier", LongType(), "integerValue", "stringValue"),
        "balance": property_value(
            "balance", DoubleType(), "doubleValue", "integerValue"
        ),
        "created": property_value("created", TimestampType(), "timestampValue"),
        "town": property_value(["home", "town"], StringType(), "stringValue"),
        "tag_count": array_length("tags"),
    }
    accounts_df = entities.select(_stored(spark, data_dir), kind="Account")
    table = inputs.new_table(spark, "accounts")
    table.replace(entities.flatten(accounts_df, columns))
    return table.read()


def schema_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested schema signature of each stored entity."""
    signatures_df = entity_shapes.with_signature(
        entities.select(_stored(spark, data_dir))
    )
    return entities.flatten(signatures_df, {"schema": "schema"})


def schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retail entities by schema, write the counts as JSON Lines and read them back."""
    prefix = new_work_folder(spark, "census")
    jobs.export_schema_census(_stored(spark, data_dir), prefix, "retail")
    return spark.read.schema("schema STRING, count BIGINT").json(prefix)


def entity_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nested properties and their value types for each entity kind."""
    return entity_shapes.property_profile(entities.select(_stored(spark, data_dir)))


def entity_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with a missing parent or a dangling key reference."""
    return entity_links.find_broken_links(_stored(spark, data_dir)).selectExpr(
        "source.namespace_id",
        f"{entity_keys.path_text('source.key_path')} AS path_text",
        "link_type",
        "target.namespace_id AS target_namespace",
        f"{entity_keys.path_text('target.key_path')} AS target_path",
        "link_count",
    )


def entity_reference_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's referral chain to its root and flag cycles."""
    roots_df = entity_links.resolve_pointer_roots(
        _stored(spark, data_dir), "referred_by"
    )
    columns = {
        "root_namespace": "root.namespace_id",
        "root_path": entity_keys.path_text("root.key_path"),
        "hops": "hops",
        "endless": "root IS NULL",
    }
    return entities.flatten(
        roots_df.where(f"{entity_keys.kind('key_path')} = 'Account'"), columns
    )
