"""Process raw CDC messages from a message bus. Two JSON payload fields identify the source table.

Each operator takes rows with ``message_id``, ``publish_time`` and a binary ``payload``.
"""

from pyspark.sql import DataFrame

from feedlake.functions import conversions, json_text, times
from feedlake.functions.sql import alias_columns, is_in, literal
from feedlake.functions.templates import fill_from_strings
from feedlake.operators import envelopes, json_rows
from feedlake.operators.cdc import MergeRules
from feedlake.operators.frames import aggregate, with_columns

MESSAGE_SCHEMA = (
    "message_id BIGINT, publish_time TIMESTAMP_LTZ, payload BINARY, attributes STRING"
)
SCHEMA_FIELD = "_metadata_schema"
TABLE_FIELD = "_metadata_table"
SOURCE_COLUMNS = ("source_schema", "source_table")


def wrap(messages: DataFrame) -> DataFrame:
    """Wrap messages in envelopes, parsing the ``attributes`` JSON object into a map."""
    parsed = json_rows.with_fields(messages, "attributes", name="attributes")
    return envelopes.wrap(parsed, "payload", "publish_time", "attributes")


def with_source(messages: DataFrame) -> DataFrame:
    """Parse messages and add ``source_schema`` and ``source_table``; drop rows missing either."""
    parsed = json_rows.with_fields(messages, "string(payload)")
    source_exprs = dict(
        zip(
            SOURCE_COLUMNS,
            map(json_rows.field, (SCHEMA_FIELD, TABLE_FIELD)),
            strict=True,
        )
    )
    return with_columns(parsed, source_exprs).where(
        "source_schema != '' AND source_table != ''"
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    return messages.select("message_id", "publish_time", "payload").distinct()


def merge_requests(
    messages: DataFrame,
    staging_template: str,
    replica_template: str,
    rules: MergeRules = MergeRules(),
) -> DataFrame:
    """Build a merge request per parseable message. Templates may reference any string field."""
    parsed = json_rows.with_document(messages, "string(payload)").where(
        "document IS NOT NULL"
    )
    request_exprs = {
        "staging_table": fill_from_strings(staging_template, "members"),
        "replica_table": fill_from_strings(replica_template, "members"),
        "all_fields": "array_join(sort_array(map_keys(members)), ',')",
        "key_fields": literal(",".join(rules.keys)),
        "timestamp_field": literal(rules.time_column),
        "deleted_field": literal(rules.deleted_column),
    }
    with_members = with_columns(parsed, {"members": json_text.field_values("document")})
    return with_members.selectExpr("message_id", *alias_columns(request_exprs))


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report when each source's fields were first and last seen with each JSON type.

    ``mixed_types`` flags fields that have had more than one non-null type.
    """
    field_types = (
        json_rows.with_field_types(
            with_source(_deduplicate_messages(messages)), "string(payload)"
        )
        .selectExpr(
            *SOURCE_COLUMNS,
            "publish_time",
            "explode(field_types) AS (field_name, json_type)",
        )
        .where(f"NOT {is_in('field_name', [SCHEMA_FIELD, TABLE_FIELD])}")
    )
    type_stats = aggregate(
        field_types,
        [*SOURCE_COLUMNS, "field_name", "json_type"],
        {
            "message_count": "count(*)",
            "first_seen": "min(publish_time)",
            "last_seen": "max(publish_time)",
        },
    )
    # Each window partition has at most six rows, one per JSON type.
    window = "OVER (PARTITION BY source_schema, source_table, field_name)"
    return type_stats.selectExpr(
        "*", f"count_if(json_type != 'null') {window} > 1 AS mixed_types"
    )


def approx_replication_lag(
    messages: DataFrame, rules: MergeRules = MergeRules(), accuracy: int = 1000
) -> DataFrame:
    """Estimate the lag from source change to publication, per source table and UTC day.

    The median and 95th percentile are observed lags with a rank error of at most ``1 / accuracy``.
    """
    changed_at = conversions.to_timestamp(json_rows.field(rules.time_column))
    lags = with_source(messages).selectExpr(
        *SOURCE_COLUMNS,
        "message_id",
        f"{times.utc_date('publish_time')} AS publish_date",
        f"unix_micros(publish_time) - unix_micros({changed_at}) AS lag",
    )
    quantiles = f"percentile_approx(lag, array(0.5, 0.95), {accuracy})"
    return aggregate(
        lags.distinct().where("lag IS NOT NULL"),
        [*SOURCE_COLUMNS, "publish_date"],
        {
            "message_count": "count(*)",
            "max_micros": "max(lag)",
            "p50_micros": f"{quantiles}[0]",
            "p95_micros": f"{quantiles}[1]",
        },
    )
