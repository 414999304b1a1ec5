"""Infer and profile entity schemas. Entities are self-describing, so this requires a scan.

The operators take parsed entities. The aggregating ones first group by structure (``outline``) on
the JVM, so the Python traversal runs once per distinct structure instead of once per entity.
Entities that may exceed the document depth limit are grouped by their raw properties instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from feedlake.functions import entity_keys, entity_trees, json_text
from feedlake.functions.arrow import map_values
from feedlake.functions.json_scanner import MAX_DOCUMENT_DEPTH
from feedlake.operators.frames import aggregate, with_columns

_STRUCTURE_KEY = f"""if(
    document IS NULL OR {json_text.may_exceed_depth("properties", MAX_DOCUMENT_DEPTH - 1)},
    properties,
    {json_text.structure_signature("document")})"""
_VALUE_COUNTS = ArrayType(
    StructType()
    .add("property_path", StringType())
    .add("tag", StringType())
    .add("each_has", LongType())
    .add("each_has_unindexed", LongType())
)


def _count_by_structure(parsed_df: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    keyed_df = with_columns(parsed_df, {"outline": _STRUCTURE_KEY})
    return aggregate(keyed_df, [*also_by, "outline"], {"entities": "count(*)"})


def with_signature(parsed_df: DataFrame) -> DataFrame:
    """Add a ``schema`` column: the properties with each value replaced by its type name.

    Arrays list the distinct schemas of their elements.
    """
    signature = map_values(entity_trees.signature, "properties", StringType())
    return parsed_df.withColumn("schema", signature)


def schema_census(parsed_df: DataFrame) -> DataFrame:
    """Return the ``count`` of entities for each distinct ``schema``."""
    signature = map_values(entity_trees.signature, "outline", StringType())
    schemas_df = _count_by_structure(parsed_df).withColumn("schema", signature)
    return aggregate(schemas_df, ["schema"], {"count": "sum(entities)"})


def property_profile(parsed_df: DataFrame) -> DataFrame:
    """Count values and entities by kind, nested property path and type tag.

    Paths separate names with ``.`` and use ``[]`` for array elements.
    """
    with_kind_df = with_columns(
        parsed_df, {"entity_kind": entity_keys.kind("key_path")}
    )
    counts_df = _count_by_structure(with_kind_df, also_by=["entity_kind"]).withColumn(
        "counts", map_values(entity_trees.value_counts, "outline", _VALUE_COUNTS)
    )
    return aggregate(
        counts_df.selectExpr("entity_kind", "entities", "inline(counts)"),
        ["entity_kind", "property_path", "tag"],
        {
            "value_count": "sum(entities * each_has)",
            "entity_count": "sum(entities)",
            "unindexed_count": "sum(entities * each_has_unindexed)",
        },
    )
