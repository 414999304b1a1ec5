"""Extract and traverse links between stored entities: parent links and key references."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType

from feedlake.functions import entity_keys, entity_trees, entity_values
from feedlake.functions.arrow import map_values
from feedlake.functions.sql import Sql, let, literal
from feedlake.operators import entities, graphs
from feedlake.operators.entities import KEY
from feedlake.operators.frames import aggregate, compute_once
from feedlake.operators.skew import join_lookup

_ENTITY_KEY = "struct(namespace_id, key_path)"


def _may_contain(name: str) -> Sql:
    """Build a cheap prefilter to avoid parsing: match ``name`` or escapes that could encode it."""
    return rf"contains(properties, {literal(name)}) OR contains(properties, '\\')"


def _parse_target(key_json: Sql) -> Sql:
    target = "if(_target IS NULL, NULL, struct(_target.namespace_id, _target.key_path))"
    return let("_target", entity_keys.parse_key(key_json), target)


def extract_links(store_df: DataFrame) -> DataFrame:
    """Return one row per link: ``source``, ``target`` and ``link_type`` ('parent' or 'reference').

    Every complete key in the properties, at any depth, is a link. Targets need not exist.
    """
    path_elements = entity_keys.steps("key_path")
    parent_path = entity_keys.to_key_path("slice(steps, 1, size(steps) - 1)")
    parents_df = (
        compute_once(store_df, {"steps": path_elements})
        .where("size(steps) > 1")
        .selectExpr(
            f"{_ENTITY_KEY} AS source",
            f"struct(namespace_id, {parent_path} AS key_path) AS target",
            "'parent' AS link_type",
        )
    )
    referenced_keys = map_values(
        entity_trees.key_values, "properties", ArrayType(StringType())
    )
    keys_df = (
        entities.with_document(store_df.where(_may_contain("keyValue")))
        .withColumn("held_keys", referenced_keys)
        .selectExpr(f"{_ENTITY_KEY} AS source", "explode(held_keys) AS key_json")
    )
    references_df = compute_once(keys_df, {"target": _parse_target("key_json")}).where(
        "target IS NOT NULL"
    )
    return parents_df.union(references_df.selectExpr("source", "target", "'reference'"))


def _stored_targets(store_df: DataFrame) -> DataFrame:
    return store_df.selectExpr(f"{_ENTITY_KEY} AS target")


def find_broken_links(store_df: DataFrame) -> DataFrame:
    """Return distinct links whose target is missing, counting occurrences in ``link_count``."""
    broken_df = join_lookup(
        extract_links(store_df), _stored_targets(store_df), ["target"], "left_anti"
    )
    return aggregate(
        broken_df, ["source", "link_type", "target"], {"link_count": "count(*)"}
    )


def resolve_pointer_roots(store_df: DataFrame, pointer_property: str) -> DataFrame:
    """Follow the key in ``pointer_property`` from each entity to the ``root`` of its chain.

    A chain ends at a missing or dangling pointer. ``root`` and ``hops`` are NULL if it cycles.
    """
    key_json = (
        f"to_json({entity_values.property_content(pointer_property, 'keyValue')})"
    )
    candidates_df = entities.with_document(
        store_df.where(_may_contain(pointer_property))
    )
    pointers_df = compute_once(
        candidates_df, {"target": _parse_target(key_json)}
    ).where("target IS NOT NULL")
    edges_df = join_lookup(
        pointers_df, _stored_targets(store_df), ["target"], "left_semi"
    )
    roots_df = graphs.find_chain_roots(
        edges_df.selectExpr(f"{_ENTITY_KEY} AS node", "target")
    )
    resolved_df = roots_df.selectExpr("node.*", "root", "hops", "true AS points")
    return store_df.join(resolved_df, list(KEY), "left").selectExpr(
        *KEY, f"if(points, root, {_ENTITY_KEY}) AS root", "if(points, hops, 0) AS hops"
    )


def dependency_closure(store_df: DataFrame, namespace: str) -> DataFrame:
    """Return a namespace's keys and their transitive dependencies, with the minimum ``hops``."""
    seeds_df = store_df.where(f"namespace_id = {literal(namespace)}").selectExpr(
        f"{_ENTITY_KEY} AS node"
    )
    edges_df = join_lookup(
        extract_links(store_df), _stored_targets(store_df), ["target"], "left_semi"
    )
    return graphs.shortest_distances(seeds_df, edges_df).select("node.*", "hops")
