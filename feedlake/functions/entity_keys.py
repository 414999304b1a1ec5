"""Entity keys: a project, a namespace and a path of steps, each with a kind and an id or name.

A path is stored as ``key_path``, a compact JSON array in canonical form. Equal paths are therefore
equal strings, which makes a cheap join key, and id 1 remains distinct from the name ``1``.
"""

from feedlake.functions import conversions, json_text
from feedlake.functions.sql import Sql, let, literal, named_struct

_PATH_TYPE = "ARRAY<STRUCT<kind: STRING, id: STRING, name: STRING>>"
_KEY_TYPE = (
    f"partitionId STRUCT<projectId: STRING, namespaceId: STRING>, path {_PATH_TYPE}"
)


def steps(key_path: Sql) -> Sql:
    """Parse a key path into an array of (``kind``, ``id``, ``name``) structs, root first."""
    return f"from_json({key_path}, '{_PATH_TYPE}')"


def to_key_path(path_steps: Sql) -> Sql:
    """Serialize path steps to a key path. Inverse of :func:`steps`."""
    return json_text.to_json(path_steps)


def _normalize_ids(path_steps: Sql) -> Sql:
    step_id = f"string({conversions.to_bigint('_step.id')})"
    step = named_struct({"kind": "_step.kind", "id": step_id, "name": "_step.name"})
    return f"transform({path_steps}, _step -> {step})"


def normalize_key_path(key_path: Sql) -> Sql:
    """Convert another writer's compact path to canonical form. Only escapes and ids can differ."""
    non_canonical_pattern = literal(r'\\|"id":"[+0-]')
    normalized = to_key_path(_normalize_ids(steps(key_path)))
    return f"if({key_path} RLIKE {non_canonical_pattern}, {normalized}, {key_path})"


def parse_key(key_json: Sql) -> Sql:
    """Parse a JSON key into ``project_id``, ``namespace_id`` and ``key_path``.

    Returns NULL if the key is incomplete. A complete key has at least one step, and every step has
    a kind and either a name or a 64-bit id, quoted or not. A missing project or namespace defaults
    to an empty string.
    """
    has_id = f"{conversions.to_bigint('_step.id')} IS NOT NULL"
    has_valid_identifier = f"if(_step.name IS NULL, {has_id}, _step.id IS NULL)"
    is_complete = f"""size(_key.path) > 0
        AND forall(_key.path, _step -> _step.kind IS NOT NULL AND {has_valid_identifier})"""
    key = named_struct(
        {
            "project_id": "coalesce(_key.partitionId.projectId, '')",
            "namespace_id": "coalesce(_key.partitionId.namespaceId, '')",
            "key_path": to_key_path(_normalize_ids("_key.path")),
        }
    )
    return let(
        "_key",
        f"from_json({key_json}, '{_KEY_TYPE}')",
        f"if({is_complete}, {key}, NULL)",
    )


def to_key_json(project: Sql, namespace: Sql, key_path: Sql) -> Sql:
    """Serialize a key, omitting an empty project or namespace. Inverse of :func:`parse_key`."""
    fields = {
        "projectId": f"nullif({project}, '')",
        "namespaceId": f"nullif({namespace}, '')",
    }
    partition_json = json_text.to_json(named_struct(fields))
    return f"""concat('{{"partitionId":', {partition_json}, ',"path":', {key_path}, '}}')"""


def kind(key_path: Sql) -> Sql:
    """Return an entity's kind, taken from the last step of its key path."""
    return f"try_element_at({steps(key_path)}, -1).kind"


def path_text(key_path: Sql) -> Sql:
    """Format a path for display, e.g. ``Account=ann/Portfolio#7``. The result may not be unique."""
    step = "concat(_step.kind, coalesce('#' || _step.id, '=' || _step.name))"
    return f"array_join(transform({steps(key_path)}, _step -> {step}), '/')"
