"""Per-row rendering of name templates such as ``{_metadata_schema}_staging``."""

import re
from collections.abc import Callable

from feedlake.functions import json_text
from feedlake.functions.sql import Sql, literal

_PLACEHOLDER_PATTERN = re.compile(r"(\{[^{}]*\})")


def fill_template(template: str, get_value: Callable[[str], Sql]) -> Sql:
    """Replace each ``{name}`` with ``get_value(name)``, keeping the placeholder if that is NULL.

    Substituted values are not expanded recursively.
    """
    parts = [
        (
            f"coalesce({get_value(part[1:-1])}, {literal(part)})"
            if _PLACEHOLDER_PATTERN.fullmatch(part)
            else literal(part)
        )
        for part in _PLACEHOLDER_PATTERN.split(template)
    ]
    return f"concat({', '.join(parts)})"


def fill_from_strings(template: str, values: Sql) -> Sql:
    """Fill a template from a map of variants, using only JSON strings (not numbers or booleans)."""
    return fill_template(
        template,
        lambda name: json_text.string_content(
            f"try_element_at({values}, {literal(name)})"
        ),
    )
