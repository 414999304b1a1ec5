"""Look up code descriptions in a table of ``code_set``, ``code`` and ``description``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from feedlake.functions.sql import Sql, literal
from feedlake.operators.frames import aggregate, with_columns
from feedlake.operators.skew import join_lookup

MAX_INLINE_CODES = 64


def describe_codes(
    df: DataFrame, codes_df: DataFrame | None, lookups: Mapping[str, Sql]
) -> DataFrame:
    """Add a ``<code set>_descr`` column for each code set and code expression in ``lookups``.

    Codes are matched exactly. Rows with an unknown code are kept with a NULL description, and
    duplicate codes resolve to the minimum description. A small code table is inlined into the
    projection to avoid a join. A larger one is joined and has no size limit.
    """
    if codes_df is None:
        return with_columns(df, {f"{name}_descr": "string(NULL)" for name in lookups})
    valid_codes_df = codes_df.select("code_set", "code", "description").dropna()
    code_rows = valid_codes_df.limit(MAX_INLINE_CODES + 1).collect()
    if len(code_rows) > MAX_INLINE_CODES:
        return _join_descriptions(df, valid_codes_df, lookups)

    def build_lookup(code_set: str, code_expr: Sql) -> Sql:
        entries = sorted(
            (row for row in code_rows if row.code_set == code_set), reverse=True
        )
        code_map = {entry.code: entry.description for entry in entries}
        pairs = ", ".join(
            f"{literal(code)}, {literal(text)}" for code, text in code_map.items()
        )
        return f"try_element_at(cast(map({pairs}) AS MAP<STRING, STRING>), {code_expr})"

    descriptions = {
        f"{name}_descr": build_lookup(name, expr) for name, expr in lookups.items()
    }
    return with_columns(df, descriptions)


def _join_descriptions(
    df: DataFrame, codes_df: DataFrame, lookups: Mapping[str, Sql]
) -> DataFrame:
    for code_set, code_expr in lookups.items():
        code_set_df = codes_df.where(
            f"code_set = {literal(code_set)}"
        ).withColumnRenamed("code", "_code")
        lookup_df = aggregate(
            code_set_df, ["_code"], {f"{code_set}_descr": "min(description)"}
        )
        keyed_df = with_columns(df, {"_code": code_expr})
        df = join_lookup(keyed_df, lookup_df, ["_code"]).drop("_code")
    return df
