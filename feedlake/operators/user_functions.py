"""Apply a user-defined Python function to each record. Only the text column leaves the JVM."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from feedlake.functions import user_code
from feedlake.functions.arrow import map_values
from feedlake.functions.sql import Sql
from feedlake.functions.user_code import LinesFunction, TextFunction
from feedlake.operators.envelopes import HAS_FAILED
from feedlake.operators.frames import with_columns

_RESULT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("result", "error", "stacktrace")]
)


def map_text(rows: DataFrame, text: Sql, function: TextFunction | None) -> DataFrame:
    """Add the function's output as ``result_text``, dropping rows where it is None or empty.

    An exception or a non-string result fails the job. If ``function`` is None, the text is passed
    through unchanged.
    """
    if function is None:
        return with_columns(rows, {"result_text": text}).where("result_text != ''")
    apply_function = partial(user_code.call_for_text, function)
    result = map_values(apply_function, f"make_valid_utf8({text})", StringType())
    return rows.withColumn("result_text", result).where("result_text != ''")


def map_failsafe(envelope_df: DataFrame, function: TextFunction | None) -> DataFrame:
    """Replace each envelope's payload with the function's result, dropping None and empty results.

    If the function raises, the envelope is marked as failed and keeps its input payload. A
    successful call clears any previous error, so failed envelopes can be retried.
    """
    if function is None:
        passthrough = "struct(payload AS result, string(NULL) AS error, string(NULL) AS stacktrace)"
        outcomes = with_columns(envelope_df, {"_outcome": passthrough})
    else:
        apply_function = partial(user_code.call_safely, function)
        outcomes = envelope_df.withColumn(
            "_outcome", map_values(apply_function, "binary(payload)", _RESULT_SCHEMA)
        )
    updated = with_columns(
        outcomes,
        {
            "payload": "if(_outcome.error IS NULL, _outcome.result, payload)",
            "error_message": "_outcome.error",
            "stacktrace": "_outcome.stacktrace",
        },
    )
    return updated.where(f"{HAS_FAILED} OR payload != ''").drop("_outcome")


def flat_map_text(rows: DataFrame, text: Sql, function: LinesFunction) -> DataFrame:
    """Return one row per line that the function yields for ``text``, including empty lines.

    Adds ``line_number`` (1-based within each record) and ``result_text``.
    """
    apply_function = partial(user_code.call_for_lines, function)
    lines = map_values(
        apply_function, f"make_valid_utf8({text})", ArrayType(StringType())
    )
    exploded = (
        rows.where(f"{text} IS NOT NULL")
        .withColumn("_lines", lines)
        .selectExpr("*", "posexplode(_lines) AS (line_number, result_text)")
    )
    return with_columns(exploded, {"line_number": "line_number + 1"}).drop("_lines")
