"""Tests for loading UDFs from scripts and handling their results and errors."""

import pytest
from pyspark.errors import PythonException

from feedlake.operators import envelopes
from feedlake.operators.user_functions import flat_map_text, map_failsafe, map_text
from feedlake.sources.scripts import load_function
from tests.support.build import make_df, lines, make_envelopes, write_text
from tests.support.compare import collect_tuples, collect_values


def test_scripts_share_one_namespace(spark, tmp_path):
    write_text(
        tmp_path / "a.py", ["import threading", "LOCK, MARK = threading.Lock(), '!'"]
    )
    write_text(
        tmp_path / "b.py",
        ["def shout(text):", "    return text and text.upper() + MARK"],
    )
    write_text(tmp_path / "notes.txt", ["This is no script."])
    transform = load_function(spark, str(tmp_path / "*"), "shout")
    result_df = map_text(lines(spark, ["a", "", None]), "line", transform)
    assert collect_values(result_df, "result_text") == ["A!"]


def test_missing_script_or_function_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No Python script"):
        load_function(spark, str(tmp_path / "*.py"), "transform")
    with pytest.raises(LookupError, match="No function transform"):
        load_function(
            spark, write_text(tmp_path / "a.py", ["transform = 1"]), "transform"
        )


def test_drops_only_null_and_empty_records_without_udf(spark):
    texts = ["a", " ", "", None]
    assert collect_values(
        map_text(lines(spark, texts), "line", None), "result_text"
    ) == [" ", "a"]
    assert collect_values(
        map_failsafe(make_envelopes(spark, texts), None), "payload"
    ) == [" ", "a"]


@pytest.mark.parametrize(
    ("apply", "function"), [(map_text, len), (flat_map_text, str.upper)]
)
def test_invalid_return_type_fails_job(spark, apply, function):
    with pytest.raises(PythonException, match="The user function gave"):
        apply(lines(spark, ["a"]), "line", function).collect()


def test_failure_preserves_payload_and_successful_retry_clears_error(spark):
    first_attempt_df = map_failsafe(
        make_envelopes(spark, ["7", "x"]), lambda text: str(int(text) + 1)
    )
    outputs = envelopes.split(first_attempt_df)
    assert collect_tuples(outputs.good, "original_payload", "payload") == [("7", "8")]
    (failure,) = collect_tuples(
        outputs.failed, "payload", "error_message", "stacktrace"
    )
    payload, message, stacktrace = failure
    assert payload == "x" and message in stacktrace and "ValueError" in stacktrace
    retried_df = map_failsafe(outputs.failed, str.upper)
    assert collect_tuples(retried_df, "payload", "error_message", "stacktrace") == [
        ("X", None, None)
    ]


def test_invalid_bytes_or_results_fail_only_affected_records(spark):
    # The first payload is deliberately invalid UTF-8.
    payloads_df = make_df(
        spark, "body BINARY", [(b"\xff",), (b"surrogate",), (b"number",), (b"fine",)]
    )
    udf_results = {"surrogate": "\ud800", "number": 1, "fine": "ok"}
    result_df = map_failsafe(
        envelopes.wrap(payloads_df, "body", "current_timestamp()"), udf_results.get
    )
    assert collect_tuples(result_df, "original_payload", envelopes.HAS_FAILED) == [
        (b"\xff", True),
        (b"fine", False),
        (b"number", True),
        (b"surrogate", True),
    ]


def test_udf_is_called_once_per_record(spark):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(text):
        call_count.add(1)
        return text

    map_failsafe(make_envelopes(spark, ["a", "b", ""]), count_calls).collect()
    assert call_count.value == 3


def test_flat_map_preserves_order_and_empty_lines(spark):
    result_df = flat_map_text(
        lines(spark, ["b,,a", None]), "line", lambda text: text.split(",")
    )
    assert collect_tuples(result_df, "line_number", "result_text") == [
        (1, "b"),
        (2, ""),
        (3, "a"),
    ]
