"""Tests for error logs, dead-letter tables, the dead-letter topic and replays."""

import pytest

from feedlake.operators import dead_letters
from feedlake.plans import errors, loading
from feedlake.queries import inputs
from feedlake.sources.table import BatchId, Table
from tests.support.compare import collect_tuples


@pytest.fixture
def failures(spark, odd_dir):
    return inputs.wrap_failures(inputs.read(spark, odd_dir, "failed_envelopes"))


@pytest.fixture
def new_table(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name))


@pytest.mark.parametrize(("asked", "files"), [({}, 1), ({"shards": 3}, 3)])
def test_error_log_shard_count_is_configurable_and_defaults_to_one(
    spark, tmp_path, failures, asked, files
):
    entries_df = failures.selectExpr(
        "error_message AS message", "stacktrace", "payload AS data"
    )
    written_count = errors.write_error_log(
        entries_df.repartition(5), str(tmp_path), **asked
    )
    assert (written_count, len(list(tmp_path.glob("*/part-*")))) == (
        entries_df.count(),
        files,
    )
    error_log_df = errors.read_error_log(spark, str(tmp_path))
    assert collect_tuples(error_log_df, *entries_df.columns) == collect_tuples(
        entries_df
    )


def test_dead_letter_table_is_named_after_output_and_accumulates_rows(
    failures, new_table
):
    output = new_table("orders")
    table = loading.dead_letter_table(output)
    for _ in range(2):
        loading.append_dead_letters(dead_letters.to_rows(failures), table)
    assert table.path == f"{output.path}_error_records"
    assert table.read().count() == 2 * failures.count()


def test_publishing_failures_is_idempotent_per_batch(failures, new_table):
    topic, quarantine, counters = map(new_table, ("topic", "quarantine", "counters"))
    for _ in range(2):
        errors.publish_text_failures(
            failures, topic.append, quarantine, counters, BatchId("s", 0)
        )
    text_failures_df = failures.where("origin = 'text'")
    null_payload_count = text_failures_df.where("original_payload IS NULL").count()
    assert quarantine.read().count() == null_payload_count > 0
    assert topic.read().count() == text_failures_df.count() - null_payload_count
    expected_counter = (
        "total-failed-messages",
        text_failures_df.count() - null_payload_count,
        failures.count(),
    )
    assert collect_tuples(errors.counter_totals(counters)) == [expected_counter]


def test_overlapping_replays_do_not_duplicate_rows(failures, new_table):
    recovered = new_table("recovered")
    rejects = new_table("rejects")
    errors.replay(failures.where("envelope_id < 100"), recovered, rejects)
    outcomes_df = errors.replay(failures, recovered, rejects)
    assert (
        recovered.read().count()
        == outcomes_df.where("outcome = 'recovered'").count()
        > 0
    )
    rejected_payloads = collect_tuples(
        outcomes_df.where("outcome != 'recovered'"), "original_payload"
    )
    assert collect_tuples(rejects.read(), "payloadBytes") == rejected_payloads
