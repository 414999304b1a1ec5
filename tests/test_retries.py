"""Tests that task retries, such as after executor loss, do not duplicate rows or inflate counts."""

from pyspark import TaskContext

from feedlake.operators import dead_letters
from feedlake.plans import errors, loading
from feedlake.sources.table import Table


def make_fail_once_df(spark):
    """Return a 100,000-row range whose tasks fail on their first attempt after emitting all rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return spark.range(100_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id BIGINT"
    )


def test_task_retry_does_not_duplicate_rows_or_dead_letters(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"))
    validated = dead_letters.quarantine_records(
        make_fail_once_df(spark), "if(id < 10, 'small', NULL)"
    )
    loading.load(validated, table)
    assert (table.read().count(), loading.dead_letter_table(table).read().count()) == (
        99_990,
        10,
    )


def test_task_retry_does_not_double_count_logged_errors(spark, tmp_path):
    entries = make_fail_once_df(spark).selectExpr(
        "'bad' AS message", "NULL AS stacktrace", "id AS data"
    )
    assert errors.write_error_log(entries, str(tmp_path), shards=None) == 100_000
    assert errors.read_error_log(spark, str(tmp_path)).count() == 100_000
