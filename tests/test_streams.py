"""Test that streaming results are independent of batching, arrival order, restarts and replays."""

import datetime
import json
import os
import random
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedlake.operators import change_messages
from feedlake.operators.cdc import INGEST_DATE
from feedlake.plans.feed import FeedLoadConfig
from feedlake.queries import inputs, streams
from feedlake.queries.catalog import QUERIES
from feedlake.sources import file_streams
from feedlake.sources.table import Table
from feedlake.sources.text_files import stream_lines
from feedlake.sources.warehouse import Warehouse
from feedlake.streaming import archive, cdc, feed, publish
from feedlake.streaming.batches import Schedule
from tests.support import plain_json
from tests.support.build import DAY, make_arrow_table, make_timestamp, write_text
from tests.support.compare import (
    collect_dicts,
    stored_rows,
    collect_tuples,
    collect_values,
)

STREAMED_TABLES = {
    "dead_letter_topic": "failed_envelopes",
    "stream_cdc_merge": "position_staging",
    "stream_cdc_replicate": "change_messages",
    "stream_dedup_messages": "change_messages",
    "stream_entity_sync": "position_staging",
    "stream_error_bursts": "failed_envelopes",
    "stream_feed_rates": "feed_lines",
    "stream_json_ingest": "web_beacons",
    "stream_open_orders": "feed_lines",
    "stream_quick_cancels": "feed_lines",
    "stream_windowed_files": "feed_lines",
}


def delete_checkpoint_commit(checkpoint_dir, batch):
    """Delete a batch's commit file to simulate a crash between the write and the commit."""
    for commit_file in (checkpoint_dir / "commits").glob(f"*{batch}*"):
        commit_file.unlink()


@pytest.fixture
def run_interrupted(spark, odd_dir, tmp_path, monkeypatch):
    """Run a query on randomly ordered rows in three batches, crashing after the first write."""
    monkeypatch.setattr(file_streams, "BATCH_BYTES_PER_CORE", 1)
    for module in (inputs, streams):
        monkeypatch.setattr(
            module, "new_work_folder", lambda _, name: str(tmp_path / name)
        )

    def run(query_name, stream_table):
        input_dir = tmp_path / "input"
        (input_dir / f"{stream_table}.parquet").mkdir(parents=True)
        for static_table in inputs.SCHEMAS.keys() - {stream_table}:
            (input_dir / f"{static_table}.parquet").symlink_to(
                f"{odd_dir}/{static_table}.parquet"
            )
        rows = pq.read_table(f"{odd_dir}/{stream_table}.parquet")
        indices = random.Random(query_name).sample(range(len(rows)), len(rows))

        def write_batch(part):
            pq.write_table(
                rows.take(indices[part::3]),
                input_dir / f"{stream_table}.parquet/{part}.parquet",
            )

        write_batch(0)
        QUERIES[query_name](spark, str(input_dir))
        delete_checkpoint_commit(tmp_path / "stream", 0)
        write_batch(1)
        write_batch(2)
        result = collect_dicts(QUERIES[query_name](spark, str(input_dir)))
        assert (tmp_path / "stream/commits/2").exists()
        return result

    return run


def test_emits_one_request_per_changed_table_per_window(run_interrupted, odd_dir):
    candidates = set()
    for message in stored_rows(odd_dir, "change_messages"):
        fields = plain_json.parse_string_fields(message["payload"]) or {}
        source = [fields.get("_metadata_schema"), fields.get("_metadata_table")]
        window_offset = (
            message["publish_time"] - make_timestamp()
        ) % datetime.timedelta(minutes=5)
        if all(source):
            window_start = message["publish_time"] - window_offset
            candidates.add((".".join(source), window_start, message["message_id"]))
    requests = run_interrupted("stream_one_per_key", "change_messages")
    actual = [tuple(row.values()) for row in requests]
    assert set(actual) <= candidates
    assert sorted(row[:2] for row in actual) == sorted({row[:2] for row in candidates})


def test_open_orders_handle_out_of_order_events_across_batches(spark, tmp_path):
    def make_add_message(order_id, seconds):
        return f"A,1,{order_id},P,B,100,ACME,1,{seconds},0,L,AANON"

    order_book = Table(spark, str(tmp_path / "book"))
    schedule = Schedule(str(tmp_path / "progress"))
    batches = [
        (
            [
                make_add_message(1, 10),
                make_add_message(2, 40),
                "D,1,3,60,0,ACME,P,L,AANON,B",
            ],
            [1, 2],
        ),
        ([make_add_message(3, 50), "V,1,2,30,0,S,L,ACME"], [2]),
        (
            [make_add_message(1, 10), make_add_message(4, 20), make_add_message(5, 70)],
            [2, 5],
        ),
    ]
    for batch_id, (messages, expected_ids) in enumerate(batches):
        write_text(tmp_path / f"feed/{batch_id}.csv", messages)
        stream_df = stream_lines(spark, str(tmp_path / "feed"))
        feed.track_open_orders(stream_df, order_book, schedule).awaitTermination()
        assert (
            collect_values(feed.read_open_orders(order_book), "order_reference_number")
            == expected_ids
        )


def test_windowed_write_uses_requested_shard_count(spark, tmp_path):
    write_text(tmp_path / "in/lines.txt", range(200))
    stream_df = stream_lines(spark, str(tmp_path / "in")).selectExpr(
        "line", "TIMESTAMP'2013-04-03 09:30:59Z' AS received_at"
    )
    schedule = Schedule(str(tmp_path / "progress"))
    output_dir = tmp_path / "archive"
    archive.write_windowed_files(
        stream_df, str(output_dir), schedule, window="30 seconds", shards=3
    ).awaitTermination()
    assert (
        len(list(output_dir.glob("window=20130403T093030Z_20130403T093100Z/part-*")))
        == 3
    )


def test_feed_load_is_idempotent_on_replay_and_ingests_old_files(spark, tmp_path):
    config = FeedLoadConfig(Table(spark, str(tmp_path / "book")), DAY, describe=False)

    def write_feed_file(order_id, age_days=0):
        messages = [f"A,1,{order_id},P,B,100,ACME,1,10,0,L,AANON", "A,cut"]
        mtime = time.time() - age_days * 86_400
        os.utime(
            write_text(tmp_path / f"feed/{order_id}.csv", messages), (mtime, mtime)
        )

    def start_query(interval=None):
        stream_df = stream_lines(spark, str(tmp_path / "feed"))
        return feed.load_feed(
            stream_df, config, Schedule(str(tmp_path / "progress"), interval)
        )

    write_feed_file(1)
    start_query().awaitTermination()
    delete_checkpoint_commit(tmp_path / "progress", 0)
    write_feed_file(2, age_days=30)
    query = start_query("100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert collect_values(config.table.read(), "order_reference_number") == [1, 2]
    assert Table(spark, f"{config.table.path}_error_records").read().count() == 2


def test_published_file_names_include_window_batch_and_shard(run_interrupted, odd_dir):
    published = run_interrupted("stream_publish_files", "web_beacons")
    beacons = (
        row for row in stored_rows(odd_dir, "web_beacons") if row["body"] is not None
    )
    beacon_offsets = (
        (
            row,
            (row["received_at"] - make_timestamp())
            % (make_timestamp(7200) - make_timestamp()),
        )
        for row in beacons
    )
    expected = [
        (row["received_at"] - offset, row["body"]) for row, offset in beacon_offsets
    ]
    assert sorted((row["window_start"], row["line"]) for row in published) == sorted(
        expected
    )
    pattern = r"output(\d{8}T\d\d0000-[012])-0([012])-of-0([123])\.json"
    files = {re.fullmatch(pattern, row["file_name"]).groups() for row in published}
    shard_counts = {key: count for key, _, count in files}
    assert files == {
        (key, str(n), shard_counts[key])
        for key in shard_counts
        for n in range(int(shard_counts[key]))
    }
    assert "3" in shard_counts.values()


def test_restart_completes_partial_publish(spark, tmp_path):
    write_text(tmp_path / "in/lines.txt", range(50))
    target = publish.PublishTarget(
        str(tmp_path / "out"), "p", ".txt", "W_P_SSS_N", max_shards=2
    )

    def run_publish():
        stream_df = stream_lines(spark, str(tmp_path / "in"))
        publish.publish_lines(
            stream_df, target, Schedule(str(tmp_path / "at"))
        ).awaitTermination()
        return {
            path: (path.stat().st_ino, path.read_text())
            for path in tmp_path.glob("out/p*")
        }

    first_shard, second_shard = sorted(before := run_publish())
    second_shard.unlink()
    delete_checkpoint_commit(tmp_path / "at", 0)
    after = run_publish()
    assert after.keys() == before.keys() and after[first_shard] == before[first_shard]
    assert second_shard.name.endswith("_0_001_2.txt")
    assert sorted(
        map(int, (after[first_shard][1] + after[second_shard][1]).split())
    ) == [*range(50)]


@pytest.mark.parametrize(
    "bad", [{"window": "0s"}, {"window": "-5m"}, {"template": "W-SS"}]
)
def test_publish_target_rejects_invalid_options(bad):
    with pytest.raises(ValueError, match="positive|template"):
        publish.PublishTarget("out", **bad)


class TestReplication:
    @pytest.fixture
    def replicate(self, spark, tmp_path):
        """Write change events and run the stream until all available input is processed."""
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def run(*changes, **options):
            first_id = 100 * len(list(input_dir.iterdir()))
            rows = [
                (first_id + n, make_timestamp(), payload.encode(), None)
                for n, payload in enumerate(changes)
            ]
            pq.write_table(
                make_arrow_table(change_messages.MESSAGE_SCHEMA, rows),
                input_dir / f"{first_id}.parquet",
            )
            warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
            dead_letter_table = Table(spark, str(tmp_path / "rejects"))
            config = cdc.ReplicationConfig(
                warehouse, dead_letter_table, as_of=DAY, **options
            )
            stream_df = spark.readStream.schema(change_messages.MESSAGE_SCHEMA).parquet(
                str(input_dir)
            )
            schedule = Schedule(str(tmp_path / "progress"))
            cdc.replicate(
                change_messages.wrap(stream_df), config, schedule
            ).awaitTermination()
            return config

        return run

    @staticmethod
    def change(key, hour, deleted=False, table="people", **fields):
        metadata = {"schema": "crm", "table": table, "deleted": deleted}
        metadata["timestamp"] = f"2013-04-03T{hour:02d}:00:00Z"
        metadata_fields = {
            f"_metadata_{name}": value for name, value in metadata.items()
        }
        return json.dumps({"ID": key} | metadata_fields | fields)

    def test_evolves_schema_and_ignores_late_updates_to_deleted_rows(self, replicate):
        replicate(self.change(1, 1, name="a"), self.change(2, 5, deleted=True), "{cut")
        config = replicate(
            self.change(2, 4, name="late"), self.change(3, 1, name="c", town="x")
        )
        replica = config.replicas.table("crm", "people")
        assert collect_tuples(replica.read(), "ID", "name", "town") == [
            (1, "a", None),
            (3, "c", "x"),
        ]
        assert replica.version().number == 2
        changelog = config.staging.table("crm_staging", "people_log")
        assert (changelog.version().partition_by, changelog.read().count()) == (
            INGEST_DATE,
            4,
        )
        assert collect_values(config.dead_letters.read(), "payloadString") == ["{cut"]

    def test_single_key_batch_rewrites_only_its_bucket(self, replicate):
        config = replicate(
            *(self.change(key, 1, table=name) for key in range(40) for name in "ab")
        )
        replicas = config.replicas.tables().values()
        before = {path for replica in replicas for path in replica.read().inputFiles()}
        replicate(self.change(21, 2, deleted=True, table="a"))
        after = {path for replica in replicas for path in replica.read().inputFiles()}
        assert (
            len(before) == len(after) == 2 * config.bucket_count
            and len(before ^ after) == 2
        )
        assert all("_bucket=5/" in path for path in before ^ after)
        assert sorted(replica.read().count() for replica in replicas) == [39, 40]

    def test_merges_changes_after_compaction(self, replicate):
        config = replicate(self.change(1, 1, name="a"), self.change(17, 5, name="b"))
        for table in (
            *config.staging.tables().values(),
            *config.replicas.tables().values(),
        ):
            table.compact()
        replicate(self.change(17, 4, name="late"), self.change(2, 1, town="x"))
        rows = collect_tuples(
            config.replicas.table("crm", "people").read(), "ID", "name", "town"
        )
        assert rows == [(1, "a", None), (17, "b", None), (2, None, "x")]

    def test_crash_between_staging_and_merge_creates_no_duplicates(
        self, replicate, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.delattr(cdc.cdc, "latest")
            replicate(self.change(1, 1), "{cut")
        config = replicate()
        tables = (
            *config.staging.tables().values(),
            *config.replicas.tables().values(),
            config.dead_letters,
        )
        assert [table.read().count() for table in tables] == [1, 1, 1]

    def test_table_template_routes_transformed_sources_to_one_replica(self, replicate):
        options = {
            "replica_table": "all",
            "function": lambda text: text.replace("secret", "***"),
        }
        replicate(self.change(1, 1, table="east", note="secret"), **options)
        config = replicate(self.change(1, 2, table="west", desk="w"), **options)
        merged_df = config.replicas.table("crm", "all").read()
        assert collect_tuples(merged_df, "_metadata_table", "ID", "note", "desk") == [
            ("east", 1, "***", None),
            ("west", 1, None, "w"),
        ]
