"""Publish a stream of lines to external consumers as complete files with templated names."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions import times
from feedlake.session import run_concurrently
from feedlake.sources.filesystem import FileSystem
from feedlake.sources.table import BatchId
from feedlake.sources.workspace import scratch_folder
from feedlake.streaming import batches
from feedlake.streaming.batches import Schedule

_SECONDS_PER_UNIT = {"s": 1, "m": 60, "h": 3600}
_STAGED_FILE_PATTERN = re.compile(r".*/window=([^/]+)/shard=[0-9]+/[^/]+")


@dataclass(frozen=True)
class PublishTarget:
    """Output location and file naming. A file name is the prefix, rendered template and suffix.

    In the template, W is the window start in UTC and P is the increasing batch number. A run of S
    is the shard index within that window and batch, and a run of N is the shard count. Both are
    zero-padded to the length of the run.
    """

    folder: str
    prefix: str = "output"
    suffix: str = ""
    template: str = "W-P-SS-of-NN"
    max_shards: int = 1
    """Maximum files per window and batch. One task writes each, so raise it for high throughput."""
    window: str = "1m"
    """Window duration, such as '5s', '12m' or '2h'."""

    def __post_init__(self) -> None:
        if not re.fullmatch("0*[1-9][0-9]*[smh]", self.window):
            raise ValueError(
                f"The window must be a positive length like '5m', not {self.window!r}"
            )
        if self.max_shards < 1:
            raise ValueError("A delivery needs at least one file")
        required_placeholders = "WPS" if self.max_shards > 1 else "WP"
        if not set(required_placeholders) <= set(self.template):
            raise ValueError(
                f"The template needs all of {required_placeholders}, or files would share a name"
            )

    @property
    def window_micros(self) -> int:
        return int(self.window[:-1]) * _SECONDS_PER_UNIT[self.window[-1]] * 1_000_000

    def path(
        self, window_start: str, batch_number: int, shard_index: int, num_shards: int
    ) -> str:
        """Return the output path for one shard of a window and batch."""

        def render_placeholder(match: re.Match) -> str:
            value = {
                "W": window_start,
                "P": batch_number,
                "S": shard_index,
                "N": num_shards,
            }[match[0][0]]
            return str(value).zfill(len(match[0]))

        return f"{self.folder}/{self.prefix}{re.sub('W|P|S+|N+', render_placeholder, self.template)}{self.suffix}"


def publish_lines(
    lines_df: DataFrame, target: PublishTarget, schedule: Schedule
) -> StreamingQuery:
    """Publish each non-NULL ``line`` to files windowed by ``received_at``.

    Each micro-batch writes a set of files for every window it has lines for, so late data is kept.
    Files are written to a staging directory and then renamed. Replays are idempotent: a replayed
    batch regenerates the same files and publishes only the missing ones.
    """
    fs = FileSystem(lines_df.sparkSession)
    if not fs.exists(target.folder):
        fs.create_folder(target.folder)
    window_start = times.to_utc_ntz(
        times.floor_time("received_at", target.window_micros)
    )
    sharded_df = lines_df.where("line IS NOT NULL").selectExpr(
        "line",
        f"translate(string({window_start}), ' -:', 'T') AS window",
        f"pmod(xxhash64(line, received_at), {target.max_shards}) AS shard",
    )
    return batches.for_each_batch(sharded_df, partial(_publish_batch, target), schedule)


def _publish_batch(target: PublishTarget, placed: DataFrame, batch: BatchId) -> None:
    spark = placed.sparkSession
    fs = FileSystem(placed.sparkSession)
    with scratch_folder(spark, "drafts", inside=target.folder) as staging_dir:
        writer = placed.repartition("window", "shard").write.option(
            "maxRecordsPerFile", 0
        )
        writer.partitionBy("window", "shard").text(f"{staging_dir}/lines")
        paths_by_window = defaultdict(list)
        for staged_path in fs.glob(f"{staging_dir}/lines/*/*/part-*"):
            paths_by_window[_STAGED_FILE_PATTERN.fullmatch(staged_path)[1]].append(
                staged_path
            )
        publish_tasks = [
            partial(
                fs.publish,
                staged_path,
                target.path(window_start, batch.number, shard_index, len(staged_paths)),
            )
            for window_start, staged_paths in paths_by_window.items()
            for shard_index, staged_path in enumerate(staged_paths)
        ]
        run_concurrently(spark, publish_tasks)
