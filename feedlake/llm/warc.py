"""Read and write ``.warc.zst`` web archives compressed with a trained dictionary.

Each file starts with a skippable frame containing a Zstandard dictionary. Each record follows in
its own frame to allow random access by offset. The dictionary recovers most of the compression
ratio lost by compressing small records individually.

Executors stream the files through PyArrow, so the folder must be on a filesystem that PyArrow
supports: a shared mount, HDFS, S3, GCS or Azure storage.
"""

import datetime
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    raise_error,
    sha2,
    spark_partition_id,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedlake.llm.batches import SLICE_BYTES, slice_by_bytes
from feedlake.llm.columns import quoted_col
from feedlake.llm.sampling import hash_sample
from feedlake.operators.frames import aggregate, union_all
from feedlake.operators.skew import join_lookup
from feedlake.sources.filesystem import FileSystem
from feedlake.sources.parallelism import estimate_task_count
from feedlake.sources.workspace import materialize, scratch_folder

# Constants defined by the WARC 1.1 standard and its Zstandard extension.
_VERSION = b"WARC/1.1\r\n"
_DICTIONARY_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER = "<II"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_ESCAPES = {code: f"%{code:02X}" for code in [*range(0x21), 0x7F]}
_TEXT, _NUMBER = pa.string(), pa.int64()
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": _NUMBER,
        "record_id": _TEXT,
        "file": _TEXT,
        "offset": _NUMBER,
        "length": _NUMBER,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": _NUMBER,
        "url": _TEXT,
        "record_id": _TEXT,
        "record_type": _TEXT,
        "refers_to": _NUMBER,
        "payload_digest": _TEXT,
        "payload_bytes": _NUMBER,
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Deduplication, file size and compression settings for writing an archive."""

    min_revisit_bytes: int = 100
    """Smaller payloads are not deduplicated, since a revisit record would save no space."""
    file_bytes: int = 512 << 20
    """Approximate bytes of stored input per output file."""
    level: int = 6
    dictionary_bytes: int = 110 << 10
    sample_records: int = 1000
    sample_record_bytes: int = 16 << 10
    """Together with ``sample_records``, limits the data collected to train the dictionary."""


def write_archive(
    pages_df: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    *,
    captured_at: datetime.datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the index.

    Among pages with identical payloads, the one with the smallest id becomes a response record and
    the rest become revisit records. NULL ids sort last, and a hash of the URL breaks ties.
    Duplicate rows each get their own record. NULL html becomes an empty payload. A missing URL is
    written as ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other
    columns are not read, and empty input writes no archive files. ``captured_at`` is the timestamp
    for all records and defaults to now.

    The index holds each record's ``file``, ``offset`` and ``length``. It is written last, under
    ``_index``, and marks the archive as complete. Files are renamed to their final path only once
    fully written, and task retries write identical bytes. Fails if the folder already exists.
    """
    spark = pages_df.sparkSession
    filesystem = FileSystem(pages_df.sparkSession)
    filesystem.create_folder(folder)
    timestamp = (captured_at or datetime.datetime.now(datetime.UTC)).astimezone(
        datetime.UTC
    )
    date = timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")
    captures_df = _prepare_captures(pages_df)
    with scratch_folder(spark, "warc") as scratch:
        dictionary = _train_dictionary(captures_df, date, settings, scratch)
        # Union and sort instead of joining, since replanning a join can shuffle the pages twice.
        combined_df = union_all(
            [captures_df, _find_revisits(captures_df, settings, scratch)]
        )
        partitioned_df = combined_df.repartition(
            estimate_task_count(pages_df, settings.file_bytes), "key"
        )
        sorted_df = partitioned_df.sortWithinPartitions("key", col("original").isNull())
        sorted_df = sorted_df.withColumn("part", spark_partition_id())
        write_partition = partial(
            _write_files, filesystem.uri(folder), dictionary, date, settings
        )
        sorted_df.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{folder}/_index")
    return read_index(spark, folder)


def _prepare_captures(pages_df: DataFrame) -> DataFrame:
    """Compute each page's payload and digest, plus a ``key`` shared only by identical rows."""
    payload = coalesce(quoted_col("html").cast("BINARY"), lit(b""))
    url = make_valid_utf8(quoted_col("url").cast("STRING"))
    captures_df = pages_df.select(
        quoted_col("page_id").cast("BIGINT"), url, payload, sha2(payload, 256)
    )
    key = md5(to_json(F.struct("page_id", "url", "digest")))
    return captures_df.toDF("page_id", "url", "payload", "digest").withColumn(
        "key", key
    )


def _find_revisits(
    captures_df: DataFrame, settings: ArchiveSettings, scratch: str
) -> DataFrame:
    """Map the ``key`` of each revisit to its ``original`` capture.

    Captures are grouped by digest without their payloads. Payloads are later matched to the result
    by capture key, which avoids partition skew when one payload is captured many times.
    """
    eligible_df = captures_df.where(
        octet_length("payload") >= settings.min_revisit_bytes
    )
    digests_df = materialize(eligible_df.drop("payload"), scratch)
    agg_exprs = {
        "original": "min(struct(page_id IS NULL, page_id, key, url))",
        "n": "count(*)",
    }
    originals_df = aggregate(digests_df, ["digest"], agg_exprs).where("n > 1")
    revisits_df = join_lookup(digests_df, originals_df, ["digest"], "inner").where(
        "key != original.key"
    )
    return revisits_df.select("key", "original").distinct()


def _train_dictionary(
    captures_df: DataFrame, date: str, settings: ArchiveSettings, scratch: str
) -> bytes:
    truncated_df = captures_df.withColumn(
        "payload", substring("payload", 1, settings.sample_record_bytes)
    )
    truncated_df = truncated_df.withColumn(
        "url", substring("url", 1, settings.sample_record_bytes // 4)
    )
    key = xxhash64("page_id", "url")
    sample_df, count = hash_sample(truncated_df, key, settings.sample_records, scratch)
    if not count:
        return b""
    records = sorted(
        _build_record(row, row["key"], None, date)
        for row in sample_df.toArrow().to_pylist()
    )
    # Repeat the records if needed, since dictionary training fails with too few samples.
    samples = records * -(-16 // count)
    return zstandard.train_dictionary(
        settings.dictionary_bytes, samples, k=512, d=8
    ).as_bytes()


def _format_urn(key: str) -> str:
    return f"<urn:uuid:{uuid.UUID(key, version=3)}>"


def _escape_uri(url: str | None) -> str:
    return (url or "about:blank").translate(_URI_ESCAPES)


def _build_record(page: dict, key: str, original: dict | None, date: str) -> bytes:
    """Serialize a response record, or a revisit of ``original`` with HTTP headers but no payload."""
    block = _HTTP_HEAD % len(page["payload"]) + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_urn(key),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_urn(original["key"]),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSION, header.encode(), b"\r\n", block, b"\r\n\r\n"])


def _write_files(
    folder: str,
    dictionary: bytes,
    date: str,
    settings: ArchiveSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to one file and yield their index entries.

    Rows must be sorted by key. For a revisit, the key's first row identifies the original capture.
    """
    pages = (
        row
        for b in batches
        for span in slice_by_bytes(b["payload"])
        for row in b[span].to_pylist()
    )
    for partition_id, partition_pages in groupby(pages, lambda page: page["part"]):
        entries = _write_file(
            folder,
            f"part-{partition_id:06d}.warc.zst",
            dictionary,
            date,
            settings,
            partition_pages,
        )
        yield from _to_record_batches(entries, _INDEX_SCHEMA)


def _write_file(
    folder: str,
    name: str,
    dictionary: bytes,
    date: str,
    settings: ArchiveSettings,
    pages: Iterable[dict],
) -> Iterator[dict]:
    compressor = zstandard.ZstdCompressor(
        settings.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    filesystem, root = fs.FileSystem.from_uri(folder)
    temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as out:
        offset = out.write(
            struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(dictionary))
        )
        offset += out.write(dictionary)
        for group_key, group in groupby(pages, lambda page: page["key"]):
            first_row = next(group)
            for duplicate_index, page in enumerate(
                group if first_row["original"] else chain([first_row], group)
            ):
                key, original = group_key, first_row["original"]
                if duplicate_index:
                    key = uuid.uuid3(uuid.UUID(group_key), str(duplicate_index)).hex
                    if len(page["payload"]) >= settings.min_revisit_bytes:
                        original = original or page
                length = out.write(
                    compressor.compress(_build_record(page, key, original, date))
                )
                location = {"file": name, "offset": offset, "length": length}
                yield {
                    "page_id": page["page_id"],
                    "record_id": _format_urn(key),
                } | location
                offset += length
    filesystem.move(temp_path, f"{root}/{name}")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which holds each record's file, offset and length."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/_index/part-*"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in ``folder``, streaming each file in one task without using the index.

    Revisit records have a NULL ``payload``. They report the original payload's size and digest, and
    the original page id in ``refers_to``. A corrupt or truncated file fails the job.
    """
    folder_uri = FileSystem(spark).uri(folder)

    def scan_file(name: str) -> Iterator[dict]:
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        with filesystem.open_input_stream(f"{root}/{name}", compression=None) as source:
            yield from map(
                _parse_record, _iter_frames(source, _create_decompressor(source))
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (name for batch in batches for name in batch["name"].to_pylist())
        yield from _to_record_batches(
            (record for name in names for record in scan_file(name)), _RECORD_SCHEMA
        )

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    file_names_df = files_df.selectExpr("substring_index(path, '/', -1) AS name")
    return file_names_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def fetch_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Fetch the records referenced by ``index_df`` without reading or decompressing any others."""
    folder_uri = FileSystem(index_df.sparkSession).uri(folder)

    def read_records(entries: Iterable[dict]) -> Iterator[dict]:
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        for name, file_entries in groupby(entries, lambda entry: entry["file"]):
            with filesystem.open_input_file(f"{root}/{name}") as source:
                decompress = _create_decompressor(source).decompress
                for entry in file_entries:
                    yield _parse_record(
                        decompress(source.read_at(entry["length"], entry["offset"]))
                    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _to_record_batches(
            read_records(row for b in batches for row in b.to_pylist()), _RECORD_SCHEMA
        )

    locations_df = index_df.select("file", "offset", "length").sortWithinPartitions(
        "file", "offset"
    )
    return locations_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def verified_digest() -> Column:
    """Return a record's ``payload_digest``, failing the job if it does not match the payload."""
    is_corrupt = sha2("payload", 256) != col("payload_digest")
    error_message = concat(
        lit("The payload does not match its digest in "), "record_id"
    )
    return when(is_corrupt, raise_error(error_message)).otherwise(col("payload_digest"))


def _create_decompressor(source: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor from the dictionary frame at the start of a file."""
    magic, size = struct.unpack(
        _FRAME_HEADER, source.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("The archive file does not start with a dictionary")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(source.read(size)))


def _iter_frames(
    source: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    """Yield the decompressed contents of each remaining frame in the stream."""
    read_chunk = partial(io.BufferedReader(source, 1 << 20).read, 1 << 14)
    pending = read_chunk()
    while pending:
        frame, chunks = decompressor.decompressobj(), []
        while not frame.eof:
            if not pending:
                raise EOFError("The archive file ends inside a record")
            chunks.append(frame.decompress(pending))
            pending = frame.unused_data or read_chunk()
        yield b"".join(chunks)


def _parse_record(record: bytes) -> dict:
    header, _, body = record.removeprefix(_VERSION).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n"))
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        b"\r\n\r\n"
    )
    is_revisit = fields["WARC-Type"] == "revisit"
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload_bytes": (
            int(http_header.rpartition(b" ")[2]) if is_revisit else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + len(row.get("payload") or b"")
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
