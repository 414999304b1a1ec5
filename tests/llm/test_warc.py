import hashlib
import struct

import duckdb
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException

from feedlake.llm import queries, warc
from tests.llm import support
from tests.support.build import MIDNIGHT, make_df
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_page(seed, word_count=60):
    return f"<html><body><nav>Home News</nav><p>{support.generate_text(seed, word_count)}</p></body></html>"


def make_pages():
    """Return (page row, revisit target ID) pairs. The ID is None for response records."""
    return [
        *(
            ((n, f"https://example.org/{n}", make_page(n)), None)
            for n in range(100, 160)
        ),
        *(
            ((n, f"https://example.org/{n}", make_page(100)), 100)
            for n in range(200, 240)
        ),
        ((1, None, None), None),
        ((2, "", ""), None),
        ((3, "https://example.org/a b\r\nWARC-Type: revisit", "é" * 49 + "x"), None),
        ((4, "https://example.org/ü", "é" * 49 + "x"), None),
        ((6, "u", "é" * 50), 0),
        ((0, "u", "é" * 50), None),
        ((None, "u", "é" * 50), 0),
        ((7, "u", make_page(7, 300_000) + "\r\n\r\nWARC/1.1\r\n\x00"), None),
        ((8, "u", make_page(8)), None),
        ((8, "u", make_page(8)), 8),
    ]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "crawl 1"
    pages_df = support.add_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, [row for row, _ in make_pages()])
    )
    warc.write_archive(
        pages_df,
        str(archive_dir),
        warc.ArchiveSettings(file_bytes=2000),
        captured_at=MIDNIGHT,
    )
    return archive_dir


def test_every_page_round_trips_as_response_or_revisit(spark, archive):
    expected = []
    for (page_id, _, html), original_id in make_pages():
        payload = (html or "").encode()
        record_type = "response" if original_id is None else "revisit"
        metadata = (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        )
        expected.append((page_id, *metadata, payload if original_id is None else None))
    records_df = warc.read_archive(spark, str(archive))
    columns = ("payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    assert collect_tuples(records_df, "page_id", *columns) == sorted(expected, key=repr)
    assert collect_tuples(records_df.where("page_id IN (1, 3)"), "url") == [
        ("about:blank",),
        ("https://example.org/a%20b%0D%0AWARC-Type:%20revisit",),
    ]


def test_files_start_with_zstd_dictionary_and_have_one_frame_per_record(spark, archive):
    index = collect_dicts(warc.read_index(spark, str(archive)))
    headers_by_id = {}
    size_without_dict = 0
    for entry in index:
        data = (archive / entry["file"]).read_bytes()
        magic, dict_size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
        frame = data[entry["offset"] : entry["offset"] + entry["length"]]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        raw_header, _, block = record.partition(b"\r\n\r\n")
        version, *lines = raw_header.decode().split("\r\n")
        headers = headers_by_id[entry["record_id"]] = dict(
            line.split(": ", 1) for line in lines
        )
        assert (version, headers["WARC-Date"]) == ("WARC/1.1", "2013-04-03T00:00:00Z")
        assert block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        size_without_dict += len(zstandard.compress(record, 6)) * (
            entry["page_id"] != 7
        )
    assert (
        len(headers_by_id) == len(make_pages())
        and len({entry["file"] for entry in index}) > 1
    )
    assert (
        sum(entry["length"] for entry in index if entry["page_id"] != 7)
        < 0.7 * size_without_dict
    )
    for headers in headers_by_id.values():
        original = headers_by_id[
            headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
        ]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]


def test_fetches_individual_records_by_index(spark, archive):
    index_df = warc.read_index(spark, str(archive)).where("page_id IN (101, 159)")
    fetched = collect_tuples(
        warc.fetch_records(index_df, str(archive)), "page_id", "string(payload)"
    )
    assert fetched == [(101, make_page(101)), (159, make_page(159))]


def test_task_retry_does_not_write_duplicate_records(spark, tmp_path, monkeypatch):
    write_files = warc._write_files

    def write_then_fail_once(*args):
        yield from write_files(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    monkeypatch.setattr(warc, "_write_files", write_then_fail_once)
    rows = [(page_id, "u", make_page(page_id)) for page_id in range(5)]
    archive_dir = str(tmp_path / "crawl")
    assert warc.write_archive(
        make_df(spark, PAGE_SCHEMA, rows), archive_dir
    ).count() == len(rows)
    assert (
        collect_tuples(
            warc.read_archive(spark, archive_dir), "page_id", "url", "string(payload)"
        )
        == rows
    )


def test_reading_truncated_file_raises(spark, archive, tmp_path):
    # The file is deliberately truncated for this test.
    (tmp_path / "cut.warc.zst").write_bytes(
        next(archive.glob("*.warc.zst")).read_bytes()[:-5]
    )
    with pytest.raises(PythonException, match="ends inside a record"):
        warc.read_archive(spark, str(tmp_path)).count()


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_archives_minimal_input_and_rejects_overwrite(spark, tmp_path, rows):
    archive_dir = str(tmp_path / "crawl")
    assert warc.write_archive(
        make_df(spark, PAGE_SCHEMA, rows), archive_dir
    ).count() == len(rows)
    assert warc.read_archive(spark, archive_dir).count() == len(rows)
    with pytest.raises(FileExistsError):
        warc.write_archive(make_df(spark, PAGE_SCHEMA, rows), archive_dir)


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.register("pages", pq.read_table(f"{sample_dir}/pages.parquet"))
        expected = conn.sql(
            queries.get_reference_sql("warc_round_trip")
        ).to_arrow_table()
    assert_same_rows(
        collect_dicts(queries.warc_round_trip(spark, sample_dir)), expected.to_pylist()
    )
