import gzip
import hashlib
import io
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest

from seasongap.llm.warc import (
    Chunk,
    extract_header_field,
    build_page_index,
    build_page_records,
    read_archives,
    read_records,
    write_archives,
    write_records,
)
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import bag

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Synthetic page payloads. The first mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40
SMALL, LARGE = "é" * 49 + "x", "é" * 50

RESOURCE_HEADER_TEMPLATE = "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <a>\r\ncontent-length: {}\r\n\r\n"


def get_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), hashlib.sha256(payload).hexdigest()


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    expected = [
        ((5, "http://a", LARGE), "revisit", 3),
        ((3, "http://b", LARGE), "response", None),
        ((3, "http://b", LARGE), "revisit", 3),
        ((None, None, LARGE), "revisit", 3),
        ((6, "http://c", SMALL), "response", None),
        ((6, "http://c", SMALL), "response", None),
        ((7, "http://d\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD), "response", None),
        ((8, "", None), "response", None),
        ((9, "http://é", ""), "response", None),
        ((None, "http://f", "y" * 300_000), "response", None),
    ]
    pages = with_conflicting_columns(
        make_df(spark, [page for page, *_ in expected], PAGES_SCHEMA)
    )
    output_dir = str(tmp_path / "with space")

    write_archives(
        build_page_records(pages, chunk_bytes=101), output_dir, archive_bytes=900
    )
    chunks = read_archives(spark, output_dir, chunk_bytes=77)

    expected_index = [
        (page[0], *get_length_and_digest(page[2]), warc_type, original_id)
        for page, warc_type, original_id in expected
    ]
    assert bag(build_page_index(chunks).collect()) == bag(expected_index)
    assert chunks.select("record_id").distinct().count() == len(expected)
    assert len(list(tmp_path.glob("*/*.warc.gz"))) > 2


def test_each_record_is_a_standard_gzip_member(spark, tmp_path):
    pages = make_df(
        spark, [(1, "http://a", "<p>"), (1, "http://a", "<p>")], PAGES_SCHEMA
    )

    write_archives(
        build_page_records(pages, datetime(2020, 1, 2, tzinfo=UTC)), str(tmp_path)
    )

    (archive,) = tmp_path.glob("*.warc.gz")
    decompressor = zlib.decompressobj(31)
    header, _, block = (
        decompressor.decompress(archive.read_bytes()).decode().partition("\r\n\r\n")
    )
    version, *lines = header.split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert version == "WARC/1.1" and decompressor.eof and decompressor.unused_data
    assert block.startswith("HTTP/1.1 200 OK\r\n") and block.endswith(
        "\r\n\r\n<p>\r\n\r\n"
    )
    assert fields.pop("WARC-Record-ID").startswith("<urn:uuid:")
    assert fields == {
        "WARC-Type": "response",
        "WARC-Date": "2020-01-02T00:00:00Z",
        "WARC-Target-URI": "http://a",
        "WARC-Payload-Digest": f"sha256:{get_length_and_digest('<p>')[1]}",
        "Page-ID": "1",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block) - 4),
    }


def test_external_archives_are_chunked_with_running_digests_and_round_trip(
    spark, tmp_path
):
    record = RESOURCE_HEADER_TEMPLATE.format(7).encode() + b"abcdefg\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record)

    chunks = read_archives(spark, str(tmp_path), chunk_bytes=3)
    write_archives(
        chunks.filter(extract_header_field("WARC-Type") == "resource"),
        f"{tmp_path}/copy",
    )

    rows = chunks.select(
        "chunk_no", "is_last", "bytes_so_far", "sha256_so_far"
    ).collect()
    assert rows == [
        (n, n == 2, *get_length_and_digest("abcdefg"[: 3 * n + 3])) for n in range(3)
    ]
    assert [gzip.decompress(f.read_bytes()) for f in tmp_path.glob("copy/*.gz")] == [
        record
    ]


def test_files_from_failed_task_attempts_are_ignored(spark, tmp_path):
    write_archives(
        build_page_records(make_df(spark, [(1, "http://a", "x")], PAGES_SCHEMA)),
        str(tmp_path),
    )
    (tmp_path / "left-behind.warc.gz").write_bytes(
        next(tmp_path.glob("*.gz")).read_bytes()[:-9]
    )

    assert read_archives(spark, str(tmp_path)).count() == 1


def test_large_record_is_streamed_with_bounded_memory():
    chunk_data = bytes(1 << 16)
    num_chunks = 1000
    archive = io.BytesIO()
    header = RESOURCE_HEADER_TEMPLATE.format(num_chunks * len(chunk_data))
    tracemalloc.start()

    write_records(
        (
            Chunk("<a>", n, n == num_chunks - 1, header, b"", chunk_data)
            for n in range(num_chunks)
        ),
        archive,
        0,
    )
    archive.seek(0)
    size = max(
        chunk.bytes_so_far
        for chunk in read_records(gzip.open(archive), len(chunk_data))
    )

    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == num_chunks * len(chunk_data) and peak_memory < size / 20


@pytest.mark.parametrize("numbers", [[1], [0, 2], [0, 1], [0, 0]])
def test_writing_incomplete_record_raises(numbers):
    chunks = [
        Chunk("<a>", n, n == 2, RESOURCE_HEADER_TEMPLATE.format(3), b"", b"x")
        for n in numbers
    ]

    with pytest.raises(ValueError, match="<a>"):
        write_records(chunks, io.BytesIO(), 1000)


@pytest.mark.parametrize(
    "archive", [RESOURCE_HEADER_TEMPLATE.format(9) + "short", "<html>\r\n\r\n"]
)
def test_reading_corrupt_archive_raises(archive):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(archive.encode()), 4))


def test_empty_table(spark, tmp_path):
    write_archives(build_page_records(make_df(spark, [], PAGES_SCHEMA)), str(tmp_path))

    assert build_page_index(read_archives(spark, str(tmp_path))).collect() == []
