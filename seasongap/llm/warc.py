"""Read and write WARC archives as a table of chunks, so that no record has to fit in memory.

A record consists of consecutive rows with the same ``record_id`` and a zero-based ``chunk_no``.
Each row holds a payload slice in ``data``, the record's ``warc_head`` and ``http_head``, and an
``is_last`` flag. The reader and writer both stream these rows, so one archive can be filtered into
another chunk by chunk.

Tasks open files directly through ``pyarrow.fs``, so the folder must be accessible to all executors
at the same path or URI, such as on a shared mount, HDFS or S3.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from seasongap.folders import Folder, freeing_shuffle_files, materialize
from seasongap.llm.columns import string_or_empty
from seasongap.operators.joins import join_skewed

CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 256 << 20
GZIP_LEVEL = 1

# Below this size, a duplicate payload takes less space than the revisit headers that replace it.
MIN_REVISIT_BYTES = 100

# Lists a folder's committed archives, excluding files from failed or duplicate task attempts.
MANIFEST = "_manifest"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "warc_head": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha256_so_far": pa.string(),
    }
)


class Chunk(NamedTuple):
    """A row of the chunk table. The reader populates the cumulative payload size and digest."""

    record_id: str
    chunk_no: int
    is_last: bool
    warc_head: str
    http_head: bytes
    data: bytes
    bytes_so_far: int | None = None
    sha256_so_far: str | None = None


def build_page_records(
    pages: DataFrame,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one chunked WARC record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest ``page_id``
    becomes a response record and the rest become revisit records. Null ids sort last, ties are
    broken by ascending URL, and duplicate rows each get their own record. Null html becomes an
    empty payload and a null URL becomes ``about:blank``. Empty input produces no records, and
    other columns are ignored.

    Duplicate payloads are dropped before the shuffle, however many there are.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = string_or_empty("html").cast("binary")
    page_id = F.col("page_id").cast("bigint")
    captures = pages.select(
        F.struct(
            page_id.isNull().alias("no_id"), page_id.alias("id"), _escape_uri("url")
        ).alias("page"),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    # Keep small payloads inline. Large payloads are written once, with their first page.
    is_large = F.col("size") >= min_revisit_bytes
    pruned = captures.withColumn("payload", F.when(~is_large, F.col("payload")))
    capture_counts = materialize(pruned.groupBy(*pruned.columns).count())
    originals = (
        capture_counts.where(is_large)
        .groupBy("digest")
        .agg(F.min("page").alias("original"))
    )
    small_or_revisits = (
        join_skewed(capture_counts, originals, "digest", "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
        .where((F.col("copy") > 1) | ~F.col("original").eqNullSafe(F.col("page")))
    )
    responses = captures.groupBy("digest", "size").agg(
        F.min("page").alias("page"),
        F.first("payload").alias("payload"),
        F.lit(1).alias("copy"),
    )
    records = responses.where(is_large).unionByName(
        small_or_revisits.drop("count"), allowMissingColumns=True
    )
    return _split_into_chunks(_with_headers(records, warc_date), chunk_bytes)


def write_archives(
    chunks: DataFrame, output_dir: str, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Stream records to ``.warc.gz`` files in ``output_dir``, with one gzip member per record.

    A record's chunks must be consecutive and in order within one partition, as produced by
    :func:`build_page_records` and :func:`read_archives`. Each task attempt writes its own files and
    only successful attempts are committed to the manifest, so executor loss does not duplicate
    records. Fails if the folder already has a manifest.
    """
    spark = chunks.sparkSession
    folder_uri = Folder(chunks.sparkSession, output_dir).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder_uri)
        rows = (
            Chunk(*row) for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for first_chunk in rows:
            name = f"{uuid.uuid4().hex}.warc.gz"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{name}", None, 1 << 20) as archive:
                record_count = write_records(
                    chain([first_chunk], rows), archive, archive_bytes
                )
            yield pa.record_batch({"name": [name], "records": [record_count]})

    manifest = chunks.select(*Chunk._fields[:6]).mapInArrow(
        write_partition, "name STRING, records BIGINT"
    )
    with freeing_shuffle_files(spark):
        manifest.write.parquet(f"{output_dir}/{MANIFEST}/archives")


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all records in ``input_dir`` as chunks, with ``bytes_so_far`` and ``sha256_so_far``.

    Reads the archives listed in the manifest, or all ``.warc`` and ``.warc.gz`` files if there is
    none. A record's last chunk holds the size and digest of the full payload; an empty payload
    yields one empty chunk. A corrupt or truncated archive fails the job.
    """
    folder = Folder(spark, input_dir)
    folder_uri = folder.uri
    if folder.contains(MANIFEST):
        archive_names = spark.read.parquet(f"{input_dir}/{MANIFEST}/archives").select(
            "name"
        )
    else:
        listing = spark.read.load(
            folder_uri, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
        )
        archive_names = listing.select(F.substring_index("path", "/", -1).alias("name"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder_uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with fs.open_input_stream(f"{path}/{name}") as archive:
                yield from _batch_chunks(
                    read_records(io.BufferedReader(archive, 1 << 20), chunk_bytes)
                )

    partitioned_names = archive_names.repartition(max(archive_names.count(), 1))
    return partitioned_names.mapInArrow(
        read_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Return the page id, payload size and digest, record type and original page of each record.

    Expects records from :func:`build_page_records` that were read back from an archive. Size and
    digest are computed from the bytes read. A revisit inherits them from the response it
    ``refers_to``, or gets nulls if that response is not in the input.
    """
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            extract_header_field("Page-ID").cast("bigint").alias("page_id"),
            extract_header_field("WARC-Type").alias("record_type"),
            F.coalesce(extract_header_field("WARC-Refers-To"), "record_id").alias(
                "stored_in"
            ),
            "bytes_so_far",
            "sha256_so_far",
        )
    )
    payloads = records.where("record_type = 'response'").select(
        "stored_in",
        F.col("page_id").alias("original"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("sha256_so_far").alias("payload_digest"),
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original")).alias(
        "refers_to"
    )
    resolved = join_skewed(records, payloads, "stored_in", "left")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def extract_header_field(name: str) -> Column:
    """Extract a field's value from ``warc_head``, returning null if it is missing or empty."""
    return F.nullif(F.regexp_extract("warc_head", _field_pattern(name), 1), F.lit(""))


def write_records(chunks: Iterable[Chunk], archive: BinaryIO, max_bytes: int) -> int:
    """Write records until the input ends or ``archive`` reaches ``max_bytes``; return the count."""
    record_count, expected_key = 0, None
    for chunk in chunks:
        if (chunk.record_id, chunk.chunk_no) != (expected_key or (chunk.record_id, 0)):
            raise ValueError(
                f"chunk {chunk.chunk_no} of {chunk.record_id} is out of order"
            )
        if chunk.chunk_no == 0:
            compressor = zlib.compressobj(GZIP_LEVEL, wbits=31)
            archive.write(
                compressor.compress(chunk.warc_head.encode() + chunk.http_head)
            )
            remaining_bytes = int(
                _parse_header_field(chunk.warc_head, "Content-Length")
            ) - len(chunk.http_head)
        archive.write(compressor.compress(chunk.data))
        remaining_bytes -= len(chunk.data)
        expected_key = (chunk.record_id, chunk.chunk_no + 1)
        if chunk.is_last:
            if remaining_bytes:
                raise ValueError(
                    f"the chunks of {chunk.record_id} do not add up to its length"
                )
            archive.write(compressor.compress(_RECORD_END) + compressor.flush())
            record_count = record_count + 1
            expected_key = None
            if archive.tell() >= max_bytes:
                break
    if expected_key:
        raise ValueError(f"the last chunk of {expected_key[0]} is missing")
    return record_count


def read_records(archive: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Stream an uncompressed archive, keeping only one chunk in memory at a time."""
    while header := _read_header(archive, _MAX_HEADER_BYTES).decode(errors="replace"):
        record_id = _parse_header_field(header, "WARC-Record-ID")
        length = _parse_header_field(header, "Content-Length")
        if not header.startswith("WARC/") or not length.isdigit():
            raise ValueError(f"not the start of a WARC record: {header[:40]!r}")
        is_http = _parse_header_field(header, "Content-Type").startswith(
            "application/http"
        )
        http_header = _read_header(
            archive, min(int(length), _MAX_HEADER_BYTES) * is_http
        )
        size = int(length) - len(http_header)
        bytes_read = 0
        digest = hashlib.sha256()
        for chunk_no in count():
            data = archive.read(read_size := min(chunk_bytes, size - bytes_read))
            bytes_read += read_size
            if len(data) < read_size or (
                bytes_read == size and archive.read(4) != _RECORD_END
            ):
                raise ValueError(f"record {record_id} is cut off")
            digest.update(data)
            yield Chunk(
                record_id,
                chunk_no,
                bytes_read == size,
                header,
                http_header,
                data,
                bytes_read,
                digest.hexdigest(),
            )
            if bytes_read == size:
                break


def _escape_uri(col_name: str) -> Column:
    """Percent-encode line breaks, which would otherwise terminate the header field."""
    uri = F.coalesce(
        F.nullif(string_or_empty(col_name), F.lit("")), F.lit("about:blank")
    )
    return F.regexp_replace(F.regexp_replace(uri, "\r", "%0D"), "\n", "%0A").alias(
        "uri"
    )


def _record_id(page: Column, copy_no: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    name_hash = F.md5(F.concat_ws("\n", copy_no, "digest", page["uri"], page["id"]))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _with_headers(records: DataFrame, warc_date: str) -> DataFrame:
    is_revisit = F.col("original").isNotNull()
    record_id = _record_id(F.col("page"), F.col("copy"))
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, "size").cast("binary")
    payload = F.coalesce("payload", F.lit(b""))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("page.uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"), F.lit(1))),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "Page-ID": F.col("page.id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(payload),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return records.select(
        record_id.alias("record_id"),
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n")).alias(
            "warc_head"
        ),
        http_header.alias("http_head"),
        payload.alias("payload"),
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    last_chunk_no = F.greatest(F.ceil(F.length("payload") / chunk_bytes) - 1, F.lit(0))
    exploded = records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    )
    start = (F.col("chunk_no") * chunk_bytes + 1).cast("int")
    chunk_columns = {
        "is_last": F.col("chunk_no") == last_chunk_no,
        "data": F.substring("payload", start, chunk_bytes),
    }
    return exploded.withColumns(chunk_columns).drop("payload")


def _field_pattern(name: str) -> str:
    return rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"


def _parse_header_field(header: str, name: str) -> str:
    match = re.search(_field_pattern(name), header)
    return match[1].strip() if match else ""


def _read_header(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, limited to ``max_bytes``."""
    lines = []
    while line := archive.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _batch_chunks(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
    for first_chunk in chunks:
        rows, batch_bytes = [], 0
        for chunk in chain([first_chunk], chunks):
            rows.append(chunk)
            batch_bytes += len(chunk.data) + len(chunk.warc_head) + len(chunk.http_head)
            if batch_bytes >= _BATCH_BYTES:
                break
        yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)
