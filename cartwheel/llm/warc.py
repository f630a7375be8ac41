"""Write pages to WARC archives and read the records back.

Archives are WARC 1.1 with one gzip member per record, so a record can be fetched by its offset.
Executors read and write them directly, on any file system that pyarrow supports. Each task attempt
writes its own files, and only files from successful attempts are listed in the manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha1, struct, to_timestamp_ntz
from pyspark.sql.pandas.types import from_arrow_schema

from cartwheel.llm.arrays import SLICE_BYTES, text_slices
from cartwheel.llm.frames import ship_library
from cartwheel.operators.joins import lookup
from cartwheel.sources.files import Files, join_path
from cartwheel.sources.workspace import materialize

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
UNKNOWN_TIME = datetime(1970, 1, 1)

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured": pa.timestamp("us"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_MANIFEST = "manifest"
_NO_URL = "about:blank"
_PAGE_URN = "<urn:cartwheel:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 4
_READ_BYTES = 16 << 10


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or a record does not match its header."""


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    *,
    time_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    ``archive_dir`` must be an absolute path to a new directory. The payload is the UTF-8 encoded
    HTML, or empty if null. Among identical payloads of at least ``min_revisit_bytes``, the page with
    the largest ID is written as a response and the others as revisits that refer to it. Duplicate
    rows are preserved, and a page without an ID is always a response.

    A null or empty URL is written as about:blank; whitespace and non-ASCII characters in a URL are
    percent-encoded. Capture times are UTC and default to ``UNKNOWN_TIME``.
    """
    spark = pages.sparkSession
    ship_library(spark)
    Files(spark, archive_dir).make_folder(archive_dir)
    payload = coalesce("html", lit("")).cast("binary")
    capture_time = col(time_column) if time_column else lit(None)
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce(
            capture_time.cast("timestamp_ntz"), to_timestamp_ntz(lit(str(UNKNOWN_TIME)))
        ).alias("captured"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in text_slices(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        records = (_serialize_page_record(**row) for row in rows)
        for first_record in records:
            filename = f"{uuid4().hex}.warc.gz"
            _write_archive(
                join_path(archive_dir, filename),
                chain([first_record], records),
                archive_bytes,
            )
            yield pa.record_batch({"name": [filename]})

    with_originals = lookup(
        captures, _find_revisits(captures, min_revisit_bytes), ["page_id", "digest"]
    )
    with_originals.mapInArrow(write_partition, "name string").write.parquet(
        join_path(archive_dir, _MANIFEST)
    )


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the response and revisit records of every archive in the manifest, using ``RECORD_SCHEMA``.

    A response's size and SHA-1 are computed from its payload. A revisit has a null payload and
    takes its size and digest from its headers. A corrupt archive raises an error.
    """
    ship_library(spark)
    manifest = spark.read.schema("name string").parquet(
        join_path(archive_dir, _MANIFEST)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for filename in batch["name"].to_pylist():
                yield from _batch_records(
                    _read_archive(join_path(archive_dir, filename))
                )

    schema = from_arrow_schema(RECORD_SCHEMA, prefer_timestamp_ntz=True)
    return manifest.repartitionByRange(max(manifest.count(), 1), "name").mapInArrow(
        read_partition, schema
    )


def with_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit from :func:`read_archives` with the payload of the response it refers to.

    A revisit whose response is missing keeps a null payload, and duplicate responses do not fan out
    the join. Only revisits are joined, so a heavily revisited page is split like any other hot key.
    The records are materialized because they are read three times.
    """
    records = materialize(records)
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    join_keys = ["refers_to", "payload_digest"]
    originals = responses.select(
        col("page_id").alias("refers_to"), "payload_digest", "payload"
    ).dropDuplicates(join_keys)
    return responses.unionByName(
        lookup(records.where(is_revisit).drop("payload"), originals, join_keys)
    )


def fetch_record(archive_uri: str, offset: int, length: int) -> dict:
    """Read a single record using its offset and length from the capture index."""
    fs, path = FileSystem.from_uri(archive_uri)
    with fs.open_input_file(path) as file:
        return _parse_record(gzip.decompress(file.read_at(length, offset)))


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate an ``original``. Payloads are dropped before the shuffle, so hot digests are cheap."""
    eligible = captures.where(
        (F.length("payload") >= min_bytes) & col("page_id").isNotNull()
    )
    digests = materialize(eligible.drop("payload"))
    originals = (
        digests.groupBy("digest")
        .agg(
            F.max(struct("page_id", "captured", "url")).alias("original"),
            F.min("page_id").alias("least"),
        )
        .where(col("least") < col("original.page_id"))
    )
    duplicates = lookup(digests, originals, "digest", "inner").where(
        col("page_id") < col("original.page_id")
    )
    return materialize(duplicates.select("page_id", "digest", "original").distinct())


def _serialize_page_record(
    page_id: int | None,
    url: str | None,
    captured: datetime,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id),
        "WARC-Date": _format_date(captured),
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["page_id"]),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": _format_date(original["captured"]),
        }
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return _serialize_record(
        warc_headers, http_header if original else http_header + payload
    )


def _make_record_id(page_id: int | None) -> str:
    return f"<{uuid4().urn}>" if page_id is None else f"{_PAGE_URN}{page_id}>"


def _parse_page_id(record_id: str) -> int | None:
    return (
        int(record_id[len(_PAGE_URN) : -1]) if record_id.startswith(_PAGE_URN) else None
    )


def _format_date(timestamp: datetime) -> str:
    return timestamp.isoformat() + "Z"


def _encode_uri(url: str | None) -> str:
    return quote(url or _NO_URL, safe=punctuation)


def _serialize_header(start_line: str, fields: dict) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _serialize_record(warc_headers: dict, block: bytes) -> bytes:
    content = (
        _serialize_header("WARC/1.1", warc_headers | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(content, _GZIP_LEVEL, mtime=0)


def _write_archive(archive_uri: str, records: Iterator[bytes], max_bytes: int) -> None:
    """Write records until the archive reaches ``max_bytes`` or the iterator is exhausted."""
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(None),
        "WARC-Date": _format_date(UNKNOWN_TIME),
        "Content-Type": "application/warc-fields",
    }
    fs, path = FileSystem.from_uri(archive_uri)
    with fs.open_output_stream(path, compression=None, buffer_size=SLICE_BYTES) as file:
        bytes_written = file.write(
            _serialize_record(
                warcinfo_headers,
                b"software: cartwheel\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        for record in records:
            bytes_written += file.write(record)
            if bytes_written >= max_bytes:
                return


def _read_archive(archive_uri: str) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(archive_uri)
    with fs.open_input_stream(path, compression=None, buffer_size=SLICE_BYTES) as file:
        try:
            for offset, length, content in _gzip_members(file):
                if record := _parse_record(content):
                    yield record | {
                        "archive": archive_uri,
                        "offset": offset,
                        "length": length,
                    }
        except (zlib.error, DamagedArchiveError) as error:
            raise DamagedArchiveError(f"{archive_uri}: {error}") from error


def _gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_BYTES)):
                raise DamagedArchiveError(f"the record at byte {offset} is cut short")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(content: bytes) -> dict:
    """Parse a response or revisit record. Return an empty dict for other record types."""
    warc_headers, body = _split_header(content)
    if len(body) != int(warc_headers["content-length"]) + len(_BLANK_LINE):
        raise DamagedArchiveError(
            f"{warc_headers['warc-record-id']} does not have its stated length"
        )
    if warc_headers["warc-type"] not in ("response", "revisit"):
        return {}
    is_response = warc_headers["warc-type"] == "response"
    http_headers, payload = _split_header(body[: -len(_BLANK_LINE)])
    digest = base64.b32decode(warc_headers["warc-payload-digest"].removeprefix("sha1:"))
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise DamagedArchiveError(
            f"{warc_headers['warc-record-id']} does not have its stated digest"
        )
    return {
        "page_id": _parse_page_id(warc_headers["warc-record-id"]),
        "url": warc_headers["warc-target-uri"],
        "captured": datetime.fromisoformat(warc_headers["warc-date"].removesuffix("Z")),
        "record_type": warc_headers["warc-type"],
        "refers_to": _parse_page_id(warc_headers.get("warc-refers-to", "")),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += record["length"] + record["payload_bytes"]
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)
