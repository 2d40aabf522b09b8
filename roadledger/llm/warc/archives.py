"""Write pages to WARC files and read WARC files as DataFrames, on any file system that Spark supports."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from roadledger.functions.sql import alias_columns
from roadledger.llm.common.tables import stored
from roadledger.llm.warc.records import (
    CorruptArchiveError,
    Record,
    compress_record,
    gzip_member,
    parse_archive,
    parse_fields,
    split_http,
)
from roadledger.operators.joins import lookup_join
from roadledger.sources.folder import Folder

# Spark reads each file whole, so roll over to a new file after the capture that reaches this size.
FILE_BYTES = 16 << 20
BATCH_BYTES = 8 << 20

PAGE_ID_FIELD = "page-id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Record type of the placeholder row emitted for the unreadable remainder of a file.
CORRUPT_RECORD_TYPE = "damaged"

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "other_fields": _FIELDS_TYPE,
        "http_line": pa.string(),
        "block_fields": _FIELDS_TYPE,
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "record_no": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a capture in the new directory ``location``.

    A capture consists of a response with the UTF-8 HTML as its payload, a concurrent request, and a concurrent
    metadata record with the page id. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the largest id gets the response, and the others get a revisit record that refers to it. Regardless of page
    size, no file exceeds ``file_bytes`` by more than its last capture.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. A null id sorts lowest and is omitted
    from the metadata. Duplicate rows share the same record ids and therefore form one capture. Other columns are
    ignored, and empty input produces a directory with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    payloads = payloads.selectExpr("*", "unhex(sha1(payload)) AS digest")
    dedup_candidates = payloads.where(f"length(payload) >= {min_revisit_bytes}")
    digest_stats = dedup_candidates.groupBy("digest").agg(
        *alias_columns(original="max(page_id)", copies="count(*)")
    )
    originals = stored(digest_stats.where("copies > 1").drop("copies"))
    captures = lookup_join(
        payloads, originals, "digest", spread_by="page_id"
    ).selectExpr(
        "page_id",
        "url",
        "digest",
        "payload",
        "IF(page_id <=> original, NULL, original) AS original",
    )

    def serialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = (
            _serialise_capture(date=date, **page.as_py())
            for batch in batches
            for page in batch.to_struct_array()
        )
        for content in _iter_file_contents(members, file_bytes):
            yield pa.record_batch(
                {"content": pa.array([_encode_for_text_writer(content)], pa.binary())}
            )

    files = captures.mapInArrow(serialise_partition, "content binary").selectExpr(
        "string(content)"
    )
    files.write.option("maxRecordsPerFile", 1).text(
        location, compression="none", lineSep="\0"
    )
    folder = Folder(pages.sparkSession, location)
    for name in folder.names("part-*.txt"):
        folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_records(
    spark: SparkSession, location: str, keep_payloads: bool = True
) -> DataFrame:
    """Read one row per record from the ``.warc`` and ``.warc.gz`` files under ``location``, each smaller than 2 GB.

    For an HTTP message, ``http_line`` is the start line, ``block_fields`` the headers and ``payload`` the body. Any
    other block is used as the payload, and a WARC fields block is also parsed into ``block_fields``. ``payload_bytes``
    and the base32 SHA-1 ``payload_digest`` are computed from the bytes read, even if ``keep_payloads`` is false.

    A missing record id is derived from ``file`` and ``record_no``. For a truncated or corrupt file, the records before
    the error are returned, followed by a ``damaged`` record with the ``error`` in its ``other_fields``.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for row in _parse_file_rows(
                    path, memoryview(content.as_buffer()).cast("B")
                ):
                    rows.append(row if keep_payloads else row | {"payload": None})
                    if (size := size + row["payload_bytes"] + 1024) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = spark.read.load(
        location,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _serialise_capture(
    page_id: int | None,
    url: str | None,
    digest: bytes,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    def build_record_id(role: str, target_page_id: int | None = page_id) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_page_id}/{digest.hex()}/{role}').urn}>"

    def build_record(
        role: str,
        record_type: str,
        content_type: str,
        block: bytes,
        extra_fields: dict[str, str],
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": build_record_id(role),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return compress_record(
            {**fields, **extra_fields, "Content-Type": content_type}, block
        )

    uri = quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
    host, path = re.match("(?:[^/]*//([^/?#]*))?/?([^#]*)", uri).groups("")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    reply_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    metadata = "" if page_id is None else f"{PAGE_ID_FIELD}: {page_id}\r\n"

    reply_type = "response"
    payload_fields = {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}"
    }
    if original is not None:
        reply_type, payload = "revisit", b""
        payload_fields |= {
            "WARC-Refers-To": build_record_id("reply", original),
            "WARC-Profile": REVISIT_PROFILE,
        }
    concurrent_fields = {"WARC-Concurrent-To": build_record_id("reply")}
    return (
        build_record(
            "reply",
            reply_type,
            "application/http; msgtype=response",
            reply_header.encode() + payload,
            payload_fields,
        )
        + build_record(
            "request",
            "request",
            "application/http; msgtype=request",
            request.encode(),
            concurrent_fields,
        )
        + build_record(
            "metadata",
            "metadata",
            "application/warc-fields",
            metadata.encode(),
            concurrent_fields,
        )
    )


def _iter_file_contents(captures: Iterable[bytes], file_bytes: int) -> Iterator[bytes]:
    buffer, size = [], 0
    for capture in captures:
        buffer.append(capture)
        if (size := size + len(capture)) >= file_bytes:
            yield b"".join(buffer)
            buffer, size = [], 0
    if buffer:
        yield b"".join(buffer)


def _encode_for_text_writer(members: bytes) -> bytes:
    """Strip the trailing zero byte from gzip members; Spark's text writer restores it as the line separator.

    It is the most significant byte of the last member's size. If it is non-zero, an empty member, which always ends
    in zero, is appended first.
    """
    return (members if members[-1] == 0 else members + gzip_member(b""))[:-1]


def _parse_file_rows(path: str, content: memoryview) -> Iterator[dict]:
    record_no = 0
    try:
        for record in parse_archive(content):
            yield _record_to_row(record, path, record_no)
            record_no += 1
    except CorruptArchiveError as error:
        yield _record_to_row(
            Record({"warc-type": CORRUPT_RECORD_TYPE, "error": str(error)}, b""),
            path,
            record_no,
        )


def _record_to_row(record: Record, path: str, record_no: int) -> dict:
    fields, payload = record
    content_type = fields.get("content-type", "").lower()
    http_line = None
    block_fields = None
    if content_type.startswith("application/http"):
        http_line, block_fields, payload = split_http(payload)
    elif content_type.startswith("application/warc-fields"):
        block_fields = parse_fields(payload)
    return {
        "record_id": fields.pop("warc-record-id", "").strip("<>")
        or f"{path}#{record_no}",
        "record_type": fields.pop("warc-type", "").lower(),
        "concurrent_to": re.findall("<([^>]+)>", fields.pop("warc-concurrent-to", "")),
        "refers_to": fields.pop("warc-refers-to", "").strip("<>") or None,
        "target_uri": fields.pop("warc-target-uri", "").strip("<>") or None,
        "date": fields.pop("warc-date", None),
        "other_fields": fields,
        "http_line": http_line,
        "block_fields": block_fields,
        "payload_bytes": len(payload),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload": payload,
        "file": path,
        "record_no": record_no,
    }
