"""Tests for WARC write/read round trips and for capture assembly from synthetic archives."""

import base64
import gzip
import hashlib
import random
import zlib

import pyarrow.parquet as pq
import pytest

from roadledger.llm import queries
from roadledger.llm.warc.archives import read_records, write_archives
from roadledger.llm.warc.records import CorruptArchiveError, parse_archive
from roadledger.llm.warc.transactions import assemble_captures
from tests.llm.corpus import index_by_id, write_tables

# A payload that imitates the end of a record and the start of another.
WARC_LIKE_PAYLOAD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\x00é"
)


def expected_rows(pages: list[tuple]) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    original_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if original_ids[payload] == page_id
            else ("revisit", original_ids[payload])
        )
        for page_id, payload in sorted(payloads.items())
    ]


def record(
    record_type: str, record_id: str, *concurrent_ids: str, block: str = ""
) -> bytes:
    links = "".join(
        f"warc-concurrent-to:\r\n <{concurrent_id}>\r\n"
        for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{links}Content-Length: {len(block)}"
    return f"{header}\r\n\r\n{block}\r\n\r\n".encode()


def test_archived_pages_query_on_sample_pages(spark, folders):
    pages = [
        tuple(row.values())
        for row in pq.read_table(f"{folders['given']}/pages.parquet").to_pylist()
    ]
    assert sorted(
        row[:5] for row in queries.archived_pages(spark, folders["given"]).collect()
    ) == expected_rows(pages)


@pytest.mark.parametrize("copies", [0, 300])
def test_revisits_and_edge_case_pages(unbroadcast, tmp_path, copies):
    pages = [
        (key, f"http://example.org/{key}", "same" if key % 3 else f"own {key}")
        for key in range(copies)
    ]
    edge_cases = [
        (-1, None, None),
        (-2, "", ""),
        (-3, "http://a/\r\nX: y é", WARC_LIKE_PAYLOAD),
        *[(-4, "x", WARC_LIKE_PAYLOAD)] * 2,
    ]
    pages += edge_cases if copies else []
    actual = queries.archived_pages(
        unbroadcast, write_tables(tmp_path, pages=pages)
    ).collect()
    assert sorted(row[:5] for row in actual) == expected_rows(pages)


def test_records_are_gzipped_individually_and_payloads_round_trip(spark, tmp_path):
    pages = [
        (1, "https://example.org/a?b=c#d", WARC_LIKE_PAYLOAD),
        (2, "http://a.example", "é" * 3_000_000),
        (None, None, "x"),
    ]
    write_archives(
        queries.read_table(spark, write_tables(tmp_path, pages=pages), "pages"),
        str(tmp_path / "out"),
    )
    remaining = b"".join(
        path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    )
    members = []
    while remaining:
        members.append((decompressor := zlib.decompressobj(31)).decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert len(members) == 9
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )

    captures = assemble_captures(read_records(spark, str(tmp_path / "out"))).collect()
    by_page_id = {row.metadata[0].block_fields.get("page-id"): row for row in captures}
    payloads = {key: row.response.payload.decode() for key, row in by_page_id.items()}
    assert payloads == {"1": WARC_LIKE_PAYLOAD, "2": pages[1][2], None: "x"}
    assert by_page_id["1"].request.http_line == "GET /a?b=c HTTP/1.1"
    assert by_page_id["1"].request.block_fields == {"host": "example.org"}
    assert (
        by_page_id["1"].target_uri == pages[0][1]
        and by_page_id["1"].response.http_line == "HTTP/1.1 200 OK"
    )


def test_files_roll_over_at_byte_threshold_regardless_of_page_size(spark, tmp_path):
    rng = random.Random(0)
    pages = [
        (key, "http://a.example", rng.randbytes(10_000 if key % 2 else 10).hex())
        for key in range(60)
    ]
    pages_df = queries.read_table(spark, write_tables(tmp_path, pages=pages), "pages")
    write_archives(pages_df.coalesce(1), str(tmp_path / "out"), file_bytes=50_000)
    sizes = sorted(path.stat().st_size for path in (tmp_path / "out").glob("*.warc.gz"))
    assert len(sizes) > 5 and 50_000 <= sizes[1] and sizes[-1] < 70_000
    responses = (
        read_records(spark, str(tmp_path / "out"))
        .filter("record_type = 'response'")
        .collect()
    )
    assert sorted(row.payload.decode() for row in responses) == sorted(
        html for _, _, html in pages
    )


def test_records_are_joined_across_files_regardless_of_link_direction(
    unbroadcast, tmp_path
):
    first = [
        record("warcinfo", "info"),
        record("request", "q1", "r1"),
        record("response", "r2", "q2", block="two"),
    ]
    first += [
        record("metadata", "m2", "q2"),
        record("request", "q3", "r3"),
        record("request", "q4", "lost"),
    ]
    second = [
        record("response", "r1", block="one"),
        record("metadata", "m1", "r1", "q1"),
        record("request", "q2"),
    ]
    second += [
        record("revisit", "r3", "q3"),
        record("metadata", "m4", "lost"),
        record("request", "q1", "r1"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(first))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(second)))
    captures = assemble_captures(read_records(unbroadcast, str(tmp_path)))
    record_columns = ("request", "response", "metadata", "others")
    record_ids_df = captures.select(
        "capture_id", *(f"{column}.record_id" for column in record_columns)
    )
    assert {key: row[1:] for key, row in index_by_id(record_ids_df).items()} == {
        "r1": ("q1", "r1", ["m1"], ["q1"]),
        "r2": ("q2", "r2", ["m2"], []),
        "r3": ("q3", "r3", [], []),
        "lost": ("q4", None, ["m4"], []),
        "info": (None, None, [], ["info"]),
    }


def test_large_capture_is_split_across_rows_and_corruption_is_reported(spark, tmp_path):
    metadata_records = b"".join(record("metadata", f"m{i}", "r") for i in range(500))
    # The file is intentionally truncated.
    (tmp_path / "a.warc").write_bytes(
        record("response", "r")
        + metadata_records
        + record("response", "cut", block="long")[:-6]
    )
    rows = assemble_captures(
        read_records(spark, str(tmp_path)), records_per_row=50
    ).collect()
    sizes = [len(row.metadata) for row in rows]
    assert (
        sum(sizes) == 500
        and max(sizes) < 100
        and [row.part for row in rows if row.response] == [0]
    )
    assert [other.record_type for row in rows for other in row.others] == ["damaged"]


def test_heavily_duplicated_capture_is_split_across_rows(unbroadcast, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        (record("response", "r", block="body") + record("request", "q", "r")) * 1500
    )
    rows = assemble_captures(
        read_records(unbroadcast, str(tmp_path)), records_per_row=100
    ).collect()
    record_numbers = [
        [rec.record_no for rec in (row.request, row.response, *row.others) if rec]
        for row in rows
    ]
    assert sorted(number for numbers in record_numbers for number in numbers) == list(
        range(3000)
    )
    assert max(map(len, record_numbers)) < 200 and [
        (row.capture_id, row.part) for row in rows if row.response
    ] == [("r", 0)]


# Each ending is intentionally corrupt.
@pytest.mark.parametrize(
    "ending",
    [b"junk", gzip.compress(record("request", "b"))[:-12], gzip.compress(b"x\r\n\r\n")],
)
def test_yields_valid_records_before_raising_on_corruption(ending):
    records = parse_archive(
        memoryview(gzip.compress(record("response", "a", block="body")) + ending)
    )
    assert next(records).block == b"body"
    with pytest.raises(CorruptArchiveError):
        list(records)
