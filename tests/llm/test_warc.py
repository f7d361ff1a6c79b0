"""All pages, URLs and archives in this file are synthetic test data."""

import gzip
import hashlib
import zlib

import pytest

from tests.llm.rows import sort_rows, table, collect_sorted_tuples
from twinframe.llm import assemble_captures, read_warc, write_warc
from twinframe.llm.jobs import warc_captures

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "é" * 40
ROWS = [
    (7, "https://a.example/x?y=1#z", WARC_LIKE_PAYLOAD),
    (3, "https://b.example/ü\r\nWARC-Type: request", WARC_LIKE_PAYLOAD),
    (None, None, WARC_LIKE_PAYLOAD),
    (-1, "", None),
    (4, "https://a.example", ""),
    *[(n, "https://a.example/short", "x" * 99) for n in (10, 11)],
    *[(n, "https://a.example/enough", "é" * 50) for n in (12, 13, 13, 12)],
    (20, "https://a.example/long", "<p>long</p>" * 1_000_000),
]


def record(record_type, record_id, *concurrent_ids, block=b""):
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <urn:{ref_id}>\r\n" for ref_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:{record_id}>\r\n{concurrent_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_round_trip_preserves_page_payloads(spark, tmp_path):
    table(spark, ROWS, PAGE_SCHEMA, "digest payload original").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, _, html in set(ROWS):
        payload = (html or "").encode()
        refers_to = {7: 3, None: 3, 13: 12}.get(page_id)
        record_type = "revisit" if refers_to else "response"
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, len(payload), digest, record_type, refers_to))
    captures_df = warc_captures(spark, str(tmp_path), f"{tmp_path}/odd name 100%[1]")
    assert collect_sorted_tuples(captures_df, "*") == sort_rows(expected)


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    folder = tmp_path / "archives"
    assert (
        write_warc(table(spark, ROWS[:5], PAGE_SCHEMA), str(folder), max_file_bytes=1)
        == 5
    )
    files = list(folder.iterdir())
    assert len(files) == 5
    first_member = zlib.decompressobj(31).decompress(files[0].read_bytes())
    assert first_member.startswith(b"WARC/1.1\r\nWARC-Type: request\r\n")
    assert first_member.count(b"WARC-Record-ID") == 1

    captures = assemble_captures(read_warc(spark, str(folder))).collect()
    assert sorted(row.response.payload for row in captures) == [b""] * 4 + [
        WARC_LIKE_PAYLOAD.encode()
    ]
    assert {(len(row.requests), len(row.metadata)) for row in captures} == {(1, 1)}
    headers_by_url = {row.url: row.requests[0].http_head for row in captures}
    assert (
        headers_by_url["https://a.example/x?y=1#z"]
        == "GET /x?y=1 HTTP/1.1\r\nHost: a.example"
    )
    with pytest.raises(FileExistsError):
        write_warc(table(spark, [], PAGE_SCHEMA), str(folder))


def test_assembly_resolves_concurrent_to_links_bidirectionally_across_files(
    spark, tmp_path
):
    uncompressed_records = [
        record("warcinfo", "info"),
        record("response", "a", "a-request"),
        record("request", "b-request", "b"),
        record("metadata", "both", "b", "a"),
        record("request", "unanswered", "lost"),
    ]
    gzip_records = [
        record("request", "a-request"),
        record("revisit", "b"),
        record("metadata", "b-note", "b-request"),
        record("response", "c", "a"),
        uncompressed_records[2],
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures = {
        row.capture_id[5:-1]: (
            row.response and row.response.record_type,
            [
                warc_record.record_id[5:-1]
                for warc_record in row.requests + row.metadata
            ],
        )
        for row in assemble_captures(read_warc(spark, str(tmp_path))).collect()
    }
    assert captures == {
        "a": ("response", ["a-request", "both"]),
        "b": ("revisit", ["b-request", "b-note"]),
        "c": ("response", []),
        "unanswered": (None, ["unanswered"]),
    }


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record("response", "a", block=b"x" * 50)[:-20])
    with pytest.raises(Exception, match="cut.warc: The last record is cut off"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    table(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc_captures(spark, str(tmp_path)).collect() == []
