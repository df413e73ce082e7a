"""WARC writing, reading and capture assembly. All pages and records are synthetic test data."""

import gzip
import hashlib
import io
import zlib

import pytest

from airshed.llm import warc
from airshed.llm.warc_records import CorruptArchiveError, parse_records
from tests.llm.build import collect_by_id, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_type, record_id, block=b"", *headers):
    fields = [
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip_exactly(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    warc_like_html = "\n\n\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
    rows = [
        (5, "http://a/5", duplicate_html),
        (2, "http://a/2", duplicate_html),
        (None, "http://a/0", duplicate_html),
        (3, None, None),
    ]
    rows += [
        (6, "http://a/x y\r\nz", short_html),
        (7, "", short_html),
        (8, "http://[é", warc_like_html),
    ]
    rows += [(8, "http://a/8", ""), (9, "http://a", "ab" * 5_000_000)]
    folder = str(tmp_path / "a b%20[1]")
    files_df = warc.write_pages(
        with_conflicting_columns(spark.createDataFrame(rows + rows[:2], PAGES_SCHEMA)),
        folder,
        file_bytes=1500,
    )
    assert sum(file.pages for file in files_df.collect()) == len(rows)

    captures_df = warc.assemble_captures(warc.read_records(spark, folder))
    id_exprs = [
        f"{warc.extract_page_id('metadata')} AS page_id",
        f"{warc.extract_page_id('original.metadata')} AS first",
    ]
    captures = captures_df.selectExpr("*", *id_exprs).collect()
    responses = [(row.page_id, (row.original or row).response) for row in captures]
    assert {
        (page_id, response.payload.decode()) for page_id, response in responses
    } == {(page_id, html or "") for page_id, _, html in rows}
    assert all(
        response.payload_digest == hashlib.sha256(response.payload).hexdigest()
        for _, response in responses
    )
    revisits = {
        row.page_id: row.first
        for row in captures
        if row.response.record_type == "revisit"
    }
    assert revisits == {5: 2, None: 2}
    assert [(len(row.requests), len(row.metadata)) for row in captures] == [
        (1, 1)
    ] * len(rows)
    assert {"about:blank", "http://a/x%20y%0D%0Az"} <= {
        row.response.url for row in captures
    }


def test_each_record_is_a_gzip_member(spark, tmp_path):
    warc.write_pages(
        spark.createDataFrame([(1, "http://host/p?q#f", "<p>")], PAGES_SCHEMA),
        str(tmp_path),
    )
    [archive] = tmp_path.iterdir()
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [member.split(b"\r\n")[1] for member in members] == [
        b"WARC-Type: request",
        b"WARC-Type: response",
        b"WARC-Type: metadata",
    ]
    assert b"GET /p?q HTTP/1.1\r\nHost: host\r\n" in members[0] and members[1].endswith(
        b"\r\n\r\n<p>\r\n\r\n"
    )
    with pytest.raises(FileExistsError):
        warc.write_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))


def test_records_are_linked_in_either_direction_across_files(spark, tmp_path):
    content_type = "Content-Type: application/http"
    response = make_warc_record(
        "response",
        "r",
        b"HTTP/1.1 200 OK\r\n\r\nbody",
        content_type,
        "WARC-Concurrent-To:\r\n <q>",
    )
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("warcinfo", "i")
        + response
        + make_warc_record("request", "lonely")
    )
    gzip_records = [
        response,
        make_warc_record("request", "q", b"GET / HTTP/1.1\r\n\r\n", content_type),
        make_warc_record(
            "metadata",
            "m",
            b"via: x",
            "WARC-Concurrent-To: <q>",
            "WARC-Concurrent-To: <r>",
        ),
        make_warc_record("metadata", "n", b"hops: 2", "WARC-Concurrent-To: <r>"),
        make_warc_record("revisit", "v", b"", "WARC-Refers-To: <elsewhere>"),
    ]
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures = collect_by_id(
        warc.assemble_captures(warc.read_records(spark, str(tmp_path))), "capture_id"
    )
    assert set(captures) == {"<r>", "<lonely>", "<v>"}
    complete_capture = captures["<r>"]
    assert [
        record.head for record in complete_capture.requests + complete_capture.metadata
    ] == ["GET / HTTP/1.1", "via: x", "hops: 2"]
    assert complete_capture.response.payload == b"body"
    assert captures["<lonely>"].response is None and captures["<v>"].original is None


@pytest.mark.parametrize(
    "content",
    [
        make_warc_record("resource", "r", b"payload")[:-8],
        b"<html>",
        b"WARC/1.0\r\nWARC-Ty",
    ],
)
def test_corrupt_archive_raises_error(content):
    with pytest.raises(CorruptArchiveError):
        list(parse_records(io.BytesIO(content)))


def test_empty_table(spark, tmp_path):
    assert (
        warc.write_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)).count()
        == 0
    )
    assert warc.assemble_captures(warc.read_records(spark, str(tmp_path))).count() == 0
