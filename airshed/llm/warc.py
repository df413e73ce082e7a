"""Write web pages as WARC archives, and read archives back as one nested row per capture."""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airshed.functions.sql import aliased_columns
from airshed.llm import task_files
from airshed.llm.rows import resolve_duplicate_keys
from airshed.llm.warc_records import (
    CorruptArchiveError,
    Headers,
    encode_gzip_record,
    parse_records,
    split_http,
)
from airshed.operators.frames import with_columns
from airshed.operators.skew import lookup_join
from airshed.sources.scratch import checkpoint, create_snapshot, stage_to_parquet
from airshed.sources.task_storage import list_data_files

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DEFAULT_URL = "about:blank"
_CAPTURE_RECORD_TYPES = ("response", "revisit", "resource")
_BATCH_BYTES = 8 << 20
_RECORD_FIELDS = {
    "file": ("string", pa.string()),
    "record_id": ("string", pa.string()),
    "record_type": ("string", pa.string()),
    "url": ("string", pa.string()),
    "date": ("string", pa.string()),
    "concurrent_to": ("array<string>", pa.list_(pa.string())),
    "refers_to": ("string", pa.string()),
    "head": ("string", pa.string()),
    "payload_bytes": ("bigint", pa.int64()),
    "payload_digest": ("string", pa.string()),
    "payload": ("binary", pa.binary()),
}


def extract_page_id(metadata: str) -> str:
    """Return a SQL expression for the page id that :func:`write_pages` stores in a capture's metadata records."""
    return f"try_cast(regexp_extract(get({metadata}, 0).head, 'page-id: (-?[0-9]+)') AS bigint)"


def _make_record_id(capture_key: str, part: str) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha1(f'{capture_key}/{part}'.encode()).digest()[:16], version=5)}>"


def _escape_header_url(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url or _DEFAULT_URL
    )


def _serialize_capture(page: dict[str, Any], date: str, level: int) -> bytes:
    """Serialize a page as request, response (or revisit) and metadata records."""
    url = _escape_header_url(page["url"])
    main_id = _make_record_id(page["capture"], "main")
    payload = page["payload"]

    def encode_record(
        record_type: str,
        record_id: str,
        subtype: str,
        block: bytes,
        extra_headers: dict[str, str],
    ) -> bytes:
        base_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
        }
        return encode_gzip_record(
            {**base_headers, **extra_headers, "Content-Type": f"application/{subtype}"},
            block,
            level,
        )

    def encode_concurrent_record(record_type: str, subtype: str, text: str) -> bytes:
        return encode_record(
            record_type,
            _make_record_id(page["capture"], record_type),
            subtype,
            text.encode(),
            {"WARC-Concurrent-To": main_id},
        )

    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record_type, extra_headers = "response", {
        "WARC-Payload-Digest": f"sha256:{page['digest']}"
    }
    if page["original"] not in (None, page["capture"]):
        record_type, payload = "revisit", b""
        extra_headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(page["original"], "main"),
        }

    host, target = re.match(
        r"(?:[^/?#]*//(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)", url
    ).groups("")
    request = encode_concurrent_record(
        "request",
        "http;msgtype=request",
        f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n",
    )
    metadata = encode_concurrent_record(
        "metadata",
        "warc-fields",
        "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n",
    )
    return (
        request
        + encode_record(
            record_type,
            main_id,
            "http;msgtype=response",
            head.encode() + payload,
            extra_headers,
        )
        + metadata
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Archive ``(page_id, url, html)`` rows in an empty folder and return a ``(file, pages, bytes)`` manifest.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``revisit_bytes``
    are deduplicated: the page with the smallest id is written as a response and the rest as revisits.
    Null ids sort last, and ties are broken by a hash of the URL. Rows identical in all three columns are
    written once, and other columns are ignored. A missing URL becomes ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. Files roll over after ``file_bytes``, and empty
    input produces no files.
    """
    output_folder = task_files.create_output_folder(pages.sparkSession, folder)
    date = f"{captured_at.astimezone(UTC):%FT%TZ}"
    columns = aliased_columns(
        page_id="page_id",
        url="make_valid_utf8(url)",
        payload="binary(coalesce(html, ''))",
    )
    deduplicated = resolve_duplicate_keys(
        pages.select(*columns), "page_id", lambda df: df.distinct()
    )
    hashed = with_columns(deduplicated, digest="sha2(payload, 256)")
    captures = with_columns(
        hashed, capture="md5(to_json(struct(page_id, url, digest)))"
    )

    by_digest = captures.filter(f"length(payload) >= {revisit_bytes}").groupBy("digest")
    originals = by_digest.agg(
        *aliased_columns(
            original="min(struct(page_id IS NULL, page_id, capture)).capture",
            n="count(*)",
        )
    )
    with_originals = lookup_join(
        captures,
        create_snapshot(originals.filter("n > 1").drop("n")),
        ["digest"],
        "left",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        serialized = (
            _serialize_capture(page, date, level)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for first_capture, file_name in zip(
            serialized, task_files.iter_part_file_names("pages", ".warc.gz")
        ):
            with task_files.publish(output_folder, file_name) as stream:
                for page_count, capture in enumerate(
                    chain([first_capture], serialized), 1
                ):
                    stream.write(capture)
                    file_stats = {
                        "file": [file_name],
                        "pages": [page_count],
                        "bytes": [stream.tell()],
                    }
                    if stream.tell() >= file_bytes:
                        break
            yield pa.record_batch(file_stats)

    return checkpoint(
        with_originals.mapInArrow(
            write_partition, "file string, pages bigint, bytes bigint"
        )
    )


def _record_to_row(path: str, headers: Headers, block: bytes, payloads: bool) -> tuple:
    """Convert a WARC record to a tuple in ``_RECORD_FIELDS`` order."""
    header_names = (
        "warc-record-id",
        "warc-type",
        "warc-target-uri",
        "warc-date",
        "warc-refers-to",
        "content-type",
    )
    record_id, record_type, url, date, refers_to, content_type = (
        headers.get(name, [None])[0] for name in header_names
    )
    if (content_type or "").lower().startswith("application/http"):
        head, body = split_http(block)
    elif record_type in ("metadata", "warcinfo"):
        head, body = block.decode(errors="replace"), b""
    else:
        head, body = None, block
    payload_fields = (None, None, None)
    if body or record_type in ("response", "resource"):
        payload_fields = (
            len(body),
            hashlib.sha256(body).hexdigest(),
            body if payloads else None,
        )
    return (
        path,
        record_id,
        record_type,
        url,
        date,
        headers.get("warc-concurrent-to", []),
        refers_to,
        head,
        *payload_fields,
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {name: arrow_type for name, (_, arrow_type) in _RECORD_FIELDS.items()}
    )
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with io.BufferedReader(task_files.open_file(path), 1 << 20) as stream:
            try:
                for headers, block in parse_records(stream):
                    rows.append(_record_to_row(path, headers, block, payloads))
                    buffered_bytes += len(block) + 500
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows, strict=True)), schema)
                        rows, buffered_bytes = [], 0
            except (CorruptArchiveError, OSError) as error:
                raise CorruptArchiveError(f"{path}: {error}") from error
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), schema)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files as one row per record, streaming each file.

    ``head`` holds the HTTP start line and headers, or the fields of a metadata record. ``payload_bytes``
    and ``payload_digest`` (SHA-256) are computed from the bytes read; ``payload`` is null when
    ``payloads`` is false. A corrupt file fails the job with an error that includes its path.
    """
    schema = ", ".join(
        f"{name} {sql_type}" for name, (sql_type, _) in _RECORD_FIELDS.items()
    )
    return list_data_files(spark, folder, "*.{warc,warc.gz}").mapInArrow(
        partial(_read_files, payloads=payloads), schema
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``response``, ``requests``, ``metadata`` and ``original``.

    Request and metadata records are joined to their response, revisit or resource through
    ``WARC-Concurrent-To``, in either direction and across files. An unmatched one becomes its own
    capture with a null ``response``. ``original`` holds the response and metadata that a revisit
    refers to, if present in the input. Records of other types or without an id are dropped, and
    duplicate records count once.
    """
    valid_records = records.filter(
        f"record_id IS NOT NULL AND record_type IN {(*_CAPTURE_RECORD_TYPES, 'request', 'metadata')}"
    )
    staged = stage_to_parquet(valid_records.select(*_RECORD_FIELDS))
    main_records, aux_records = (
        staged.filter(f"(record_type IN {_CAPTURE_RECORD_TYPES}) = {is_main}")
        for is_main in (True, False)
    )

    aux_links = aux_records.selectExpr(
        "record_id", "explode(concurrent_to) AS capture_id"
    )
    matched_links = aux_links.join(
        main_records.selectExpr("record_id AS capture_id"), "capture_id", "left_semi"
    )
    links = matched_links.unionByName(
        main_records.selectExpr(
            "explode(concurrent_to) AS record_id", "record_id AS capture_id"
        )
    )
    aux_by_capture = aux_records.join(links, "record_id", "left").groupBy(
        *aliased_columns(capture_id="coalesce(capture_id, record_id)")
    )
    collect_template = "sort_array(collect_set(struct(record_id, date, head, payload)) FILTER (WHERE record_type = '{}'))"
    aux_arrays = aux_by_capture.agg(
        *aliased_columns(
            requests=collect_template.format("request"),
            metadata=collect_template.format("metadata"),
        )
    )

    response_expr = "min(struct(record_type, url, date, refers_to, head, payload_bytes, payload_digest, payload, file))"
    responses = main_records.groupBy(*aliased_columns(capture_id="record_id")).agg(
        *aliased_columns(response=response_expr)
    )
    joined = responses.join(aux_arrays, "capture_id", "full")
    captures = stage_to_parquet(
        with_columns(
            joined,
            requests="coalesce(requests, array())",
            metadata="coalesce(metadata, array())",
        )
    )

    with_references = with_columns(captures, refers_to="response.refers_to")
    originals = captures.selectExpr(
        "capture_id AS refers_to", "struct(response, metadata) AS original"
    )
    referenced_originals = create_snapshot(
        originals.join(
            with_references.select("refers_to").distinct(), "refers_to", "left_semi"
        )
    )
    return lookup_join(
        with_references, referenced_originals, ["refers_to"], "left"
    ).drop("refers_to")
