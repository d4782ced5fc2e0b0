"""Write pages as web archives (WARC 1.1), deduplicating identical payloads."""

import zlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.filesystem import Folder
from tieout.llm.frames import null_to_empty, with_column_evaluated_once
from tieout.operators.skew import lookup_join
from tieout.scratch import release_staged, stage

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PLACEHOLDER_URL = "about:blank"

_LINE_END = "\r\n"
_GZIP_OPTIONS = {"level": 2, "wbits": 31}


def write_archives(
    pages: DataFrame,
    output_path: str,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
) -> None:
    """Write each ``(page_id, url, html)`` row as a capture to ``.warc.gz`` files in a new directory, ``output_path``.

    A capture consists of a request, a response or revisit, and a metadata record with the ``page-id``. The records
    are linked by ``WARC-Concurrent-To`` and compressed separately. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest id is written as a response and the others as revisits. Pages tied
    for that id are all responses, and null ids sort first.

    A null html is written as empty, a null url becomes ``about:blank``, and whitespace in urls is percent-encoded.
    Duplicate rows are written again with the same record ids. Other columns are ignored.

    Spark writes and commits the files, so any file system is supported and failed tasks leave no partial output.
    """
    date = F.lit(
        f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    df = pages.select(
        "page_id",
        _escape_url(F.col("url")).alias("url"),
        null_to_empty("html").alias("payload"),
    )
    df = with_column_evaluated_once(df, "digest", F.sha1("payload"))
    df = with_column_evaluated_once(
        df, "capture", F.md5(F.concat_ws(" ", "digest", "url", "page_id"))
    )
    originals = stage(
        df.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "capture", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies"),
        "originals",
    )
    records = _build_capture_records(
        date,
        revisits=F.expr("original is not null and not page_id <=> original.page_id"),
    )
    content = F.arrow_udf(_compress, "binary")(
        *(record.cast("binary") for record in records)
    )
    captures = lookup_join(df, originals, "digest", "left").select(
        content.cast("string")
    )
    # The text writer requires a line separator, so use it to supply the final zero byte of each row's last gzip member.
    captures.write.text(output_path, compression="none", lineSep="\0")
    release_staged(originals)

    output_dir = Folder(pages.sparkSession, output_path)
    output_dir.place_all(
        {
            name: f"{name.removesuffix('.txt')}.warc.gz"
            for name in output_dir.entries("part-*.txt")
        }
    )


def _build_capture_records(date: Column, revisits: Column) -> list[Column]:
    """Build a capture's records, linked by crawler convention: response to request, and metadata to response."""
    request_id, response_id, metadata_id = (
        _record_id(F.col("capture"), variant) for variant in "89a"
    )

    def build_record(
        warc_type: Column | str,
        record_id: Column,
        content_type: str,
        block: Column,
        extra_fields: dict,
    ) -> Column:
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": F.col("url"),
        }
        fields |= extra_fields | {
            "Content-Type": content_type,
            "Content-Length": F.octet_length(block),
        }
        return F.concat(
            _format_header_block("WARC/1.1", fields), block, F.lit(2 * _LINE_END)
        )

    host, target = (
        F.regexp_extract("url", r"://(?:[^/?#]*@)?([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    request = _format_header_block(
        F.concat(F.lit("GET /"), target, F.lit(" HTTP/1.1")), {"Host": host}
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("payload"),
    }
    response = F.concat(
        _format_header_block("HTTP/1.1 200 OK", http_fields),
        F.when(revisits, "").otherwise(F.col("payload")),
    )
    response_fields = {
        "WARC-Concurrent-To": request_id,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(revisits, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(revisits, _record_id(F.col("original.capture"), "9")),
        "WARC-Refers-To-Target-URI": F.when(revisits, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(revisits, date),
    }
    response_type = F.when(revisits, "revisit").otherwise("response")
    metadata = _format_header_fields({"page-id": F.col("page_id")})
    return [
        build_record(
            "request", request_id, "application/http; msgtype=request", request, {}
        ),
        build_record(
            response_type,
            response_id,
            "application/http; msgtype=response",
            response,
            response_fields,
        ),
        build_record(
            "metadata",
            metadata_id,
            "application/warc-fields",
            metadata,
            {"WARC-Concurrent-To": response_id},
        ),
    ]


def _format_header_fields(fields: dict[str, Column | str]) -> Column:
    """Format each non-null field as a ``name: value`` line."""
    values = {name: F.lit(value).cast("string") for name, value in fields.items()}
    return F.concat_ws(
        "",
        *(
            F.concat(F.lit(f"{name}: "), value, F.lit(_LINE_END))
            for name, value in values.items()
        ),
    )


def _format_header_block(
    start_line: Column | str, fields: dict[str, Column | str]
) -> Column:
    return F.concat(
        F.lit(start_line),
        F.lit(_LINE_END),
        _format_header_fields(fields),
        F.lit(_LINE_END),
    )


def _record_id(capture_hash: Column, variant: str) -> Column:
    """Build a name-based UUID from a capture's hash. The ``variant`` digit distinguishes the capture's records."""
    parts = (
        F.substring(capture_hash, start, length)
        for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    )
    separators = map(F.lit, ("<urn:uuid:", "-", "-3", f"-{variant}", "-"))
    return F.concat(
        *(token for pair in zip(separators, parts) for token in pair), F.lit(">")
    )


def _escape_url(url: Column) -> Column:
    for character in " \t\n\v\f\r":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit(PLACEHOLDER_URL))


def _compress(requests: pa.Array, responses: pa.Array, metadata: pa.Array) -> pa.Array:
    """Compress each capture as one gzip member per record, omitting the final byte.

    That byte is the most significant byte of the metadata record's uncompressed size, which is zero.
    """
    captures = zip(requests, responses, metadata)
    members = (
        b"".join(
            [zlib.compress(record.as_buffer(), **_GZIP_OPTIONS) for record in capture]
        )
        for capture in captures
    )
    return pa.array([content[:-1] for content in members], pa.binary())
