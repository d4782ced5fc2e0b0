"""Read web archives (WARC) and assemble their records into one nested row per capture."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.operators.skew import lookup_join
from tieout.scratch import stage

CAPTURE_TYPES = ("response", "revisit", "resource")
DAMAGED = "damaged"

_RECORD_SCHEMA = """
    record_id string, record_type string, target_uri string, date string, concurrent_to array<string>,
    refers_to string, start_line string, fields map<string,string>, payload_bytes long, payload_sha1 string,
    payload binary
"""
_MAGIC, _BLANK_LINE = b"WARC/", b"\r\n\r\n"
_BATCH_BYTES, _LARGEST_FILE = 4 << 20, 1 << 40


def read_records(
    spark: SparkSession, path: str, payloads: bool = True, permissive: bool = False
) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files at ``path`` (a file, directory or glob) into one row per record.

    ``start_line`` and ``fields`` come from the record's HTTP message or metadata block, with field names lowercased.
    Payload size and hash are always computed; if ``payloads`` is false, the payload itself is null.
    Each task streams its files, so they can be of any size. A directory with no matching files yields no rows.

    A record that is truncated or has no content length raises an error naming the file. If ``permissive`` is true,
    the rest of that file is skipped instead, and a ``DAMAGED`` row is emitted with ``file`` and ``problem`` in its
    ``fields``. Corrupt gzip streams are handled by Spark according to ``spark.sql.files.ignoreCorruptFiles``.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["piece"])
        )
        rows, buffered_bytes = [], 0
        for file, file_chunks in groupby(chunks, itemgetter(0)):
            for headers, block in _parse_file_records(
                file, (chunk.as_py() for _, chunk in file_chunks), permissive
            ):
                rows.append(_record_to_row(headers, block, payloads))
                buffered_bytes += len(block) + 1000
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return _pieces(spark, path).mapInArrow(parse_batches, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Build one row per response, revisit or resource from :func:`read_records`, joining related records across files.

    The ``request`` and ``metadata`` structs hold the records linked by ``WARC-Concurrent-To`` in either direction.
    Each is null if there is no such record; if there are several, the lowest id is used. ``n_concurrent`` counts all.
    For a revisit, ``payload`` comes from the referenced response, whose metadata is in ``original``; both are null if
    that response is missing. Related records are deduplicated by id, but every input capture produces a row.
    Request and metadata records that are not linked to a capture are dropped.
    """
    records = stage(records, "warc-records")
    captures = records.where(F.col("record_type").isin(*CAPTURE_TYPES))
    concurrent_records = stage(
        _concurrent_records(records, captures), "warc-companions"
    )
    payload = F.expr(
        "struct(payload_bytes as size, payload_sha1 as sha1, payload as content)"
    )
    is_revisit = F.col("record_type") == "revisit"

    referenced_ids = captures.where(is_revisit).select(
        F.col("refers_to").alias("record_id")
    )
    originals = lookup_join(
        captures.where(~is_revisit), referenced_ids, "record_id", "semi"
    )
    originals = originals.dropDuplicates(["record_id"]).join(
        concurrent_records, "record_id", "left"
    )
    originals = originals.select(
        "record_id",
        F.struct("target_uri", "date", "metadata", payload.alias("payload")),
    )
    originals = stage(originals.toDF("refers_to", "original"), "warc-originals")
    revisits = lookup_join(captures.where(is_revisit), originals, "refers_to", "left")

    resolved = captures.where(~is_revisit).unionByName(
        revisits, allowMissingColumns=True
    )
    return lookup_join(resolved, concurrent_records, "record_id", "left").select(
        "record_id",
        "record_type",
        "target_uri",
        F.try_to_timestamp("date").alias("date"),
        "request",
        F.struct("start_line", "fields").alias("response"),
        "metadata",
        F.coalesce("n_concurrent", F.lit(0)).alias("n_concurrent"),
        F.when(is_revisit, F.col("original.payload"))
        .otherwise(payload)
        .alias("payload"),
        F.col("original").dropFields("payload").alias("original"),
    )


def _concurrent_records(records: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the request and metadata linked to each ``record_id`` by ``WARC-Concurrent-To``, in either direction."""
    message = F.struct(
        "record_id", "start_line", F.map_entries("fields").alias("fields"), "payload"
    )
    messages = records.where(
        F.col("record_type").isin("request", "metadata")
    ).withColumn("message", message)
    inbound = messages.select(
        F.explode("concurrent_to").alias("capture"), "record_type", "message"
    )
    outbound = captures.select(
        F.col("record_id").alias("capture"), F.explode("concurrent_to").alias("other")
    ).distinct()
    messages_by_id = messages.select(
        F.col("record_id").alias("other"), "record_type", "message"
    ).distinct()
    outbound = lookup_join(outbound, messages_by_id, "other").select(*inbound.columns)

    def first_message(record_type: str) -> Column:
        min_message = F.min(
            F.when(F.col("record_type") == record_type, F.col("message"))
        )
        return min_message.withField(
            "fields", F.map_from_entries(min_message["fields"])
        ).alias(record_type)

    return (
        inbound.union(outbound)
        .distinct()
        .groupBy(F.col("capture").alias("record_id"))
        .agg(
            first_message("request"),
            first_message("metadata"),
            F.count("*").alias("n_concurrent"),
        )
    )


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Split files into ``(file, piece)`` rows at every possible record start. One task reads each file, in order."""

    def read_chunks(session: SparkSession, pattern: str) -> DataFrame:
        lines = session.read.text(path, lineSep=_MAGIC.decode(), pathGlobFilter=pattern)
        return lines.selectExpr("_metadata.file_path as file", "binary(value) as piece")

    compressed = read_chunks(spark, "*.warc.gz")
    if not read_chunks(spark, "*.warc").inputFiles():
        return compressed
    # Disable splitting of uncompressed files: a task starting mid-file cannot tell a record from one inside a payload.
    no_split_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for conf_key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ):
        no_split_session.conf.set(conf_key, _LARGEST_FILE)
    return compressed.union(read_chunks(no_split_session, "*.warc"))


def _parse_file_records(
    file: str, chunks: Iterator[bytes], permissive: bool
) -> Iterator[tuple[dict[str, str], bytes]]:
    try:
        yield from _split_records(chunks)
    except ValueError as error:
        if not permissive:
            raise ValueError(f"{file}: {error}") from error
        error_report = f"file: {file}\nproblem: {error}"
        yield {
            "warc-type": DAMAGED,
            "content-type": "application/warc-fields",
        }, error_report.encode()


def _split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record in a file that was split on ``WARC/``.

    Only ``Content-Length`` determines where a record ends, so chunks are concatenated until that length is reached.
    """
    if next(chunks).strip():
        raise ValueError("the file does not start with a WARC record")

    def read_next_chunk() -> bytes:
        if (chunk := next(chunks, None)) is None:
            raise ValueError("a WARC record is cut off")
        return _MAGIC + chunk

    for chunk in chunks:
        content = bytearray(chunk)
        while (header_end := content.find(_BLANK_LINE)) < 0:
            content += read_next_chunk()
        headers = _parse_header_fields(content[:header_end])
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a WARC record states no length")
        start = header_end + len(_BLANK_LINE)
        end = start + int(headers["content-length"])
        while len(content) < end:
            content += read_next_chunk()
        yield headers, bytes(memoryview(content)[start:end])


def _record_to_row(headers: dict[str, str], block: bytes, payloads: bool) -> dict:
    content_type = headers.get("content-type", "").lower()
    start_line, raw_fields, payload = None, b"", block
    if content_type.startswith("application/http"):
        raw_fields, _, payload = block.partition(_BLANK_LINE)
        start_line, _, raw_fields = raw_fields.partition(b"\r\n")
        start_line = start_line.decode(errors="replace")
    elif content_type.startswith("application/warc-fields"):
        raw_fields, payload = block, b""
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": list(
            filter(None, headers.get("warc-concurrent-to", "").split(", "))
        ),
        "refers_to": headers.get("warc-refers-to"),
        "start_line": start_line,
        "fields": list(_parse_header_fields(raw_fields).items()),
        "payload_bytes": len(payload),
        "payload_sha1": hashlib.sha1(payload).hexdigest(),
        "payload": payload if payloads else None,
    }


def _parse_header_fields(raw_fields: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, unfolding lines and joining repeated fields with commas."""
    fields = {}
    for line in (
        raw_fields.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\n")
    ):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
