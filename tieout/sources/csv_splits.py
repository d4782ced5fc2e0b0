"""Splittable reader for multiline CSV files, where quoted values may contain line breaks.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell whether it is inside a
quoted value. However, quotes are escaped by doubling, so a line ends inside a quoted value if and only if an odd number
of quotes precede the line end. The first pass computes this parity per split, and the running total gives each split's
initial state. The second pass assembles lines into records. Only fragments of the few records that cross a split
boundary are shuffled.

A quote in an unquoted value would break the parity, so the first pass also validates every line against RFC 4180.
Non-compliant files fall back to Spark's built-in reader. Both paths produce the same rows.
"""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tieout.scratch import stage
from tieout.sizing import total_cores
from tieout.sources.formats import CSV_DIALECT

_QUOTED_CONTENT_PATTERN = '(?:[^"]|"")*'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\r]*)'
_FIELDS_PATTERN = (
    rf'(?:{_FIELD_PATTERN},)*(?:{_FIELD_PATTERN}\r?|"{_QUOTED_CONTENT_PATTERN})'
)
# Patterns for a valid line that starts outside quotes and inside quotes, respectively.
_LINE_PATTERNS = (
    f"^{_FIELDS_PATTERN}$",
    rf'^{_QUOTED_CONTENT_PATTERN}(?:"(?:\r|,{_FIELDS_PATTERN})?)?$',
)
_SPLIT_SCAN_SCHEMA = (
    "file long, start long, odd_lines long, has_text boolean, sound array<boolean>"
)
_RECORD_SCHEMA = "file long, start long, origin long, is_header boolean, text string"
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

_log = logging.getLogger(__name__)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 CSV files at ``path`` into a staged table of string columns.

    All files must have the same header. Empty lines are skipped, and empty values are read as null.
    """
    fallback_df = spark.read.options(**CSV_DIALECT).csv(
        path, multiLine=True, enforceSchema=False
    )
    lines_df = spark.read.text(path, lineSep="\n").select(
        _file(), "_metadata.file_block_start", "value"
    )
    lines_df = lines_df.toDF("file", "start", "line").withColumn(
        "line", F.make_valid_utf8("line")
    )

    def parse_record(text: Column) -> Column:
        options = {
            name: str(value) for name, value in CSV_DIALECT.items() if name != "header"
        }
        return F.from_csv(text, fallback_df.schema.toDDL(), options).alias("values")

    with _pin_split_size(spark):
        split_starts, malformed_files = _plan_splits(
            sorted(lines_df.mapInArrow(_inspect_splits, _SPLIT_SCAN_SCHEMA).collect())
        )
        # Safe to broadcast: there is one entry per split, and the driver already holds the list of splits.
        broadcast_starts = spark.sparkContext.broadcast(
            {split: tuple(start) for split, start in split_starts.items()}
        )
        records_df = lines_df.mapInArrow(
            lambda batches: _assemble_records(batches, broadcast_starts.value),
            _RECORD_SCHEMA,
        )
        is_complete = F.isnull("origin")
        fragment = F.when(
            ~is_complete, F.struct("file", "origin", "start", "text")
        ).alias("piece")
        staged_df = stage(
            records_df.select(
                parse_record(F.when(is_complete, F.col("text"))), "is_header", fragment
            ),
            "csv",
        )

    text = F.array_join(F.sort_array(F.collect_list("piece"))["text"], "\n")
    cross_split_df = staged_df.filter("piece.file is not null").groupBy(
        "piece.file", "piece.origin"
    )
    cross_split_df = cross_split_df.agg(
        parse_record(text), F.bool_or("is_header")
    ).drop("file", "origin")
    records_df = (
        staged_df.filter("piece.file is null").drop("piece").union(cross_split_df)
    )
    if records_df.filter("is_header").distinct().count() > 1:
        raise ValueError(f"the files at {path} have different headers")
    data_df = records_df.filter("not is_header").select("values.*")
    if not malformed_files:
        return data_df
    _log.warning(
        "%d files at %s have stray quotes or line ends, and are each read by one task",
        len(malformed_files),
        path,
    )
    return data_df.union(fallback_df.filter(_file().isin(malformed_files)))


class _SplitStart(NamedTuple):
    """Initial state of a split: the ``origin`` split of any record it continues, and whether the header comes next."""

    origin: int | None
    has_header: bool


def _file() -> Column:
    return F.xxhash64("_metadata.file_path")


@contextmanager
def _pin_split_size(spark: SparkSession) -> Iterator[None]:
    """Keep the split size fixed across both passes. Spark derives it from the core count, which may change."""
    if spark.conf.get(_MIN_PARTITIONS_CONF, None):
        yield
        return
    spark.conf.set(_MIN_PARTITIONS_CONF, total_cores(spark))
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_CONF)


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[pa.Array]]]:
    """Group a task's lines by ``(file, start)``. Each split's lines are returned in order, in chunks."""

    def iter_chunks() -> Iterator[tuple]:
        for batch in batches:
            split_keys = np.array([batch["file"], batch["start"]])
            boundaries = (
                np.flatnonzero((split_keys[:, 1:] != split_keys[:, :-1]).any(axis=0))
                + 1
            )
            for begin, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(split_keys[:, begin].tolist()), batch["line"][begin:end]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


def _has_odd_quote_count(lines: pa.Array) -> np.ndarray:
    return pc.count_substring(lines, '"').to_numpy() % 2


def _inspect_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each split's lines with an odd number of quotes, and validate the split for both initial states.

    ``sound`` holds whether the split is valid when it starts outside quotes and inside quotes, respectively.
    """
    for (file, start), chunks in _group_by_split(batches):
        odd_lines = 0
        has_text = False
        is_valid = np.ones(2, bool)
        for lines in chunks:
            is_odd = _has_odd_quote_count(lines)
            quote_parity = (odd_lines + np.cumsum(is_odd) - is_odd) % 2
            matches = np.array(
                [pc.match_substring_regex(lines, pattern) for pattern in _LINE_PATTERNS]
            )
            is_valid &= np.where(quote_parity, matches[::-1], matches).all(axis=1)
            has_text = (
                has_text or pc.any(pc.match_substring_regex(lines, r"[^\r]")).as_py()
            )
            odd_lines += int(is_odd.sum())
        stats = {
            "file": file,
            "start": start,
            "odd_lines": odd_lines,
            "has_text": has_text,
            "sound": is_valid.tolist(),
        }
        yield pa.RecordBatch.from_pylist([stats])


def _plan_splits(
    splits: Iterable[Row],
) -> tuple[dict[tuple[int, int], _SplitStart], list[int]]:
    """Given sorted split statistics, return each valid file's initial split states and the malformed file IDs."""
    split_starts, malformed_files = {}, []
    for file, file_splits in groupby(splits, attrgetter("file")):
        file_starts = {}
        origin = None
        has_seen_text = False
        is_valid = True
        for split in file_splits:
            file_starts[file, split.start], in_quotes = (
                _SplitStart(origin, not has_seen_text),
                origin is not None,
            )
            is_valid = is_valid and split.sound[in_quotes]
            has_seen_text = has_seen_text or split.has_text
            if split.odd_lines:
                origin = split.start if (in_quotes + split.odd_lines) % 2 else None
        if is_valid and origin is None:
            split_starts |= file_starts
        else:
            malformed_files.append(file)
    return split_starts, malformed_files


def _assemble_records(
    batches: Iterator[pa.RecordBatch], split_starts: dict[tuple[int, int], tuple]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's records. For fragments of a cross-split record, ``origin`` is the split where it began."""
    for (file, start), chunks in _group_by_split(batches):
        if (file, start) not in split_starts:
            continue
        origin, has_header = split_starts[file, start]
        for records, record_origin in _join_record_lines(chunks, origin, start):
            is_header = np.arange(len(records)) < has_header
            has_header = has_header and not len(records)
            position_columns = (
                pa.repeat(pa.scalar(value, pa.int64()), len(records))
                for value in (file, start, record_origin)
            )
            yield pa.record_batch(
                [*position_columns, is_header, records],
                ["file", "start", "origin", "is_header", "text"],
            )


def _join_record_lines(
    chunks: Iterator[pa.Array], origin: int | None, start: int
) -> Iterator[tuple[pa.Array, int | None]]:
    pending_lines = pa.array([], pa.string())
    for lines in chunks:
        lines = pa.concat_arrays([pending_lines, lines])
        offsets = np.append(
            0,
            np.flatnonzero(
                (np.cumsum(_has_odd_quote_count(lines)) + (origin is not None)) % 2 == 0
            )
            + 1,
        )
        records = pc.utf8_rtrim(
            pc.binary_join(
                pa.ListArray.from_arrays(offsets.astype(np.int32), lines), "\n"
            ),
            "\r",
        )
        if origin is not None and len(records):
            yield records[:1], origin
            records, origin = records[1:], None
        yield records.filter(pc.not_equal(records, "")), None
        pending_lines = lines[offsets[-1] :]
    if len(pending_lines):
        yield pa.array(["\n".join(pending_lines.to_pylist())]), (
            start if origin is None else origin
        )
