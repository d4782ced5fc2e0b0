"""Parallel ingestion of uploaded spreadsheets.

The input is a batch or streaming DataFrame with the columns ``file_id``, ``export_kind`` and ``content``.
Each file is decoded in a single task. Invalid files are reported in the ``verdict`` column instead of failing the job.

Corruption can occur anywhere in a file, so no rows are emitted until the whole sheet has been read. Small sheets are
buffered in memory. For large sheets, the first pass keeps a hash of each row and a second pass emits the distinct rows
in bounded batches.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tieout.scratch import stage
from tieout.sizing import repartition_if_small
from tieout.sources.layouts import LAYOUTS, Layout
from tieout.sources.xlsx_reader import UnreadableWorkbookError, iter_sheet_rows

_DECODED = pa.schema(
    {
        "verdict": pa.string(),
        "missing_headers": pa.string(),
        "problem": pa.string(),
        "content": pa.binary(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)
# Approximate size limit, in characters, for row buffers and output batches. Each row also counts a fixed overhead.
PORTION = 4 << 20
_ROW_OVERHEAD = 500


def workbook_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Load the files under ``path`` (a file, directory or glob) as uploads of ``kind``, with paths as ``file_id``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        F.col("path").alias("file_id"), F.lit(kind).alias("export_kind"), "content"
    )


def decode_workbooks(
    files_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Decode workbooks into one ``verdict`` row per file and one ``cells`` row per distinct data row of a valid file.

    Headers are read from row 1 of the first sheet and must match exactly; for duplicate headers the leftmost is used.
    ``cells`` holds the required columns in layout order, and ``sheet_row`` is the row number of the first occurrence.
    All columns of ``files_df`` are preserved, but ``content`` is only populated on the verdict row of an invalid file.
    """
    specs_by_kind = {
        layout.kind: (list(layout.headers.values()), layout.missing_marks)
        for layout in layouts
    }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, records, buffer_size = [], [], 0
            for file_index, (kind, content) in enumerate(
                zip(batch["export_kind"].to_pylist(), batch["content"])
            ):
                for record in decode_file(
                    content.as_py(), *specs_by_kind.get(kind, (None, ()))
                ):
                    if buffer_size >= PORTION:
                        yield _concat_columns(
                            batch.drop_columns("content").take(file_indices), records
                        )
                        file_indices, records, buffer_size = [], [], 0
                    file_indices.append(file_index)
                    records.append(record)
                    buffer_size += _size(record.get("cells") or [record.get("content")])
            if records:
                yield _concat_columns(
                    batch.drop_columns("content").take(file_indices), records
                )

    schema = StructType(
        [*files_df.drop("content").schema, *from_arrow_schema(_DECODED)]
    )
    return repartition_if_small(files_df).mapInArrow(decode_batches, schema)


def expand_cells(decoded: DataFrame, layout: Layout, *extra: str) -> DataFrame:
    """Expand non-null ``cells`` arrays into the columns of ``layout``, followed by the ``extra`` columns."""
    column_exprs = (
        f"cells[{index}] as {name}" for index, name in enumerate(layout.columns)
    )
    return decoded.where("cells is not null").selectExpr(*column_exprs, *extra)


@dataclass(frozen=True)
class Intake:
    """Decoded workbooks, materialized once for reuse."""

    decoded: DataFrame

    @classmethod
    def of(cls, files_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> "Intake":
        """Decode ``files_df`` with :func:`decode_workbooks` and stage the result."""
        return cls(stage(decode_workbooks(files_df, layouts), "workbooks"))

    def verdicts(self) -> DataFrame:
        """Return each file's verdict (``ok``, ``unknown_kind``, ``unreadable`` or ``missing_headers``) and details."""
        return self.decoded.where("verdict is not null").drop(
            "content", "sheet_row", "cells"
        )

    def unusable(self) -> DataFrame:
        """Return the files whose verdict is not ``ok``, including their ``content``."""
        return self.decoded.where("verdict != 'ok'").drop("sheet_row", "cells")

    def rows(self, layout: Layout, *extra: str) -> DataFrame:
        """Return the data rows for ``layout`` with ``file_id``, ``sheet_row`` and the ``extra`` file columns.

        Rows are not deduplicated across files.
        """
        filtered_df = self.decoded.where(F.col("export_kind") == layout.kind)
        return expand_cells(filtered_df, layout, "file_id", "sheet_row", *extra)

    def distinct_rows(self, layout: Layout) -> DataFrame:
        """Return the distinct data rows for ``layout``, each with the file and row number of its first occurrence."""
        first_occurrence = F.min(F.struct("file_id", "sheet_row")).alias("first")
        return (
            self.rows(layout)
            .groupBy(*layout.columns)
            .agg(first_occurrence)
            .select(*layout.columns, "first.*")
        )


def decode_file(
    content: bytes | None, headers: list[str] | None, null_values: Collection[str]
) -> Iterator[dict]:
    """Yield a file's verdict, followed by its distinct data rows if it is valid. Runs inside a Spark task."""
    if headers is None:
        yield {"verdict": "unknown_kind", "content": content}
        return
    header_indices: dict[str, int] = {}

    def iter_data_rows() -> Iterator[tuple[int, tuple]]:
        for row_number, cells in iter_sheet_rows(content or b""):
            if row_number == 1:
                header_indices.update(
                    (text, column)
                    for column, text in sorted(cells.items(), reverse=True)
                )
                continue
            values = (cells.get(header_indices.get(header)) for header in headers)
            yield row_number, tuple(
                None if text in null_values else text for text in values
            )

    row_hashes = bytearray()
    buffered_rows = []
    total_size = 0
    try:
        for row in iter_data_rows():
            row_hashes += blake2b(repr(row[1]).encode(), digest_size=16).digest()
            if (total_size := total_size + _size(row[1])) <= PORTION:
                buffered_rows.append(row)
    except UnreadableWorkbookError as error:
        yield {"verdict": "unreadable", "problem": str(error), "content": content}
        return
    if missing_headers := [
        header for header in headers if header not in header_indices
    ]:
        yield {
            "verdict": "missing_headers",
            "missing_headers": "; ".join(missing_headers),
            "content": content,
        }
        return
    yield {"verdict": "ok"}
    is_first = np.zeros(len(row_hashes) // 16, bool)
    is_first[np.unique(np.frombuffer(row_hashes, "V16"), return_index=True)[1]] = True
    for row_number, cells in compress(
        buffered_rows if total_size <= PORTION else iter_data_rows(), is_first
    ):
        if any(cells):
            yield {"sheet_row": row_number, "cells": cells}


def _size(values: Sequence[str | bytes | None]) -> int:
    return _ROW_OVERHEAD + sum(map(len, filter(None, values)))


def _concat_columns(metadata: pa.RecordBatch, records: list[dict]) -> pa.RecordBatch:
    decoded = pa.RecordBatch.from_pylist(records, schema=_DECODED)
    return pa.record_batch(
        metadata.columns + decoded.columns,
        names=metadata.schema.names + decoded.schema.names,
    )
