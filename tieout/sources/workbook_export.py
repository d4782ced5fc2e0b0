"""Write tables as XLSX workbooks and read them back, distributed across the executors."""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched, groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tieout.filesystem import Folder
from tieout.operators.ranking import INDEX_COLUMN
from tieout.operators.shaping import display_width
from tieout.sizing import total_cores, shuffle_partitions, task_count
from tieout.sources.xlsx_reader import read_sheet_names, iter_sheet_rows
from tieout.sources.xlsx_writer import (
    MAX_SHEET_ROWS,
    SheetSpec,
    row_xml,
    write_workbook,
)

# Stay well below the sheet row limit to bound task memory and keep the files quick to open.
MAX_ROWS_PER_FILE = 100_000
MIN_ROWS_PER_FILE = 5_000

GROUP_TITLES = {"usage": "Usage", "crm": "CRM", "match": "Matches"}
COLUMN_TITLES = {"account_id": "CRM ID", "fuzzy_ratio": "Fuzzy ratio"}
_ROWS_PER_CHUNK = 1_000


def write_workbooks(
    df: DataFrame,
    folder: str,
    sheet_name: str,
    stem: str = "part",
    rows_per_file: int | None = None,
) -> None:
    """Write a flat table with a contiguous ``row_index`` to a new ``folder``, as workbooks prefixed with ``stem``.

    Numbers and booleans keep their types so users can filter on them; the index and all other columns become text.
    Each file covers a fixed index range and is moved into place once complete, so task retries are idempotent.
    An empty table produces a single header-only file.
    """
    header_rows = _build_header_rows(df.columns)
    row_count, widths = df.agg(F.count("*"), _column_widths(df.columns)).first()
    if rows_per_file is None:
        rows_per_core = ceil(row_count / total_cores(df.sparkSession))
        rows_per_file = min(max(rows_per_core, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE)
    if not 0 < rows_per_file <= MAX_SHEET_ROWS - len(header_rows):
        raise ValueError(f"a sheet cannot hold {rows_per_file} rows below its headers")
    sheet = SheetSpec(sheet_name, header_rows, widths)

    def write_file(file: pa.Table, rows: pa.Table) -> pa.Table:
        xml_chunks = (
            "".join(batch["xml"].to_pylist())
            for batch in rows.sort_by(INDEX_COLUMN).to_batches(_ROWS_PER_CHUNK)
        )
        _write_workbook_file(
            folder,
            f"{stem}-{file['file'][0].as_py():06d}",
            [(sheet, xml_chunks, rows.nbytes)],
        )
        return file

    rows = df.select(
        F.expr(f"{INDEX_COLUMN} div {rows_per_file} as file"),
        INDEX_COLUMN,
        _build_row_xml(df.schema, rows_per_file, [INDEX_COLUMN]),
    )
    file_count = max(ceil(row_count / rows_per_file), 1)
    files = df.sparkSession.range(file_count, numPartitions=1).toDF("file")
    # Use more partitions than files to reduce hash collisions, which make one task write several files serially.
    num_partitions = task_count(df.sparkSession, 3 * file_count)
    files, rows = (
        side.repartition(num_partitions, "file").groupBy("file")
        for side in (files, rows)
    )
    _run_write_job(files.cogroup(rows).applyInArrow(write_file, "file long"), folder)


def write_group_workbooks(
    groups_df: DataFrame,
    tables: Mapping[str, DataFrame],
    folder: str,
    rows_per_sheet: int = MAX_SHEET_ROWS - 2,
) -> None:
    """Write ``<group>.xlsx`` to a new ``folder`` for each value in the single string column of ``groups_df``.

    Each table must have that column and a ``row_index`` that is contiguous within each group. Every workbook gets a
    sheet per table, even if it only has headers, and full sheets overflow to ``<name> 2`` and so on. Tasks stream one
    workbook at a time, so a group does not need to fit in memory.
    """
    [group_column] = groups_df.columns
    layouts, table_dfs = [], []
    for table_index, (name, df) in enumerate(tables.items()):
        schema = df.drop(group_column).schema
        layouts.append((name, _build_header_rows(schema.names)))
        rows_df = df.select(
            "*",
            F.expr(f"{INDEX_COLUMN} div {rows_per_sheet} as sheet"),
            _build_row_xml(schema, rows_per_sheet),
        )
        # Each sheet gets a metadata row with its column widths and byte size. Its null index makes it sort first.
        metadata_df = (
            groups_df.withColumn("sheet", F.lit(0))
            .unionByName(rows_df, allowMissingColumns=True)
            .groupBy(group_column, "sheet")
        )
        metadata_df = metadata_df.agg(
            _column_widths(schema.names).alias("widths"),
            F.sum(F.octet_length("xml")).alias("size"),
        )
        combined_df = metadata_df.unionByName(
            rows_df.select(group_column, "sheet", INDEX_COLUMN, "xml"),
            allowMissingColumns=True,
        )
        table_dfs.append(combined_df.withColumn("table", F.lit(table_index)))

    def iter_sheets(
        rows: Iterable[dict],
    ) -> Iterator[tuple[SheetSpec, Iterable[str], int]]:
        for (table, sheet_index), sheet_rows in groupby(
            rows, itemgetter("table", "sheet")
        ):
            (name, header_rows), metadata = layouts[table], next(sheet_rows)
            sheet = SheetSpec(
                f"{name} {sheet_index + 1}" if sheet_index else name,
                header_rows,
                metadata["widths"],
            )
            yield sheet, map(itemgetter("xml"), sheet_rows), metadata["size"] or 0

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(group_column),
        ):
            _write_workbook_file(folder, name, iter_sheets(rows))
            yield pa.record_batch({"file": [name]})

    partitioned_df = reduce(DataFrame.union, table_dfs).repartition(
        shuffle_partitions(groups_df.sparkSession), group_column
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        group_column, "table", "sheet", INDEX_COLUMN
    )
    _run_write_job(sorted_df.mapInArrow(write_files, "file string"), folder)


def read_workbooks(
    reader: DataFrameReader,
    path: str | list[str],
    schema: StructType,
    table: str | None = None,
) -> DataFrame:
    """Read workbooks written by this module, adding a ``file_name`` column. Blank cells are read as null.

    For workbooks with several tables, pass ``table`` to read only that table's sheets.
    """
    header_count = len(_build_header_rows(schema.names))
    column_count = len(schema)

    def iter_data_rows(content: bytes) -> Iterator[list[str | None]]:
        for sheet_index, name in enumerate(read_sheet_names(content)):
            if table in (None, name, name.rpartition(" ")[0]):
                rows = (
                    cells
                    for row_number, cells in iter_sheet_rows(content, sheet_index)
                    if row_number > header_count
                )
                yield from (
                    [cells.get(column) for column in range(column_count)]
                    for cells in rows
                )

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in (
            file
            for batch in batches
            for file in zip(batch["file_name"], batch["content"])
        ):
            for rows in batched(iter_data_rows(content.as_py()), _ROWS_PER_CHUNK):
                cells = pa.array(rows, pa.list_(pa.string()))
                yield pa.record_batch(
                    {"file_name": pa.repeat(name, len(rows)), "cells": cells}
                )

    files_df = (
        reader.format("binaryFile").load(path).select("_metadata.file_name", "content")
    )
    columns = (
        F.col("cells")[i].cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    )
    return files_df.mapInArrow(
        parse_workbooks, "file_name string, cells array<string>"
    ).select(*columns, "file_name")


def _build_row_xml(
    schema: StructType, rows_per_sheet: int, text_columns: Sequence[str] = ()
) -> Column:
    row_number = (
        F.col(INDEX_COLUMN) % rows_per_sheet + len(_build_header_rows(schema.names)) + 1
    )
    values = [
        (
            F.col(field.name),
            StringType() if field.name in text_columns else field.dataType,
        )
        for field in schema
    ]
    return row_xml(row_number, values).alias("xml")


def _column_widths(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the display width of each column, including its title."""
    max_lengths = (
        F.greatest(
            F.max(F.length(F.col(column).cast("string"))), F.lit(len(title or ""))
        )
        for column, title in zip(columns, _build_header_rows(columns)[-1])
    )
    return F.array(*map(display_width, max_lengths))


def _build_header_rows(columns: Sequence[str]) -> list[list[str | None]]:
    """Return the column title row, preceded by a row labeling the start of each column prefix group, if any."""
    group_titles = []
    titles = []
    previous_group = None
    for column in columns:
        prefix, _, suffix = column.partition("_")
        group = GROUP_TITLES.get(prefix) if suffix else None
        group_titles.append(group if group != previous_group else None)
        titles.append(
            None
            if column == INDEX_COLUMN
            else _format_column_title(suffix if group else column)
        )
        previous_group = group
    return [group_titles, titles] if any(group_titles) else [titles]


def _format_column_title(column: str) -> str:
    words = (
        word.upper() if word in ("id", "crm") else word.capitalize()
        for word in column.split("_")
    )
    return COLUMN_TITLES.get(column) or " ".join(words)


def _write_workbook_file(
    folder: str, name: str, sheets: Iterable[tuple[SheetSpec, Iterable[str], int]]
) -> None:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        write_workbook(stream, sheets)
    filesystem.move(temp_path, f"{path}/{name}.xlsx")


def _run_write_job(written_files_df: DataFrame, folder: str) -> None:
    """Run a job that returns one row per written file, and verify that all files are visible to the driver."""
    if written_files_df.count() != Folder(written_files_df.sparkSession, folder).count(
        "*.xlsx"
    ):
        raise OSError(
            f"the workbooks written to {folder} are not all there; do all executors share that folder?"
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path, since Python workers cannot use the Hadoop API."""
    if folder.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
