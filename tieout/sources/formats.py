"""Supported output formats for result tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.types import StructType

from tieout.operators.ranking import INDEX_COLUMN, with_row_index
from tieout.operators.shaping import flatten_for_export
from tieout.sources.workbook_export import read_workbooks, write_workbooks

# Spreadsheet-compatible dialect: quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class FileFormat:
    """Functions to prepare, write and read a table in one file format.

    ``write`` takes the DataFrame, a new output directory, the table name and the file name prefix.
    """

    prepare: Callable[[DataFrame], DataFrame]
    write: Callable[[DataFrame, str, str, str], None]
    read: Callable[[DataFrameReader, str, StructType], DataFrame]


def _create_writer(df: DataFrame, stem: str) -> DataFrameWriter:
    """Create a writer whose tasks commit files directly, avoiding driver-side renames. Safe for draft directories."""
    options = {
        "mapreduce.output.basename": stem,
        "mapreduce.fileoutputcommitter.algorithm.version": 2,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    return df.write.options(**options)


def _prepare_sheet(df: DataFrame) -> DataFrame:
    flat_df = flatten_for_export(df)
    return (
        flat_df
        if INDEX_COLUMN in flat_df.columns
        else with_row_index(flat_df, name=INDEX_COLUMN)
    )


FORMATS = {
    "parquet": FileFormat(
        prepare=lambda df: df,
        write=lambda df, folder, _name, stem: _create_writer(df, stem).parquet(folder),
        read=lambda reader, folder, schema: reader.schema(schema).parquet(folder),
    ),
    "csv": FileFormat(
        prepare=flatten_for_export,
        write=lambda df, folder, _name, stem: _create_writer(df, stem).csv(
            folder, lineSep="\n", **CSV_DIALECT
        ),
        read=lambda reader, folder, schema: reader.csv(
            folder, schema, multiLine=True, lineSep="\n", **CSV_DIALECT
        ),
    ),
    "xlsx": FileFormat(
        prepare=_prepare_sheet,
        write=write_workbooks,
        read=read_workbooks,
    ),
}
