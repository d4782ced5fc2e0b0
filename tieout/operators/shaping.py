"""DataFrame reshaping: distinct entities, prefixed column groups, flattening for export and display widths."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

from tieout.functions.collections import nan_to_null, render_list
from tieout.functions.text import blank_to_null

# Spreadsheet column widths: units per character, padding for the filter button, and the minimum and maximum.
WIDTH_PER_CHARACTER = 1.1
WIDTH_PADDING = 2.5
MIN_WIDTH = 10.0
MAX_WIDTH = 50.0


def prefix_columns(prefix: str, columns: Sequence[str]) -> list[str]:
    """Add ``prefix`` to each column name, e.g. ``status`` becomes ``usage_status``."""
    return [f"{prefix}_{column}" for column in columns]


def distinct_entities(
    df: DataFrame,
    columns: Sequence[str],
    prefix: str,
    order: str | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct combinations of ``columns``, renamed with ``prefix``, with the minimum ``order`` if given.

    Rows are deduplicated separately for each value of the ``within`` columns, which are not prefixed.
    """
    output_columns = [*prefix_columns(prefix, columns), *within]
    if order is None:
        return df.select(*columns, *within).distinct().toDF(*output_columns)
    return (
        df.groupBy(*columns, *within)
        .agg(F.min(order))
        .toDF(*output_columns, f"{prefix}_{order}")
    )


def nest_prefixed_columns(df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Nest each group of prefixed columns in a struct: ``usage_status`` becomes ``usage.status``."""
    for prefix in prefixes:
        prefixed_columns = [
            column for column in df.columns if column.startswith(f"{prefix}_")
        ]
        fields = (
            F.col(column).alias(column.removeprefix(f"{prefix}_"))
            for column in prefixed_columns
        )
        df = df.withColumn(prefix, F.struct(*fields)).drop(*prefixed_columns)
    return df


def flatten_for_export(df: DataFrame) -> DataFrame:
    """Flatten nested columns so that every value fits in one spreadsheet cell.

    Structs expand into columns, arrays are joined with commas, and maps are rendered as their keys. NaN and empty
    strings become null, which exports as a blank cell.
    """
    return df.select(
        *(
            cell
            for field in df.schema
            for cell in _flatten_cells(df[field.name], field.name, field.dataType)
        )
    )


def column_widths(
    df: DataFrame, min_width: float = MIN_WIDTH, max_width: float = MAX_WIDTH
) -> DataFrame:
    """Compute each column's maximum text and line lengths, including the header, and the display widths for both."""
    column_stats = []
    for name in df.columns:
        text = df[name].cast("string")
        line_lengths = F.transform(F.split(text, "\n"), lambda line: F.length(line))
        longest_line = F.when(text.contains("\n"), F.array_max(line_lengths)).otherwise(
            F.length(text)
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.greatest(F.max(F.length(text)), F.lit(len(name))).alias(
                    "longest_text"
                ),
                F.greatest(F.max(longest_line), F.lit(len(name))).alias("longest_line"),
            )
        )
    lengths_df = df.agg(F.array(*column_stats).alias("measures")).select(
        F.inline("measures")
    )
    width_sources = {"width": "longest_text", "wrapped_width": "longest_line"}
    return lengths_df.withColumns(
        {
            name: display_width(F.col(source), min_width, max_width)
            for name, source in width_sources.items()
        }
    )


def display_width(
    length: Column, min_width: float = MIN_WIDTH, max_width: float = MAX_WIDTH
) -> Column:
    """Return the spreadsheet column width for text of up to ``length`` characters."""
    return F.least(
        F.greatest(length * WIDTH_PER_CHARACTER + WIDTH_PADDING, F.lit(min_width)),
        F.lit(max_width),
    )


def _flatten_cells(value: Column, name: str, data_type: DataType) -> Iterator[Column]:
    match data_type:
        case StructType():
            for field in data_type:
                yield from _flatten_cells(
                    value[field.name], f"{name}_{field.name}", field.dataType
                )
        case MapType():
            yield blank_to_null(render_list(F.map_keys(value))).alias(name)
        case ArrayType():
            yield blank_to_null(render_list(value)).alias(name)
        case StringType():
            yield blank_to_null(value).alias(name)
        case FloatType() | DoubleType():
            yield nan_to_null(value).alias(name)
        case _:
            yield value.alias(name)
