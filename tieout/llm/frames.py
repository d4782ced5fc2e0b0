"""Shared DataFrame helpers for reading corpus tables and adding columns."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that is not already in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace the column ``name``, evaluating ``value`` once however often it is filtered on or selected.

    Predicate pushdown inlines a plain expression into each downstream filter, but never inlines a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into the struct ``row`` and add working ``columns``, avoiding collisions with input column names."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(packed: DataFrame, output: str, value: Column) -> DataFrame:
    """Undo :func:`pack_rows`, and add or replace the column ``output``."""
    names = (
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() != output.lower()
    )
    return packed.select(
        *(F.col("row")[name].alias(name) for name in names), value.alias(output)
    )
