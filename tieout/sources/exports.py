"""Read export tables from storage."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tieout.sources.csv_splits import read_csv
from tieout.sources.formats import CSV_DIALECT


def read_export(
    spark: SparkSession, path: str, file_format: str = "parquet", multiline: bool = True
) -> DataFrame:
    """Read an export in any Spark-supported format. CSV needs a header and is read as strings to keep leading zeros.

    With ``multiline``, CSV values may contain line breaks and are read eagerly in two passes. Otherwise it is a
    regular lazy scan.
    """
    if file_format == "csv" and multiline:
        return read_csv(spark, path)
    csv_options = {**CSV_DIALECT, "enforceSchema": False}
    options = {"csv": csv_options, "json": {"primitivesAsString": True}}
    return (
        spark.read.format(file_format)
        .options(**options.get(file_format, {}))
        .load(path)
    )


@dataclass
class ExportDirectory:
    """A directory of export tables, each stored under its standard name as a Parquet file or directory."""

    spark: SparkSession
    folder: str

    @cached_property
    def usage(self) -> DataFrame:
        """One row per observation of a product user."""
        return self._table("usage_export")

    @cached_property
    def roles(self) -> DataFrame:
        """One row per user and license in the license portal."""
        return self._table("role_export")

    @cached_property
    def crm(self) -> DataFrame:
        """One row per CRM account and contact."""
        return self._table("crm_export")

    @cached_property
    def workbooks(self) -> DataFrame:
        """Uploaded workbooks for all three export types, including their binary content."""
        return self._table("export_workbooks")

    @cached_property
    def crm_changes(self) -> DataFrame:
        """Upserts and deletes of CRM rows since the export."""
        return self._table("crm_changes")

    @cached_property
    def crm_merges(self) -> DataFrame:
        """The log of CRM accounts that were merged into others."""
        return self._table("crm_merges")

    @cached_property
    def reviews(self) -> DataFrame:
        """Manual review decisions on pairs of company names."""
        return self._table("match_reviews")

    def _table(self, name: str) -> DataFrame:
        return read_export(self.spark, f"{self.folder}/{name}.parquet")
