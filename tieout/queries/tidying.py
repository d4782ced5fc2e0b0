"""Row-level cleanup of the usage export's arrays, key-value settings and names. These queries do not shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.collections import dedupe_list, join_strings, sort_entries
from tieout.functions.text import capitalize_words
from tieout.sources.exports import ExportDirectory


def dedupe_device_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each row's devices, preserving first-seen order, and count the duplicates removed."""
    deduped_df = ExportDirectory(spark, folder).usage.withColumn(
        "unique_devices", dedupe_list("devices")
    )
    removed_count = F.array_size("devices") - F.array_size("unique_devices")
    return deduped_df.select("row_id", "unique_devices", removed_count.alias("removed"))


DEDUPE_DEVICE_LISTS_SQL = """
SELECT row_id, list_filter(devices, lambda item, place: list_position(devices, item) = place) AS unique_devices,
    (len(devices) - len(unique_devices))::INT AS removed
FROM usage_export
"""


def sort_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Sort each row's settings by name so that equivalent settings compare equal."""
    return ExportDirectory(spark, folder).usage.select(
        "row_id", sort_entries("settings", "name").alias("sorted_settings")
    )


SORT_SETTINGS_SQL = """
SELECT row_id,
    list_sort(list_filter(settings, lambda entry, place:
        entry.name IS NOT NULL AND NOT list_contains(keys[place + 1:], entry.name))) AS sorted_settings
FROM (SELECT *, list_transform(settings, lambda entry: entry.name) AS keys FROM usage_export)
"""


def join_device_names(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each row's devices into a comma-separated string, both without and with blank entries."""
    return ExportDirectory(spark, folder).usage.select(
        "row_id",
        join_strings("devices").alias("joined"),
        join_strings("devices", keep_blank=True).alias("joined_all"),
    )


JOIN_DEVICE_NAMES_SQL = r"""
SELECT row_id,
    array_to_string(list_filter(devices, lambda item: regexp_matches(item, '[^\t-\r\x{85}\p{Z}]')), ',') AS joined,
    array_to_string(list_filter(devices, lambda item: item IS NOT NULL), ',') AS joined_all
FROM usage_export
"""


def capitalize_contact_names(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the capitalization of each contact name."""
    return ExportDirectory(spark, folder).usage.select(
        "row_id",
        "contact_name",
        capitalize_words("contact_name").alias("capitalized_name"),
    )
