"""Sort DataFrames by a lookup key, and track that key so that tables written from them can preserve the order."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_sort_keys: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Globally sort ``df`` by ``key``, spreading hot keys over multiple partitions."""
    sorted_df = df.repartitionByRange(
        key, F.xxhash64(*df.columns)
    ).sortWithinPartitions(key)
    _sort_keys[sorted_df] = key
    return sorted_df


def get_sort_key(df: DataFrame) -> str | None:
    """Return the sort key if ``df`` was returned by :func:`sort_by_key`, otherwise ``None``."""
    return _sort_keys.get(df)
