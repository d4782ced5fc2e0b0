"""Look up a micro-batch's keys in an append-only history table without a full table scan.

Each append is sorted by the lookup key across its files. Parquet stores min/max statistics per row group and page, so
a pushed-down filter on the batch's keys reads about one page per key per append, regardless of table size. A batch with
many keys would touch most pages anyway, so it falls back to a full scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.key_order import sort_by_key
from tieout.operators.skew import equi_join
from tieout.sizing import fits_broadcast

# Spark pushes IN lists up to this length down to Parquet as individual values. Longer lists prune very few pages.
IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"
# A sample of this size is usually enough to detect that a batch has too many keys, which avoids a full shuffle.
_KEY_SAMPLE_ROWS = 2_000


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort ``df`` by ``key`` for appending, spreading hot keys across multiple files. Reads the input twice."""
    return sort_by_key(df, key)


def prune_by_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter ``history_df`` to the rows whose ``key`` occurs in ``batch_df``, including null keys.

    If the batch has too many distinct keys, ``history_df`` is returned unfiltered.
    """
    max_keys = int(history_df.sparkSession.conf.get(IN_FILTER_THRESHOLD_CONF))
    sample_rows = batch_df.select(key).take(_KEY_SAMPLE_ROWS)
    batch_keys = list(dict.fromkeys(row[0] for row in sample_rows))
    if len(sample_rows) == _KEY_SAMPLE_ROWS and len(batch_keys) <= max_keys:
        batch_keys = [
            row[0] for row in batch_df.select(key).distinct().take(max_keys + 1)
        ]
    if len(batch_keys) > max_keys:
        return history_df
    in_batch = F.col(key).isin([value for value in batch_keys if value is not None])
    return history_df.filter(
        in_batch | F.isnull(key) if None in batch_keys else in_batch
    )


def find_new_rows(
    batch_df: DataFrame,
    history_df: DataFrame,
    key: str,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct rows of ``batch_df`` not in ``history_df``, comparing the batch's columns null-safely.

    Each side is shuffled once. If the batch is within the session's broadcast threshold, only the history rows that
    match it are shuffled. For a batch that is not staged, pass ``keys_df``, a materialized table containing all of
    its ``key`` values.
    """
    existing_df = prune_by_batch_keys(
        history_df, batch_df if keys_df is None else keys_df, key
    ).select(*batch_df.columns)
    if fits_broadcast(batch_df):
        existing_df = equi_join(
            existing_df,
            F.broadcast(batch_df),
            batch_df.columns,
            "semi",
            nulls_match=True,
        )
    combined_df = batch_df.withColumn("_is_new", F.lit(True)).union(
        existing_df.withColumn("_is_new", F.lit(False))
    )
    return (
        combined_df.groupBy(*batch_df.columns)
        .agg(F.every("_is_new").alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
