"""Top-k, ranking and row numbering without moving an entire group or table into a single task."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.skew import lookup_join
from tieout.scratch import stage

INDEX_COLUMN = "row_index"
# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only ``k`` rows per task. This
    applies for ``k`` up to 1000, unless ``spark.sql.optimizer.windowGroupLimitThreshold`` is raised.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def with_row_index(
    df: DataFrame, order: Sequence[str] = (), name: str = INDEX_COLUMN
) -> DataFrame:
    """Prepend a consecutive, 0-based row index, sorted by ``order`` if given.

    Each task numbers its own rows, and the IDs are materialized before use so that task retries cannot change
    them. Only one row count per partition is collected, to compute the partition offsets.
    """
    ordered_df = df.orderBy(*order) if order else df
    numbered_df = stage(
        ordered_df.withColumn("_id", F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    row_counts = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    index = F.lit(np.fromiter(offsets, np.int64))[partition_id] + F.col("_id") % (
        1 << _ROW_BITS
    )
    return numbered_df.select(index.alias(name), "*").drop("_id")


def rank_in_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rank_col: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group. Large groups are range-partitioned across tasks."""
    numbered_df = with_row_index(df, [*keys, *order], "_position")
    group_offsets = numbered_df.groupBy(*keys).agg(F.min("_position").alias("_start"))
    return lookup_join(numbered_df, group_offsets, keys, nulls_match=True).select(
        *df.columns, (F.col("_position") - F.col("_start") + 1).alias(rank_col)
    )
