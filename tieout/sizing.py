"""Size estimates based on the statistics of a DataFrame's source tables. None of these trigger a Spark job."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALL_TABLE_CONF_KEY = "spark.tieout.smallTableBytes"
TASK_BYTES = 128 << 20
BROADCAST_BYTES = 16 << 20
MAX_TASKS = 100_000


def largest_source_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest source table of ``df``. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def count_input_splits(df: DataFrame) -> int:
    """Estimate the number of input splits in the largest source table of ``df``."""
    return min(max(ceil(largest_source_bytes(df) / TASK_BYTES), 1), MAX_TASKS)


def is_small(*dfs: DataFrame) -> bool:
    """Return whether every source table fits in a single task, in which case rebalancing is not worth a job."""
    threshold = int(dfs[0].sparkSession.conf.get(SMALL_TABLE_CONF_KEY, str(TASK_BYTES)))
    return all(largest_source_bytes(df) <= threshold for df in dfs)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table of at most ``BROADCAST_BYTES``; leave larger ones to a shuffle join."""
    return F.broadcast(df) if largest_source_bytes(df) <= BROADCAST_BYTES else df


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession, target_tasks: float) -> int:
    """Round ``target_tasks`` up to a multiple of the core count, for work whose input size does not reflect cost."""
    num_cores = total_cores(spark)
    return num_cores * max(ceil(min(target_tasks, MAX_TASKS) / num_cores), 1)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame, by ``keys`` if given, before costly per-row work. Large ones don't need it."""
    return (
        df.repartition(total_cores(df.sparkSession), *keys)
        if not df.isStreaming and is_small(df)
        else df
    )
