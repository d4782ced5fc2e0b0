"""Replay stored tables as streams and commit micro-batches to a result with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.scratch import stage, temporary_stages
from tieout.sizing import total_cores, count_input_splits, is_local, is_small
from tieout.sources.results import Append, Merge, Result

REPLAY_BATCHES = 3

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MAX_RECORDS_PER_FILE_CONF = "spark.sql.files.maxRecordsPerFile"
_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def replay_as_stream(
    df: DataFrame, result: Result, name: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of ``num_batches`` micro-batches to backfill ``result``.

    A micro-batch consists of whole files, so the rows are first written as evenly sized files under ``name``. These
    are stored alongside the result, so an interrupted replay resumes with the same files. A large table is split into
    files as it is read, without a shuffle.
    """
    spark = df.sparkSession
    replay_store = Result(spark, f"{result.location}/_replay")
    if name not in replay_store.names:
        num_files = num_batches * count_input_splits(df)
        if is_small(df):
            replay_store.save({name: df.repartition(num_files)}, keep_others=True)
        else:
            with _override_conf(
                spark, {_MAX_RECORDS_PER_FILE_CONF: ceil(df.count() / num_files)}
            ):
                replay_store.save({name: df}, keep_others=True)
    files_per_batch = max(
        ceil(len(replay_store.read(name).inputFiles()) / num_batches), 1
    )
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(replay_store.path(name))


def start_update_query(
    stream_df: DataFrame,
    result: Result,
    build_updates: Callable[[DataFrame], Mapping[str, Append | Merge]],
    *,
    output_mode: str,
    interval: str | None,
    staged: bool = False,
) -> StreamingQuery:
    """Start a query that commits ``build_updates(batch_df)`` to ``result`` for each micro-batch of ``stream_df``.

    The query triggers every ``interval`` or, if there is none, processes all available data and stops. The checkpoint
    is stored under the result's location and each batch ID is committed with its data, so a restart neither loses nor
    duplicates rows. Set ``staged`` if ``build_updates`` reads the batch more than once or shuffles it.
    """
    spark = stream_df.sparkSession

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages():
            result.update(
                build_updates(stage(batch_df, "batch", spark) if staged else batch_df),
                batch_id,
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _override_state_conf(spark):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .trigger(**trigger)
            .start(checkpointLocation=f"{result.location}/_checkpoint")
        )


def _override_state_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily override the session's state store settings. A query started in this context keeps its own copy.

    Late data is never dropped, so there is no watermark to bound the state. Unless the session configures a state
    store provider, RocksDB is used so that the state can exceed available memory.
    """
    defaults = {
        _STATE_STORE_PROVIDER_CONF: _ROCKSDB_PROVIDER,
        _CHANGELOG_CHECKPOINTING_CONF: "true",
    }
    state_conf = {
        key: spark.conf.get(key, None) or default for key, default in defaults.items()
    }
    return _override_conf(
        spark, {**state_conf, _SHUFFLE_PARTITIONS_CONF: _num_state_partitions(spark)}
    )


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _num_state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions: at least one per core on a cluster, at most one per core in local mode.

    The number is fixed when the query first starts, and each partition is a state store that every micro-batch must
    commit. A local session cannot scale out, so extra partitions would only add overhead.
    """
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
    return (
        min(shuffle_partitions, total_cores(spark))
        if is_local(spark)
        else max(shuffle_partitions, total_cores(spark))
    )
