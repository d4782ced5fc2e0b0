"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Staging a table truncates its lineage, makes it resilient to executor loss, and gives downstream queries accurate
size statistics and column pruning.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from threading import Thread
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tieout.concurrency import run_concurrently
from tieout.filesystem import Folder
from tieout.sizing import is_local, is_small

_OBSERVATION_SECONDS = 10

_stage_scope: ContextVar[ExitStack | None] = ContextVar("stage_scope", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tieout-"))
        path = context.getCheckpointDir()
    return Folder(spark, path)


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, for jobs with no configured output location."""
    folder = get_checkpoint_folder(spark)
    return folder.path(folder.fresh_name(f"tieout-results/{label}"))


def stage(df: DataFrame, label: str, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the checkpoint directory and read it back, using the ``reader`` session if given.

    The table is deleted on application exit, or earlier by :func:`release_staged` or :func:`temporary_stages`.
    """
    folder = get_checkpoint_folder(df.sparkSession)
    name = folder.fresh_name(f"tieout-stages/{label}")
    try:
        df.write.option("compression", "zstd").parquet(folder.path(name))
    finally:
        if scope := _stage_scope.get():
            scope.callback(folder.discard, name)
        else:
            folder.discard_at_exit(name)
    staged_df = (
        (reader or df.sparkSession).read.schema(df.schema).parquet(folder.path(name))
    )
    _cleanup_callbacks[staged_df] = partial(folder.discard, name)
    return staged_df


def stage_with_metrics(
    df: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, list]:
    """Stage ``df`` and return it with the aggregate ``metrics``, observed during the write to avoid an extra job."""
    aliased_metrics = [metric.alias(str(i)) for i, metric in enumerate(metrics)]
    observation = Observation()
    staged_df = stage(df.observe(observation, *aliased_metrics), label)
    observed = {}
    # Observed metrics arrive via Spark's listener bus, which may drop events under load, so wait with a timeout.
    observer_thread = Thread(
        target=lambda: observed.update(observation.get), daemon=True
    )
    observer_thread.start()
    observer_thread.join(_OBSERVATION_SECONDS)
    metric_values = dict(observed) or staged_df.agg(*aliased_metrics).first()
    return staged_df, [metric_values[str(i)] for i in range(len(metrics))]


def release_staged(*dfs: DataFrame) -> None:
    """Delete staged tables that will not be read again. DataFrames not returned by :func:`stage` are ignored."""
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


def restage(previous_df: DataFrame, next_df: DataFrame, label: str) -> DataFrame:
    """Stage ``next_df``, then release ``previous_df``. Intended for iterative algorithms."""
    staged_df = stage(next_df, label)
    release_staged(previous_df)
    return staged_df


def stage_with_cleanup(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Stage the result of ``build`` and delete any intermediate tables it staged."""
    outer_context = copy_context()
    with temporary_stages():
        return outer_context.run(stage, build(), label)


def stage_concurrently(**dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(dfs.values())).sparkSession
    return run_concurrently(
        spark, *(partial(stage, df, label) for label, df in dfs.items())
    )


def stage_if_large(df: DataFrame, label: str) -> DataFrame:
    """Stage a simple, reused DataFrame unless it is small enough that recomputing it is cheaper."""
    return df if is_small(df) else stage(df, label)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete all tables staged within the block on exit, so a completed job or batch leaves none behind."""
    with ExitStack() as scope:
        scope.callback(_stage_scope.reset, _stage_scope.set(scope))
        yield
