"""Test that batch lookups in an append-only table return the correct rows and scan few pages."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan
from tests.samples import create_string_df
from tieout.scratch import stage
from tieout.sources.results import Append, Result
from tieout.streaming.history import (
    IN_FILTER_THRESHOLD_CONF,
    cluster_by_key,
    prune_by_batch_keys,
    find_new_rows,
)

ROWS = 900_000


def numbered(spark, start: int, end: int) -> DataFrame:
    """Return a skewed range in which a third of the rows share a hot key and the rest have unique keys."""
    return spark.range(start, end).selectExpr(
        "if(id % 3 = 0, 'hot', hex(hash(id))) as key", "id"
    )


def count_scanned_rows(executed_df: DataFrame) -> int:
    return (
        executed_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_small_batch_scans_few_pages_before_and_after_table_rewrite(spark, tmp_path):
    result = Result(spark, tmp_path)
    batch_df = numbered(spark, 1, 3)
    for start in (0, ROWS // 2):
        result.update(
            {
                "Seen": Append(
                    cluster_by_key(numbered(spark, start, start + ROWS // 2), "key")
                )
            }
        )
    for _ in range(2):
        pruned_df = prune_by_batch_keys(result.read("Seen"), batch_df, "key")
        assert_same_rows(pruned_df.collect(), batch_df)
        assert 0 < count_scanned_rows(pruned_df) < ROWS / 7
        result.save(result.tables)


def test_hot_key_is_spread_across_partitions(spark):
    clustered_df = cluster_by_key(numbered(spark, 0, ROWS), "key").withColumn(
        "task", F.spark_partition_id()
    )
    assert clustered_df.filter("key = 'hot'").select("task").distinct().count() > 1


@pytest.mark.parametrize("beyond", [0, 1])
def test_finds_new_rows_at_and_above_in_filter_threshold(spark, either_size, beyond):
    keys = [
        None,
        "",
        "é" * 500,
        *map(str, range(int(spark.conf.get(IN_FILTER_THRESHOLD_CONF)) - 3 + beyond)),
    ]
    rows = [(key, value) for key in keys for value in (None, "a", "b")]
    history = [
        (*row, copy_id) for row in [*rows[::2], ("other", "a")] for copy_id in "12"
    ]
    history = stage(
        cluster_by_key(
            create_string_df(spark, history, ["key", "value", "copy"]), "key"
        ),
        "stored",
    )
    batch_df = stage(create_string_df(spark, rows, ["key", "value"]), "batch")
    assert_same_rows(find_new_rows(batch_df, history, "key"), rows[1::2])
    assert find_new_rows(batch_df.limit(0), history, "key").isEmpty()


def test_history_is_semi_joined_with_batch_before_shuffle(spark):
    history_df = stage(numbered(spark, 0, 2000), "stored")
    batch_df = stage(numbered(spark, 1000, 3000), "batch")
    plan = get_physical_plan(find_new_rows(batch_df, history_df, "key"))
    assert plan.rindex("Exchange hashpartitioning") < plan.index("LeftSemi, BuildRight")
