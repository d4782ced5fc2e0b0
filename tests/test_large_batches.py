"""Test that streaming large tables and batches requires few shuffles."""

from tests.comparing import assert_same_rows, get_physical_plan
from tests.test_history import numbered
from tieout.scratch import stage
from tieout.sources.results import Result
from tieout.streaming.history import prune_by_batch_keys, find_new_rows
from tieout.streaming.runner import replay_as_stream


def test_large_table_is_split_into_batches_without_shuffle(
    spark, as_if_large, tmp_path
):
    replay_as_stream(
        stage(spark.range(0, 90, 1, 1), "rows"), Result(spark, tmp_path), "rows"
    )
    grouped_by_file = (
        Result(spark, tmp_path / "_replay").read("rows").groupBy("_metadata.file_name")
    )
    assert sorted(row[1] for row in grouped_by_file.max("id").collect()) == [29, 59, 89]
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"


def test_large_batch_is_deduplicated_against_history_in_one_shuffle(spark, as_if_large):
    history_df = stage(numbered(spark, 0, 2000), "stored")
    batch_df = stage(numbered(spark, 1000, 3000), "batch")
    new_rows_df = find_new_rows(batch_df.union(batch_df), history_df, "key")
    assert get_physical_plan(new_rows_df).count("Exchange") == 1
    assert_same_rows(new_rows_df, numbered(spark, 2000, 3000))


def test_pruning_keeps_key_at_end_of_large_batch(spark):
    batch_df = spark.range(0, 10_001, 1, 1).selectExpr("id div 10000 as id")
    assert_same_rows(prune_by_batch_keys(spark.range(5), batch_df, "id"), [(0,), (1,)])
