"""Tests for key statistics collected during staging and the Spark jobs they avoid."""

import uuid
from collections import Counter
from threading import Event

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import create_string_df
from tieout import scratch
from tieout.operators import skew
from tieout.operators.tallies import (
    estimate_join_rows,
    stage_with_key_stats,
    get_key_stats,
)
from tieout.plans import eligibility
from tieout.plans.reconciliation import reconcile
from tieout.queries.reconciliation import RECONCILE_ACCOUNTS_SQL, RECONCILE_CONTACTS_SQL
from tieout.sources.exports import ExportDirectory


def count_spark_jobs(spark, action) -> int:
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "counted")
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def stage_keyed_df(spark, key_expr: str, num_rows: int, name: str = "id"):
    return stage_with_key_stats(
        spark.range(num_rows).selectExpr(f"string({key_expr}) as key", f"id as {name}"),
        "rows",
        ["key"],
    )


@pytest.mark.parametrize(
    "keys", [[], [None] * 7, ["a"] * 30 + [None] * 4 + list(map(str, range(9000)))]
)
def test_key_stats_give_upper_bound_on_rows_per_key(spark, keys):
    stats = get_key_stats(
        stage_with_key_stats(
            create_string_df(spark, [(key,) for key in keys], ["key"]), "rows", ["key"]
        )
    )
    max_rows_per_key = max(Counter(keys).values(), default=0)
    assert stats.rows == len(keys) == stats.heaviest(["other"])
    assert max_rows_per_key <= stats.heaviest(["key"]) <= max_rows_per_key + 12


def test_key_stats_estimate_join_cardinality(spark):
    left_stats, right_stats = (
        get_key_stats(stage_keyed_df(spark, f"id div {rows_per_key}", 60_000))
        for rows_per_key in (2, 3)
    )
    max_rows_per_key, total_rows = estimate_join_rows(
        left_stats, right_stats, ["key"], ["key"]
    )
    assert max_rows_per_key >= 6 and total_rows == pytest.approx(120_000, rel=0.1)


def test_salted_join_samples_keys_only_when_stats_indicate_skew(spark):
    left_df = stage_keyed_df(spark, "if(id % 3 = 0, -1, id)", 6000)
    uniform_df = stage_keyed_df(spark, "id - 1", 6000, "other")
    skewed_df = stage_keyed_df(spark, "if(id % 3 = 0, -1, id)", 6000, "other")
    assert (
        count_spark_jobs(spark, lambda: skew.salted_join(left_df, uniform_df, "key"))
        == 0
    )
    assert_same_rows(
        skew.salted_join(left_df, uniform_df, "key", "left"),
        left_df.join(uniform_df, "key", "left"),
    )
    partition_counts = (
        skew.salted_join(left_df, skewed_df, "key")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        max(count for _, count in partition_counts)
        < sum(count for _, count in partition_counts)
        == 2000**2 + 4000
    )


def test_metrics_fall_back_to_staged_table_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait(2) or {}))
    monkeypatch.setattr(scratch, "_OBSERVATION_SECONDS", 0.01)
    assert scratch.stage_with_metrics(
        spark.range(5), "rows", F.count("*"), F.sum("id")
    )[1] == [5, 10]


def test_reconcile_joins_usage_to_roles_once_without_key_sampling(
    spark, exports, tmp_path, monkeypatch
):
    export_dir = ExportDirectory(spark, exports)
    original_kept_roles = eligibility.kept_roles
    results = []
    calls = []
    monkeypatch.setattr(
        eligibility,
        "kept_roles",
        lambda *args: calls.append(1) or original_kept_roles(*args),
    )
    monkeypatch.delattr(skew, "_key_loads")
    inputs = export_dir.usage, export_dir.roles, export_dir.crm
    assert (
        count_spark_jobs(
            spark, lambda: results.append(reconcile(*inputs, str(tmp_path)))
        )
        <= 40
        and len(calls) == 1
    )
    for df, sql in zip(
        results[0].tables.values(), (RECONCILE_ACCOUNTS_SQL, RECONCILE_CONTACTS_SQL)
    ):
        assert_matches_sql(df.drop("row_index"), sql, exports)
