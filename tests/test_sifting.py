"""Tests that key prefiltering keeps unmatched rows out of shuffles without changing results."""

import pytest
from pyspark.sql import DataFrame

from tests.comparing import assert_same_rows, get_physical_plan
from tieout.operators import sifting
from tieout.operators.sifting import prefilter_by_keys, prefiltered_join
from tieout.operators.skew import equi_join
from tieout.sources.results import Merge, Result


def create_keyed_df(spark, step: int, value_column: str = "id") -> DataFrame:
    return spark.range(0, 2000, step).selectExpr(
        "nullif(string(id), '0') as key", f"id as {value_column}"
    )


def test_sparse_filter_keeps_only_matching_rows(spark, as_if_large):
    assert_same_rows(
        prefilter_by_keys(create_keyed_df(spark, 1), create_keyed_df(spark, 50), "key"),
        create_keyed_df(spark, 50),
    )


def test_prefilter_keeps_matches_when_key_types_differ(spark, as_if_large):
    assert (
        prefilter_by_keys(
            spark.range(9), spark.range(9).selectExpr("int(id) as id"), "id"
        ).count()
        == 9
    )


@pytest.mark.parametrize(("how", "nulls_match"), [("left", False), ("anti", True)])
def test_join_is_exact_with_saturated_filter(
    spark, as_if_large, monkeypatch, how, nulls_match
):
    monkeypatch.setattr(sifting, "WORDS", 2)
    join_args = (
        create_keyed_df(spark, 1).union(create_keyed_df(spark, 100)),
        create_keyed_df(spark, 50, "other").union(create_keyed_df(spark, 500)),
        "key",
        how,
    )
    assert_same_rows(
        prefiltered_join(*join_args, nulls_match=nulls_match),
        equi_join(*join_args, nulls_match=nulls_match),
    )


def test_table_is_prefiltered_by_merge_keys_before_shuffle(
    spark, as_if_large, tmp_path
):
    updates_df = create_keyed_df(spark, 50).selectExpr("key", "-1L as id")
    result = (
        Result(spark, tmp_path)
        .save({"Rows": create_keyed_df(spark, 1)})
        .update({"Rows": Merge(updates_df, ["key"])})
    )
    merged_df = result.read("Rows")
    assert "bit_or" in get_physical_plan(merged_df).partition("LeftAnti")[2]
    assert_same_rows(
        merged_df,
        create_keyed_df(spark, 1).selectExpr("key", "if(id % 50 = 0, -1, id)"),
    )
