"""Test each query against its reference SQL, where available, and check the physical plans."""

import inspect
from functools import cache

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_matches_sql, get_physical_plan
from tieout.cli import discover_queries
from tieout.queries import reconciliation, stages

QUERIES = discover_queries()
SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name, sql in SQL.items() if sql]
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
REPRESENTATIVE_QUERIES = (
    "reconcile_accounts",
    "top_name_candidates",
    "weighted_word_name_join",
    "resolve_merged_account_ids",
    "contact_identity_clusters",
    "blocking_key_quality",
    "save_crm_stage",
    "apply_crm_changes",
)
# Streaming queries are excluded because the restart tests check them against their SQL on the same exports.
REMAINING_SQL_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if name not in REPRESENTATIVE_QUERIES and not name.startswith("stream_")
]

_cached_reconcile_accounts = cache(reconciliation.reconcile_accounts)


def params_with_thorough_marks(names, always_run):
    return [
        pytest.param(name, marks=() if name in always_run else pytest.mark.thorough)
        for name in names
    ]


@pytest.mark.parametrize(
    "name", params_with_thorough_marks(QUERIES_WITH_SQL, REMAINING_SQL_QUERIES)
)
def test_query_matches_sql_on_edge_case_exports(spark, awkward_exports, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_exports), SQL[name], awkward_exports
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_realistic_exports(spark, exports, name):
    assert_matches_sql(QUERIES[name](spark, exports), SQL[name], exports)


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_exports(spark, empty_exports, name):
    result_df = QUERIES[name](spark, empty_exports)
    if SQL[name]:
        assert_matches_sql(result_df, SQL[name], empty_exports)
    else:
        assert not any(any(row[1:]) for row in result_df.collect())


@pytest.mark.parametrize(
    "name", params_with_thorough_marks(QUERIES, REPRESENTATIVE_QUERIES)
)
def test_query_results_and_plans_on_large_input_code_paths(
    spark, awkward_exports, as_if_large, monkeypatch, name
):
    """Results are unchanged, and no intermediate or final plan uses a nested-loop join or row-at-a-time Python UDF."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    result_df = QUERIES[name](spark, awkward_exports)
    assert not [
        op
        for op in FORBIDDEN_OPERATORS
        if any(op in plan for plan in [*plans, get_physical_plan(result_df)])
    ]
    if SQL[name]:
        assert_matches_sql(result_df, SQL[name], awkward_exports)
    else:
        assert result_df.collect()


def test_scans_use_predicate_pushdown_and_column_pruning(spark, exports, capsys):
    stages.entity_projection(spark, exports).explain("formatted")
    plan = capsys.readouterr().out
    assert "Not(EqualTo(user_role,Regular User))" in plan
    assert (
        "ReadSchema: struct<account_id:string,company_name:string,license_key:string,status:string>"
        in plan
    )
