"""Test that the persisted name index matches a brute-force join and reuses its bucketed entries without a shuffle."""

import random

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.test_name_joins import (
    brute_force_join,
    create_names_df,
    generate_name_variants,
)
from tieout.filesystem import Folder
from tieout.operators import name_index
from tieout.operators.name_index import NameIndex
from tieout.operators.similar_names import NameSearch
from tieout.plans.accounts import reconcile_accounts
from tieout.plans.incremental import apply_crm_edits
from tieout.queries import sql_parts
from tieout.sources.exports import ExportDirectory

LEFT = generate_name_variants(1)
RIGHT = generate_name_variants(2)


def count_newly_indexed_names(spark, index_path, right, left=LEFT, threshold=75) -> int:
    """Open the index at ``index_path`` as a new run would, verify a search and return the number of names added."""
    index = NameIndex(spark, index_path)
    pairs_df = NameSearch(
        create_names_df(spark, left), create_names_df(spark, right), index=index
    ).pairs(threshold)
    assert_same_rows(pairs_df, brute_force_join(left, right, threshold))
    return index.added


def files(directory) -> set:
    return {(path, path.stat().st_mtime_ns) for path in directory.rglob("*")}


def test_second_run_reuses_index_entries(spark, tmp_path, either_size):
    index_path = tmp_path / "it's an index"
    assert count_newly_indexed_names(spark, index_path, RIGHT) == len(RIGHT)
    initial_files = files(index_path)
    assert (
        count_newly_indexed_names(spark, index_path, RIGHT, generate_name_variants(3))
        == 0
    )
    assert count_newly_indexed_names(spark, index_path, RIGHT, LEFT[40:45]) == 0
    assert files(index_path) == initial_files and not spark.catalog.listTables()


def test_new_names_are_indexed_and_removed_names_do_not_match(spark, tmp_path):
    assert count_newly_indexed_names(spark, tmp_path, RIGHT[:100]) == 100
    assert count_newly_indexed_names(spark, tmp_path, RIGHT[20:]) == len(RIGHT) - 100
    assert (
        count_newly_indexed_names(spark, tmp_path, RIGHT[20:], threshold=60)
        == len(RIGHT) - 20
    )


def test_stored_entries_are_not_shuffled(spark, tmp_path):
    search = NameSearch(
        create_names_df(spark, LEFT),
        create_names_df(spark, RIGHT),
        index=NameIndex(spark, tmp_path),
    )
    search_subplan = get_physical_plan(search.scored_pairs(75)).partition(
        "FlatMapGroupsInArrow"
    )[2]
    plan_above_scan, bucketed_scan, _ = search_subplan.partition("Bucketed: true")
    assert bucketed_scan and "Exchange" not in plan_above_scan


def test_stale_or_undersized_index_is_rebuilt_and_old_version_is_archived(
    spark, tmp_path, monkeypatch
):
    count_newly_indexed_names(spark, tmp_path, RIGHT)
    assert count_newly_indexed_names(spark, tmp_path, RIGHT[:30]) == 30
    monkeypatch.setattr(name_index, "NAMES_PER_SHARD", 4)
    assert count_newly_indexed_names(spark, tmp_path, RIGHT) == len(RIGHT)
    assert len(list(tmp_path.glob("threshold-75/edition-*"))) == 1
    assert len(list(tmp_path.glob("_superseded/threshold-75/edition-*"))) == 2


def test_append_that_fails_before_manifest_commit_is_retried_on_next_run(
    spark, tmp_path, monkeypatch
):
    subset = random.Random(0).sample(RIGHT, 90)
    assert (
        count_newly_indexed_names(spark, tmp_path, []) == 0
        and count_newly_indexed_names(spark, tmp_path, subset) == 90
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "publish_text", lambda *_: 1 / 0)
        count_newly_indexed_names(spark, tmp_path, RIGHT)
    assert count_newly_indexed_names(spark, tmp_path, RIGHT) == len(RIGHT) - 90


def test_accounts_match_sql_when_reusing_index_from_previous_crm_snapshot(
    spark, awkward_exports, tmp_path
):
    tables = ExportDirectory(spark, awkward_exports)
    first_index = NameIndex(spark, tmp_path)
    second_index = NameIndex(spark, tmp_path)
    accounts_df = reconcile_accounts(
        tables.usage, tables.roles, tables.crm, index=first_index
    )
    assert_matches_sql(accounts_df, f"FROM {sql_parts.accounts()}", awkward_exports)
    accounts_df = reconcile_accounts(
        tables.usage,
        tables.roles,
        apply_crm_edits(tables.crm, tables.crm_changes),
        index=second_index,
    )
    assert_matches_sql(
        accounts_df,
        f"FROM {sql_parts.accounts(crm=sql_parts.CHANGED_CRM)}",
        awkward_exports,
    )
    assert second_index.added < first_index.added / 2
