"""Test the general-purpose operators against plain Spark or Python reference implementations."""

import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import create_df, create_string_df
from tieout.operators import skew
from tieout.operators.assignment import greedy_assignment
from tieout.operators.cascade import MatchRule, cascade_join
from tieout.operators.chains import resolve_chains
from tieout.operators.changes import DELETED_COLUMN, diff_tables, with_contiguous_index
from tieout.operators.components import connected_components
from tieout.operators.linked_pairs import linked_pairs
from tieout.operators.ranking import rank_in_group, with_row_index
from tieout.operators.shaping import column_widths, flatten_for_export
from tieout.operators.skew import (
    CELL,
    ROWS_PER_CELL_SETTING,
    assign_cells,
    hot_key_grids,
    lookup_join,
    salted_join,
)
from tieout.scratch import get_checkpoint_folder


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how, nulls_match):
    row_counts = {
        "both": (20, 11),
        "left": (30, 1),
        "right": (1, 30),
        "lonely": (15, 0),
        "cold": (1, 1),
        None: (9, 7),
    }
    left_df, right_df = (
        create_df(
            spark,
            [
                (key, n // 2)
                for key, counts in row_counts.items()
                for n in range(counts[side])
            ],
            schema,
        )
        for side, schema in enumerate(["key string, a int", "other string, b int"])
    )
    condition = (
        left_df.key.eqNullSafe(right_df.other)
        if nulls_match
        else left_df.key == right_df.other
    )
    join_fn = salted_join if how in ("inner", "left") else lookup_join
    joined_df = join_fn(
        left_df, right_df, {"key": "other"}, how, nulls_match=nulls_match
    )
    assert_same_rows(joined_df, left_df.join(right_df, condition, how))


@pytest.mark.parametrize("sampled", [False, True])
def test_hot_key_is_split_into_balanced_cells(spark, as_if_large, monkeypatch, sampled):
    if not sampled:
        monkeypatch.setattr(skew, "_SAMPLED_PER_SIDE", 10**6)
    spark.conf.set(ROWS_PER_CELL_SETTING, "40000")
    skewed_df = spark.range(6000).selectExpr("if(id % 3 = 0, -1, id) as key", "id")
    grids = hot_key_grids(skewed_df, skewed_df, "key")
    [(key, *grid_shape)] = grids.collect()
    assert key == -1 and grid_shape == pytest.approx([10, 10], abs=1 if sampled else 0)
    left_counts, right_counts = (
        dict(df.filter("key = -1").groupBy(CELL).count().collect())
        for df in assign_cells(skewed_df, skewed_df, "key", grids)
    )
    pairs_per_cell = [left_counts[cell] * right_counts[cell] for cell in left_counts]
    assert sum(pairs_per_cell) == 2000 * 2000
    assert max(pairs_per_cell) < 60_000


def test_cascade_join_keeps_all_matches_from_first_matching_rule(spark, either_size):
    left_df = create_string_df(
        spark, [("1", "x"), ("9", "x"), (None, None), ("9", "z")], ["id", "key"]
    )
    right_df = create_string_df(
        spark,
        [("1", "x"), ("1", "y"), (None, "x"), (None, None)],
        ["right_id", "right_key"],
    )
    rules = [
        MatchRule(column, right_df, {column: f"right_{column}"})
        for column in left_df.columns
    ]
    expected = [
        ("1", "x", "1", "x", "id"),
        ("1", "x", "1", "y", "id"),
        ("9", "x", "1", "x", "key"),
        ("9", "x", None, "x", "key"),
        (None, None, None, None, "none"),
        ("9", "z", None, None, "none"),
    ]
    assert_same_rows(cascade_join(left_df, rules), expected)


def test_row_index_is_contiguous_across_uneven_and_empty_partitions(spark):
    df = spark.range(0, 1000, 1, 10).filter("id < 130 or id > 870 or id = 500")
    assert sorted(row.row_index for row in with_row_index(df).collect()) == list(
        range(260)
    )
    assert with_row_index(df.filter("false")).collect() == []


def test_row_index_is_correct_after_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    df = spark.range(1000).repartition(5).mapInArrow(fail_first_attempt, "id long")
    indexes, ids = zip(*with_row_index(df).collect())
    assert sorted(indexes) == sorted(ids) == list(range(1000))


def test_rank_in_group_follows_sort_order(spark):
    rows = [
        (group, value)
        for group, size in {"hot": 200, None: 5, "one": 1}.items()
        for value in range(size)
    ]
    shuffled_df = create_df(
        spark, random.Random(0).sample(rows, len(rows)), "team string, value int"
    )
    assert_same_rows(
        rank_in_group(shuffled_df, ["team"], ["value"]),
        [(*row, row[1] + 1) for row in rows],
    )


@pytest.fixture(params=[7, 10_000], ids=["many batches", "one batch"])
def either_batch_size(spark, request):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_connected_components_handles_long_path_star_and_self_loop(
    spark, either_batch_size
):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(1001, 1150)),
        (2000, 2000),
        (3000, 3001),
    ] * 2
    by_component = connected_components(
        create_df(spark, edges, "a long, b long")
    ).groupBy("component")
    expected = [(0, 299, 300), (1000, 1149, 150), (2000, 2000, 1), (3000, 3001, 2)]
    assert_same_rows(
        by_component.agg(F.min("node"), F.max("node"), F.count("*")).drop("component"),
        expected,
    )


def test_resolve_chains_returns_terminal_node_or_null_for_cycles(spark):
    edges = [(node, node + 1) for node in range(40)] + [
        (100, 101),
        (101, 102),
        (102, 100),
        (99, 100),
        (200, 200),
    ]
    expected = [(node, 40, 40 - node) for node in range(40)] + [
        (node, None, None) for node in (99, 100, 101, 102, 200)
    ]
    assert_same_rows(
        resolve_chains(create_df(spark, edges, "a long, b long")), expected
    )


def test_iterative_operators_clean_up_intermediate_tables(spark):
    def list_staged_tables() -> set[str]:
        return set(get_checkpoint_folder(spark).entries("tieout-stages/*"))

    existing_tables = list_staged_tables()
    edges_df = spark.range(20).selectExpr("id as a", "id + 1 as b")
    results = [connected_components(edges_df), resolve_chains(edges_df)]
    assert len(list_staged_tables() - existing_tables) == len(results)
    assert [result.count() for result in results] == [21, 20]


def test_parallel_greedy_assignment_matches_sequential_reference(spark):
    rng = random.Random(1)
    pairs = [(f"l{a}", f"r{b}") for a in range(14) for b in range(11)]
    candidates = [(*pair, rng.choice([80, 90])) for pair in pairs if rng.random() < 0.3]
    candidates_df = create_df(spark, candidates, "x string, y string, score int")
    assert_same_rows(
        greedy_assignment(candidates_df, "x", "y"), brute_force.greedy_match(candidates)
    )


def test_hot_key_blocks_cover_each_pair_exactly_once(spark):
    rng = random.Random(3)
    keys = ["big", "big", "big", "large", "large", None, *"abcdefghij"]
    left, right = (
        [(rng.choice(keys), f"{side}{rng.randrange(60)}") for _ in range(150)]
        for side in "lr"
    )
    pairs = {
        (a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key and left_key
    }
    linked = linked_pairs(
        *(create_string_df(spark, side, ["key", "name"]) for side in (left, right)),
        pairs_per_name=7,
    )

    assert linked.listed.count() < len(pairs)
    assert_same_rows(linked.weighted_sample(10**6), [(*pair, 1) for pair in pairs])
    sample = linked.weighted_sample(100).collect()
    assert len(sample) < len(pairs)
    assert sum(row.weight for row in sample) == len(pairs)
    assert not Counter(row[:2] for row in sample) - Counter(pairs)


def test_diff_tables_returns_inserted_updated_and_deleted_rows(spark):
    before_df = create_string_df(
        spark,
        [("same", "1"), (None, None), ("changed", None), ("gone", "1")],
        ["key", "value"],
    )
    after_df = create_string_df(
        spark,
        [("same", "1"), (None, None), ("changed", "2"), ("new", "1")],
        ["key", "value"],
    )
    expected = [("changed", "2", False), ("new", "1", False), ("gone", "1", True)]
    assert_same_rows(diff_tables(before_df, after_df, ["key"]), expected)


@pytest.mark.parametrize("after", ["bcexyz", "aez"])
def test_changes_keep_index_contiguous_with_minimal_renumbering(spark, after):
    stored_df = create_df(spark, enumerate("abcde"), "number long, key string")
    changes_df = diff_tables(
        stored_df, create_string_df(spark, after, ["key"]), ["key"]
    )
    indexed_rows = with_contiguous_index(
        stored_df, changes_df, ["key"], "number"
    ).collect()
    index_by_key = {key: idx for idx, key in enumerate("abcde") if key in after}
    index_by_key |= {
        row.key: row.number for row in indexed_rows if not row[DELETED_COLUMN]
    }
    assert {row.key for row in indexed_rows if row[DELETED_COLUMN]} == set(
        "abcde"
    ) - set(after)
    assert sorted(index_by_key) == sorted(after) and sorted(
        index_by_key.values()
    ) == list(range(len(after)))
    assert all(
        index_by_key[key] == idx
        for idx, key in enumerate("abcde")
        if key in after and idx < len(after)
    )


def test_nested_columns_are_flattened_to_scalars(spark):
    row = ({"b": 1, "a": 2}, [1, None], {"x": float("nan"), "y": {"z": ""}}, 7)
    schema = (
        "m map<string,int>, l array<int>, s struct<x:double,y:struct<z:string>>, n int"
    )
    flattened_df = flatten_for_export(create_df(spark, [row], schema))
    assert flattened_df.first().asDict() == {
        "m": "b, a",
        "l": "1, None",
        "s_x": None,
        "s_y_z": None,
        "n": 7,
    }


def test_column_widths_are_clamped_and_include_header(spark):
    df = create_string_df(
        spark,
        [("abc", "x" * 20, "y" * 49 + "\n" + "y" * 10, None)],
        ["a", "b", "c", "a_long_header"],
    )
    expected = [
        ("a", 3, 3, 10, 10),
        ("b", 20, 20, 24.5, 24.5),
        ("c", 60, 49, 50, 50),
        ("a_long_header", 13, 13, 16.8, 16.8),
    ]
    assert_same_rows(column_widths(df), expected)
