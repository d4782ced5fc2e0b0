"""Test the similarity joins against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import count
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows, to_multiset, get_physical_plan
from tests.samples import create_df, misspell, read_table, create_string_df
from tieout.operators import similar_names
from tieout.operators.best_names import top_k_pairs_in_groups
from tieout.operators.fuzzy_join import fuzzy_join, nearest_names
from tieout.operators.likely_names import (
    SUFFIX_LENGTH,
    FULL_RECALL_EDIT_RATIO,
    likely_pairs,
    pairs_within_reach,
)
from tieout.operators.name_tiles import NameTiles
from tieout.operators.segment_index import MOST_ENTRIES_PER_NAME, SegmentIndex
from tieout.operators.similar_names import LEFT, RIGHT, NameSearch
from tieout.operators.skew import ROWS_PER_CELL_SETTING, hot_key_grids
from tieout.queries import names as name_queries


def generate_name_variants(seed: int) -> list[str]:
    """Generate misspellings of base names of varying length, so that many pairs score close to any threshold."""
    base_rng = random.Random(0)
    rng = random.Random(seed)
    names = {"", "a", "𠀝"}
    for length in (2, 3, 5, 8, 12, 17, 24, 25, 33, 50, 63, 66, 90):
        base_name = "".join(base_rng.choices("abcdefghijk é𠀝", k=length))
        names |= {
            base_name,
            *(
                misspell(base_name, rng.randint(1, max(length // 2, 2)), rng)
                for _ in range(9)
            ),
        }
    return sorted(names)


def brute_force_join(left, right, threshold):
    return [
        (a, b, score)
        for a in left
        for b in right
        if (score := brute_force.score(a, b)) >= threshold
    ]


def create_names_df(spark, names):
    return create_string_df(spark, [(name,) for name in names], ["form"])


@pytest.fixture(scope="module")
def search(spark):
    return NameSearch(
        create_names_df(
            spark, [*generate_name_variants(1), *generate_name_variants(1), None]
        ),
        create_names_df(spark, [*generate_name_variants(2), None]),
    )


@pytest.mark.parametrize("threshold", [0, 1, 50, 69, 70, 73, 75, 80, 85, 92, 99, 100])
def test_similarity_join_matches_brute_force(search, threshold):
    assert_same_rows(
        search.pairs(threshold),
        brute_force_join(
            generate_name_variants(1), generate_name_variants(2), threshold
        ),
    )


@pytest.mark.parametrize("threshold", [60, 75])
def test_hot_key_salting_preserves_results(search, as_if_large, threshold):
    assert_same_rows(
        search.pairs(threshold),
        brute_force_join(
            generate_name_variants(1), generate_name_variants(2), threshold
        ),
    )


def test_hot_keys_are_detected_from_sampled_names(spark, as_if_large, monkeypatch):
    captured = {}

    def spy_hot_key_grids(probes, segments, *args, **kwargs):
        grids = hot_key_grids(probes, segments, *args, **kwargs)
        captured.update(
            names=probes.union(segments).select("form").distinct().count(),
            grids=grids.collect(),
        )
        return grids

    monkeypatch.setattr(similar_names, "hot_key_grids", spy_hot_key_grids)
    spark.conf.set(ROWS_PER_CELL_SETTING, "10000")
    names_df = spark.range(15_000).selectExpr(
        "if(id % 3 = 0, 'zz', '') || left(sha(string(id)), 21) as form"
    )
    NameSearch(names_df).scored_pairs(75, reach=0)
    [(_, *grid_shape)] = captured["grids"]
    assert grid_shape == pytest.approx([5, 5], abs=1) and captured["names"] < 1000


@pytest.mark.parametrize("threshold", [70, 74, 75, 78, 85])
def test_index_finds_pairs_regardless_of_edit_positions(spark, threshold):
    """Characters are unique, so each pair has exactly one alignment, which uses the full edit budget."""
    rng = random.Random(threshold)
    cases = []
    for case_id in range(1500):
        common_length = rng.randint(1, 30)
        chars = [chr(0x4E00 + offset) for offset in rng.sample(range(500), 70)]
        max_edits = max(
            n
            for n in range(40)
            if round(100 * (2 * common_length / (2 * common_length + n))) >= threshold
        )
        a = chars[:common_length]
        b = chars[:common_length]
        left_probability = rng.random()
        for char in chars[common_length : common_length + max_edits]:
            name = a if rng.random() < left_probability else b
            name.insert(rng.randint(0, len(name)), char)
        cases.append((case_id, "".join(a), "".join(b)))
    pairs_df = create_df(spark, cases, "id int, a string, b string")
    search = NameSearch(
        pairs_df.selectExpr("id", "a as form"),
        pairs_df.selectExpr("id", "b as form"),
        within=["id"],
    )
    assert_same_rows(search.pairs(threshold).drop("score"), cases)


@pytest.mark.parametrize("few_on_the_left", [True, False])
def test_small_side_is_broadcast(spark, as_if_large, few_on_the_left):
    spark.conf.set(similar_names.BROADCAST_ENTRIES_SETTING, "10000")
    sides = [
        [name for name in generate_name_variants(1) if 15 < len(name) < 26][:12],
        generate_name_variants(2),
    ]
    left, right = sides if few_on_the_left else reversed(sides)
    search = NameSearch(create_names_df(spark, left), create_names_df(spark, right))
    assert "LeftSemi, BuildRight" in get_physical_plan(search.scored_pairs(75))
    assert_same_rows(search.pairs(75), brute_force_join(left, right, 75))


def test_entries_per_name_stay_within_broadcast_bound(spark):
    names_df = NameSearch(
        create_names_df(spark, [("xyz" * 200)[:length] for length in range(600)])
    ).names
    for threshold in (0, 70, 75, 90, 97, 100):
        entry_counts_df = (
            SegmentIndex(threshold).entries(names_df).groupBy("form").count()
        )
        assert entry_counts_df.agg(F.max("count")).first()[0] <= MOST_ENTRIES_PER_NAME


def test_self_join_returns_each_pair_once(spark):
    names = generate_name_variants(3)
    actual = NameSearch(create_names_df(spark, names)).pairs(85).collect()
    expected = [
        pair for pair in brute_force_join(names, names, 85) if pair[0] < pair[1]
    ]
    assert_same_rows([(*sorted(pair[:2]), pair.score) for pair in actual], expected)


def test_names_are_compared_within_small_and_large_groups(spark):
    groups = {
        "crowded": (generate_name_variants(1), generate_name_variants(2)),
        "small": (generate_name_variants(1)[:9], generate_name_variants(2)),
        None: (["a"], ["a"]),
    }
    left_df, right_df = (
        create_string_df(
            spark,
            [(group, name) for group, sides in groups.items() for name in sides[side]],
            ["team", "form"],
        )
        for side in (0, 1)
    )
    expected = [
        (group, *pair)
        for group, sides in groups.items()
        if group
        for pair in brute_force_join(*sides, 75)
    ]
    assert_same_rows(
        top_k_pairs_in_groups(left_df, right_df, 75, 1000, ["team"]), expected
    )


def test_top_k_breaks_ties_by_order_column_or_defaults_to_name(spark):
    left_df = create_string_df(spark, [("Corner Shop",), (None,), ("Zzz",)], ["name"])
    right_rows = [
        (f"Corner Shop {letter}", -idx) for idx, letter in enumerate("abcdefghijkl")
    ]
    right_df = create_df(spark, right_rows, "other string, at int")

    def get_matched_suffixes(**kwargs):
        rows = fuzzy_join(left_df, right_df, "name", "other", **kwargs).collect()
        assert {row.name for row in rows if row.other is None} == {None, "Zzz"}
        return "".join(sorted(row.other[-1] for row in rows if row.other))

    assert get_matched_suffixes(order_by=["at"]) == "cdefghijkl"
    assert get_matched_suffixes() == "abcdefghij"


def test_fuzzy_join_keeps_all_rows_of_top_k_names(spark):
    names = ["Hooli"] * 2 + ["Hoolio"] * 4 + ["Hooliooo"]
    right_df = create_df(
        spark, [(name, idx) for idx, name in enumerate(names)], "other string, at int"
    )
    joined_df = fuzzy_join(
        create_string_df(spark, [("HOOLI",)], ["name"]),
        right_df,
        "name",
        "other",
        k=3,
        order_by=["at"],
    )
    assert_same_rows(
        joined_df.select("other", "score", "places"),
        [("Hooli", 100, 2)] * 2 + [("Hoolio", 91, 1)] * 4,
    )


@pytest.mark.parametrize("k", [1, 3, 200])
def test_nearest_names_match_brute_force_top_k(spark, either_size, k):
    left = generate_name_variants(1)[::4]
    right = list(
        enumerate(
            [
                *generate_name_variants(2),
                *map(str.upper, generate_name_variants(2)[::3]),
            ]
        )
    )
    expected = []
    for name in left:
        sort_keys = [
            (-brute_force.name_score(name, right_name), idx)
            for idx, right_name in right
        ]
        expected += [
            (name, idx, -neg_score, rank)
            for rank, (neg_score, idx) in enumerate(sorted(sort_keys)[:k], 1)
        ]
    right_df = create_df(spark, [*right, (-1, None)], "at int, other string")
    nearest_df = nearest_names(
        create_names_df(spark, [*left, None]),
        right_df,
        "form",
        "other",
        k=k,
        order_by=["at"],
    )
    assert_same_rows(nearest_df.select("form", "at", "score", "rank"), expected)


def test_nearest_names_is_empty_when_either_side_is_all_null(spark):
    non_null_df = create_names_df(spark, ["a"])
    null_df = create_names_df(spark, [None])
    assert (
        nearest_names(non_null_df, null_df.toDF("other"), "form", "other").collect()
        == []
    )
    assert (
        nearest_names(null_df, non_null_df.toDF("other"), "form", "other").collect()
        == []
    )


def read_distinct_normalized_names(data_dir: str, table: str) -> list[str]:
    return sorted(
        {
            brute_force.normalize(row["company_name"] or "")
            for row in read_table(data_dir, table)
        }
    )


def build_name_tiles(spark, names: list[str], **kwargs) -> NameTiles:
    return NameTiles(
        create_df(spark, zip(names, count()), "form string, order int"),
        len(names),
        **kwargs,
    )


def test_top_k_comparison_ratio_decreases_with_input_size(spark, larger_exports):
    left = read_distinct_normalized_names(larger_exports, "usage_export")[50::100]
    right = read_distinct_normalized_names(larger_exports, "crm_export")

    def measure_comparison_ratio(names: list[str]) -> float:
        tiles = build_name_tiles(spark, names)
        tiles.nearest(create_names_df(spark, left).toDF("left_form"), 10)
        return tiles.compared.value / (len(left) * len(names))

    small_input_ratio = measure_comparison_ratio(right[::10])
    large_input_ratio = measure_comparison_ratio(right)
    assert large_input_ratio < 0.55 and large_input_ratio < 0.7 * small_input_ratio


@pytest.mark.parametrize("k", [1, 10, 70])
def test_top_k_search_prunes_tiles_below_min_score(spark, k):
    rng = random.Random(k)
    base_names = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(12, 40))) for _ in range(12)
    ]
    right = sorted(
        {
            f"{number} {base_name}"
            for base_name in base_names
            for number in rng.sample(range(100, 999), 90)
        }
    )
    right = [*right, *generate_name_variants(2)]
    left = sorted(
        {
            *(misspell(name, 2, rng) for name in right[:-130:30]),
            *generate_name_variants(1)[::25],
        }
    )
    tiles = build_name_tiles(spark, right, names_per_tile=50)
    matches_by_name = defaultdict(list)
    for name, right_name, score in tiles.nearest(
        create_names_df(spark, left).toDF("left_form"), k
    ).collect():
        matches_by_name[name].append((-score, right.index(right_name)))
    for name in left:
        expected = sorted(
            (-brute_force.score(name, right_name), idx)
            for idx, right_name in enumerate(right)
        )
        assert sorted(matches_by_name[name])[:k] == expected[:k]
    assert tiles.tiles > 20 and (k > 50 or tiles.visits < 0.5 * tiles.tiles * len(left))


def test_search_prunes_pairs_for_long_names_and_low_thresholds(spark, larger_exports):
    rng = random.Random(0)
    names = read_distinct_normalized_names(larger_exports, "crm_export")
    long_names = [" ".join(rng.sample(names, 6)) for _ in range(1500)]
    misspelled_names = [misspell(name, 20, rng) for name in long_names]
    search = NameSearch(
        create_names_df(spark, misspelled_names), create_names_df(spark, long_names)
    )
    assert set(zip(misspelled_names, long_names)) <= {
        row[:2] for row in search.pairs(75).collect()
    }
    assert search.compared.value < 0.35 * 1500**2
    search = NameSearch(
        create_names_df(spark, names[::100]), create_names_df(spark, names)
    )
    assert search.pairs(60).count() and search.compared.value < 0.5 * search.count(
        LEFT
    ) * search.count(RIGHT)


def count_comparisons(
    spark, data_dir: str, search_fn=NameSearch.pairs
) -> tuple[int, int]:
    search = NameSearch(
        *(
            create_names_df(spark, read_distinct_normalized_names(data_dir, table))
            for table in ("usage_export", "crm_export")
        )
    )
    search_fn(search, 75)
    return search.compared.value, search.count(LEFT) * search.count(RIGHT)


def test_comparison_count_grows_subquadratically(spark, exports, larger_exports):
    (small_count, _), (large_count, total_pairs) = count_comparisons(
        spark, exports
    ), count_comparisons(spark, larger_exports)
    assert large_count < 60 * small_count and large_count < 0.04 * total_pairs
    assert (
        count_comparisons(spark, larger_exports, pairs_within_reach)[0]
        < 0.6 * large_count
    )


def test_one_to_one_assignment_matches_greedy_reference(
    spark, awkward_exports, either_size
):
    left, right = (
        {
            name
            for row in read_table(awkward_exports, table)
            if brute_force.normalize(name := row["company_name"] or "")
        }
        for table in ("usage_export", "crm_export")
    )
    scored_pairs = ((a, b, brute_force.name_score(a, b)) for a in left for b in right)
    expected = brute_force.greedy_match(
        [candidate for candidate in scored_pairs if candidate[2] >= 75]
    )
    assert_same_rows(
        name_queries.one_to_one_name_assignment(spark, awkward_exports), expected
    )


@pytest.mark.parametrize(
    "shape", ["{} gas ltd", "{}", "{}{}{}{}", "{}{} {}", "the {} co"]
)
def test_approximate_join_meets_accuracy_bounds_on_short_words_with_leading_or_trailing_typos(
    spark, monkeypatch, shape
):
    monkeypatch.setattr("tieout.operators.likely_names.FEWEST_PAIRS", 1)
    monkeypatch.setattr("tieout.operators.likely_names.FEWEST_SAMPLED", 100)
    rng = random.Random(shape)
    right = {
        shape.format(*("".join(rng.choices("bcdfghklmnprst", k=3)) for _ in range(4)))
        for _ in range(120)
    }
    typos = (
        [name[0] + name[2:], f"x{name[1:]}", f"{name[:-1]}x", f"xy{name[1:]}"]
        for name in sorted(right)
    )
    left = set(map(rng.choice, typos))
    actual = to_multiset(
        likely_pairs(create_names_df(spark, left), create_names_df(spark, right), 75)
    )
    expected = to_multiset(brute_force_join(left, right, 75))
    assert expected and not actual - expected
    assert (expected - actual).total() <= 0.05 * len(expected) and all(
        score < 90 for *_, score in expected - actual
    )


def test_suffix_matching_finds_pairs_beyond_edit_ratio_limit(spark, either_size):
    rng = random.Random(0)
    suffixes = ["".join(rng.choices("abcdefghijklmnop", k=24)) for _ in range(40)]
    left, right = (
        [prefix + suffix for suffix in suffixes] + ["", "ab"]
        for prefix in ("qrstuvwx" * 2, "")
    )
    search = NameSearch(create_names_df(spark, left), create_names_df(spark, right))
    expected = brute_force_join(left, right, 75)
    assert search.scored_pairs(75, FULL_RECALL_EDIT_RATIO).count() == len(
        expected
    ) - len(suffixes)
    assert_same_rows(
        search.scored_pairs(75, FULL_RECALL_EDIT_RATIO, ending=SUFFIX_LENGTH),
        [(*pair, 0) for pair in expected],
    )


def test_approximate_join_keeps_pairs_too_rare_to_be_sampled(spark):
    rng = random.Random(0)
    left, right = (
        {"".join(rng.choices(alphabet, k=12)) for _ in range(6000)}
        for alphabet in ("abcdefgh", "jklmnopq")
    )
    rare_suffixes = ["".join(rng.choices("0123456789", k=9)) for _ in range(3)]
    left = left | {f"stu{suffix}" for suffix in rare_suffixes}
    right = right | {f"xyz{suffix}" for suffix in rare_suffixes}
    expected = [(f"stu{suffix}", f"xyz{suffix}", 75) for suffix in rare_suffixes]
    assert_same_rows(
        likely_pairs(create_names_df(spark, left), create_names_df(spark, right), 75),
        expected,
    )
