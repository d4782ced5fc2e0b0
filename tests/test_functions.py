"""Tests for the similarity score and other column expressions."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.samples import create_df
from tieout.functions import collections, text
from tieout.functions.name_groups import WIDTH_BUCKETS, Letters, NameGroups
from tieout.functions.similarity import validate_threshold, name_similarity, similarity
from tieout.functions.subsequence import score_pairs

# Cover lengths on both sides of the 32-bit and 64-bit word boundaries.
NAMES = st.sampled_from([0, 1, 7, 31, 32, 33, 63, 64, 65, 140]).flatmap(
    lambda length: st.text("ab \0é𠀝", min_size=length, max_size=length)
)


def apply(spark, expression, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}").select(
        expression(F.col("value"))
    )
    return [row[0] for row in df.collect()]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(NAMES, NAMES), max_size=6))
def test_pair_scores_match_brute_force_in_both_directions(pairs):
    left, right = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    expected = [brute_force.score(*pair) for pair in pairs]
    assert score_pairs(left, right).tolist() == expected
    assert score_pairs(right, left).tolist() == expected


@settings(max_examples=60, deadline=None)
@given(
    st.lists(NAMES, max_size=4),
    st.lists(NAMES, max_size=20),
    st.booleans(),
    st.randoms(),
)
def test_group_pruning_keeps_candidates_at_min_score(left, right, best_first, rng):
    """Each query uses one target name's exact score as its minimum and searches a random range containing it."""
    targets = [(a, idx) for a in left for idx in range(len(right))]
    min_scores = np.array([brute_force.score(a, right[idx]) for a, idx in targets])
    ranges = np.array(
        [(rng.randint(0, idx), rng.randint(idx + 1, len(right))) for _, idx in targets]
    ).reshape(-1, 2)
    queries, names = (
        Letters.of(pa.array(texts, pa.string()))
        for texts in ([a for a, _ in targets], right)
    )
    batches = NameGroups(names).candidates(queries, ranges, min_scores, best_first)
    candidates = [pair for batch in batches for pair in zip(*batch)]
    assert len(candidates) == len(set(candidates)) and all(
        ranges[row, 0] <= idx < ranges[row, 1] for row, idx in candidates
    )
    assert {(row, idx) for row, (_, idx) in enumerate(targets)} <= set(candidates)


@pytest.mark.parametrize("length", [1, 31, 32, 33, 64, 65, 256, 257, 1024, 1100])
def test_single_name_upper_bound_equals_score_up_to_max_width(length):
    rng = random.Random(length)
    a, b = ("".join(rng.choices("abc 7", k=length)) for _ in range(2))
    min_scores = brute_force.score(a, b) + np.arange(2)
    groups = NameGroups(Letters.of(pa.array([b])))
    [(query_indices, _)] = groups.candidates(
        Letters.of(pa.array([a, a])), np.array([[0, 1], [0, 1]]), min_scores
    )
    assert query_indices[0] == 0 and (
        len(query_indices) == 1 or length > WIDTH_BUCKETS[-1]
    )


def test_scores_support_more_than_256_distinct_characters():
    a = "".join(chr(0x4E00 + offset) for offset in range(400))
    b = a[::2] + a[:50]
    assert score_pairs(pa.array([a]), pa.array([b])).tolist() == [
        brute_force.score(a, b)
    ]
    assert score_pairs(pa.array([b]), pa.array([a])).tolist() == [
        brute_force.score(a, b)
    ]


def test_known_scores(spark):
    cases = [
        ("abcd", "abce", 75),
        ("ab", "ba", 50),
        ("kitten", "sitting", 62),
        ("abcdefgh", "abcdexyz", 62),
        ("a" * 23 + "x" * 17, "a" * 23 + "y" * 17, 57),
        ("ACME", "Acme", 25),
        ("", "", 100),
        ("", "a", 0),
        (None, "a", None),
        (None, None, None),
        ("x" * 3000 + "y" * 1000, "y" * 4000, 25),
    ]
    pairs_df = create_df(spark, cases, "a string, b string, expected int")
    assert [row[0] for row in pairs_df.select(similarity("a", "b")).collect()] == [
        case[2] for case in cases
    ]


def test_normalized_scores_ignore_case_and_punctuation(spark):
    pairs_df = create_df(
        spark,
        [("ACME", "Acme"), ("Initech, Inc.", "Initech Inc"), ("---", "?")],
        "a string, b string",
    )
    assert [row[0] for row in pairs_df.select(name_similarity("a", "b")).collect()] == [
        100,
        96,
        100,
    ]


@pytest.mark.parametrize("threshold", [-1, 101, 75.5, "75", None, True])
def test_rejects_invalid_thresholds(threshold):
    with pytest.raises(ValueError, match="0 to 100"):
        validate_threshold(threshold)


def test_name_normalization_matches_python_reference(spark):
    names = [
        "Initech, Inc.",
        " A_b\tC ",
        "Café",
        "Cafe\u0301s",
        "🚀 𠀝",
        "---",
        "",
        "ΟΔΟΣ",
        "İz",
        "a\u00a0b",
        "½ ٣",
    ]
    assert apply(spark, text.normalize_name, [*names, None]) == [
        *map(brute_force.normalize, names),
        None,
    ]
    assert apply(spark, text.has_words, names) == [
        bool(brute_force.normalize(name)) for name in names
    ]


def test_capitalize_words_splits_on_spaces_only(spark):
    names = ["o'NEIL  mc-DONALD", " a\tb ", "", "ßa ǆx", "ΟΔΟΣ", "1st 𠀝x", "a\u00a0b"]
    expected = [" ".join(map(str.capitalize, name.split(" "))) for name in names]
    assert apply(spark, text.capitalize_words, [*names, None]) == [*expected, None]


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            text.email_address,
            {" Ann@X.example ": "ann@x.example", "unknown": None, None: None},
        ),
        (text.email_domain, {"a@b@ X.example ": "x.example", "a@ ": None, "-": None}),
        (text.clean_account_id, {" Acct00000000001XYZ": "Acct00000000001", "  ": None}),
        (
            text.clean_license_keys,
            {"ab-1; AB1 ;; é2": ["AB1", "2"], "-": [], None: None},
        ),
        (text.product_list, {" Sync ; ; A;B": ["Sync", "A;B"], "": []}),
        (text.name_key, {"Lee, Ann": "ann lee", "ANN  LEE ann": "ann lee", "-": None}),
    ],
)
def test_key_normalization(spark, expression, cases):
    assert apply(spark, expression, cases) == list(cases.values())


def test_array_functions(spark):
    arrays = [["b", " ", None, "\t", " b", "", "b", None], [], None]

    def apply_to_arrays(expression):
        return apply(spark, expression, arrays, "array<string>")

    assert apply_to_arrays(collections.dedupe_list) == [
        ["b", " ", None, "\t", " b", ""],
        [],
        None,
    ]
    assert apply_to_arrays(collections.join_strings) == ["b, b,b", "", None]
    assert apply_to_arrays(
        lambda value: collections.join_strings(value, "|", keep_blank=True)
    ) == ["b| |\t| b||b", "", None]
    assert apply(spark, collections.render_list, [[1, None, 3]], "array<int>") == [
        "1, None, 3"
    ]


def test_sort_map_orders_keys_by_code_point(spark):
    maps_df = create_df(spark, [({"b": 1, "a": 2, "B": 3},)], "value map<string,int>")
    assert maps_df.select(F.map_entries(collections.sort_map("value"))).first()[0] == [
        ("B", 3),
        ("a", 2),
        ("b", 1),
    ]
