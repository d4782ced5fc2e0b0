"""Test that each task prunes pairs outside the top k, so shuffle size grows only with the number of names."""

import random

import pyarrow as pa
import pytest

from tests.comparing import to_multiset
from tests.samples import write_tables
from tests.test_name_joins import brute_force_join, create_names_df
from tieout.functions import leading
from tieout.operators import similar_names
from tieout.operators.best_names import top_k_pairs
from tieout.operators.name_index import NameIndex


def generate_similar_names(seed: int, count: int) -> list[str]:
    """Generate synthetic names that are all similar to each other, with many distinct pairwise scores."""
    rng = random.Random(seed)
    suffixes = {
        "".join(rng.choices("0123456789", k=rng.randint(4, 8))) for _ in range(count)
    }
    return sorted(f"the quick brown fox depot {suffix}" for suffix in suffixes)


def reference_top_k(pairs: list[tuple], k: int) -> set[tuple]:
    scores_by_query = {}
    for *query_key, _, score in sorted(set(pairs), key=lambda pair: -pair[-1]):
        scores_by_query.setdefault(tuple(query_key), []).append(score)
    return {pair for pair in pairs if pair[-1] >= scores_by_query[pair[:-2]][:k][-1]}


def test_name_with_hundreds_of_matches_emits_few_pairs(spark):
    left = generate_similar_names(1, 20)
    right = generate_similar_names(2, 300)
    all_pairs = brute_force_join(left, right, 75)
    actual = set(
        to_multiset(
            top_k_pairs(
                create_names_df(spark, left), create_names_df(spark, right), 75, 3
            )
        )
    )
    assert (
        reference_top_k(all_pairs, 3) <= actual <= set(all_pairs)
        and len(actual) < len(all_pairs) / 10
    )


@pytest.mark.parametrize("at_once", [16, 400, 10_000])
def test_pruning_keeps_top_k_with_duplicates_ties_and_multiple_groups(
    monkeypatch, at_once
):
    monkeypatch.setattr(leading, "_PAIRS_AT_ONCE", at_once)
    rng = random.Random(0)
    distinct_pairs = [
        (group, a, b, rng.randint(90, 100))
        for group in "xy"
        for a in range(8)
        for b in range(40)
    ]
    pairs = rng.choices(distinct_pairs, k=2000)
    batches = pa.table(
        list(map(list, zip(*pairs))), names=["group", "a", "b", "score"]
    ).to_batches(7)
    pruned_batches = leading.leading(batches, lambda batch: batch.columns[:3], 4)
    actual = {
        tuple(row.values()) for batch in pruned_batches for row in batch.to_pylist()
    }
    assert (
        reference_top_k(pairs, 4)
        <= actual
        <= (set(pairs) if at_once == 16 else reference_top_k(pairs, 4))
    )


def test_stale_index_entries_do_not_displace_top_k_pairs(spark, tmp_path):
    left = generate_similar_names(1, 5)
    right = generate_similar_names(2, 30)
    index = NameIndex(spark, tmp_path)
    top_k_pairs(
        create_names_df(spark, left),
        create_names_df(spark, left + right),
        75,
        1,
        index=index,
    )
    actual_df = top_k_pairs(
        create_names_df(spark, left), create_names_df(spark, right), 75, 1, index=index
    )
    assert reference_top_k(brute_force_join(left, right, 75), 1) <= set(
        to_multiset(actual_df)
    )


@pytest.mark.parametrize("threshold", [70, 75])
def test_pairs_outside_global_top_k_are_not_staged(spark, either_size, threshold):
    rng = random.Random(0)
    left, right = (
        sorted(
            {
                "".join(rng.choices("abcdefgh", k=8)) + " technologies"
                for _ in range(count)
            }
        )
        for count in (15, 300)
    )
    actual_df = top_k_pairs(
        create_names_df(spark, left), create_names_df(spark, right), threshold, 3
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        reference_top_k(brute_force_join(left, right, threshold), 3)
    )
