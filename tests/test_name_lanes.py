"""Test that bit-parallel filtering of query batches finds the same names with fewer individual comparisons."""

import numpy as np
import pyarrow as pa
import pytest

from tests.test_name_joins import (
    read_distinct_normalized_names,
    create_names_df,
    generate_name_variants,
)
from tests.test_name_memory import build_single_shard
from tieout.functions import name_groups, name_lanes
from tieout.functions.name_groups import Letters
from tieout.functions.name_lanes import BitParallelNameGroups
from tieout.functions.subsequence import score_pairs
from tieout.operators.name_tiles import _Tile
from tieout.operators.segment_index import SegmentIndex


@pytest.fixture
def opened(monkeypatch) -> list[int]:
    """Record how many groups and names are compared with a query individually rather than in bit-parallel lanes."""
    counts = []
    original_bounds = name_groups._TreeLevel.bounds

    def spy_bounds(level, queries, groups):
        counts.append(len(groups) * level.fan_out)
        return original_bounds(level, queries, groups)

    monkeypatch.setattr(name_groups._TreeLevel, "bounds", spy_bounds)
    return counts


@pytest.mark.parametrize(("first", "end"), [(0, 4), (0, 400), (37, 211)])
def test_bit_parallel_filter_keeps_all_names_meeting_min_score(monkeypatch, first, end):
    monkeypatch.setattr(name_lanes, "_CROWD_PAIRS", 1)
    monkeypatch.setattr(name_lanes, "_WORDS_AT_ONCE", 50)
    monkeypatch.setattr(name_lanes, "_VISITS_AT_ONCE", 5000)
    names = {name for seed in (2, 3, 4, 5) for name in generate_name_variants(seed)}
    right = pa.array(sorted(names, key=lambda name: (len(name), name[::-1])))
    scores = {
        name: score_pairs(pa.repeat(name, len(right)), right)
        for name in generate_name_variants(1)[::2]
    }
    cases = [
        (name, min_score)
        for name, row in scores.items()
        for min_score in {0, 1, *np.sort(row)[[-1, -3, -10, -40]]}
    ]
    queries = Letters.of(pa.array([name for name, _ in cases]))
    min_scores = np.int8([min_score for _, min_score in cases])
    ranges = np.array([(first + row % 5, end + row % 7) for row in range(len(cases))])
    batches = BitParallelNameGroups(Letters.of(right)).candidates(
        queries, ranges, min_scores
    )
    candidates = [pair for batch in batches for pair in zip(*batch)]
    matches = {
        (row, idx)
        for row, (name, min_score) in enumerate(cases)
        for idx in np.flatnonzero(scores[name] >= min_score)
    }
    in_range = {
        (row, idx) for row, bounds in enumerate(ranges) for idx in range(*bounds)
    }
    assert (
        len(candidates) == len(set(candidates))
        and matches & in_range <= set(candidates) <= in_range
    )


def test_min_score_prunes_most_groups_in_tile(larger_exports, opened):
    right = read_distinct_normalized_names(larger_exports, "crm_export")
    left = [
        name
        for name in read_distinct_normalized_names(larger_exports, "usage_export")
        if len(name) == 25
    ]
    tile = _Tile(
        pa.table(
            {
                "right_form": right,
                "order": range(len(right)),
                "place": [name[::-1] for name in right],
            }
        )
    )
    expected = tile.best(pa.table({"left_form": left, "floor": [0] * len(left)}), 3)
    min_scores = expected.group_by("left_form", use_threads=False).aggregate(
        [("score", "min")]
    )
    opened.clear()
    actual = tile.best(min_scores.rename_columns({"score_min": "floor"}), 3)
    sort_keys = [("left_form", "ascending"), ("order", "ascending")]
    assert actual.sort_by(sort_keys).equals(expected.sort_by(sort_keys))
    assert sum(opened) < 0.15 * len(left) * len(right)


def test_bit_parallel_filter_reduces_comparisons_for_hot_key(
    spark, larger_exports, opened, monkeypatch
):
    left_df, right_df = (
        create_names_df(
            spark,
            {
                "zz" + name[-22:]
                for name in read_distinct_normalized_names(larger_exports, table)
                if len(name) >= 22
            },
        )
        for table in ("usage_export", "crm_export")
    )
    index = SegmentIndex(75, reach=0)
    shard = build_single_shard(index, left_df, right_df)

    def run_search() -> tuple[set, int]:
        opened.clear()
        batches = index._search(shard, spark.sparkContext.accumulator(0))
        return {
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        }, sum(opened)

    actual, bit_parallel_comparisons = run_search()
    monkeypatch.setattr(name_lanes, "_CROWD_PAIRS", 1 << 60)
    expected, baseline_comparisons = run_search()
    assert (
        actual == expected and 0 < bit_parallel_comparisons < 0.5 * baseline_comparisons
    )
