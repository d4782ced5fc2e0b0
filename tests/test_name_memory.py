"""Test that searching a hot key in blocks returns the same pairs with low memory usage."""

import tracemalloc

import pyarrow as pa
import pytest

from tests.test_name_joins import (
    brute_force_join,
    create_names_df,
    generate_name_variants,
)
from tieout.operators import segment_index
from tieout.operators.segment_index import SegmentIndex
from tieout.operators.similar_names import LEFT, NameSearch


def build_single_shard(index: SegmentIndex, left_df, right_df) -> pa.RecordBatch:
    return pa.concat_batches(
        index.entries(NameSearch(left_df, right_df).names).toArrow().to_batches()
    )


def test_hot_key_search_has_bounded_memory_per_name(spark):
    num_names = 150_000
    index = SegmentIndex(75, reach=0)
    hot_key_df = spark.range(num_names).selectExpr(
        "'zz' || left(sha(string(id)), 28) as form"
    )
    shard = build_single_shard(
        index, create_names_df(spark, [hot_key_df.first().form[:-1]]), hot_key_df
    )
    tracemalloc.start()
    try:
        num_matches = sum(
            map(len, index._search(shard, spark.sparkContext.accumulator(0)))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_matches == 1 and peak_bytes < 600 * num_names


@pytest.mark.parametrize("threshold", [60, 75])
def test_finds_all_pairs_across_block_boundaries(spark, monkeypatch, threshold):
    monkeypatch.setattr(segment_index, "_SEGMENTS_AT_ONCE", 37)
    monkeypatch.setattr(segment_index, "_PROBES_AT_ONCE", 101)
    left = generate_name_variants(1)
    right = generate_name_variants(2)
    index = SegmentIndex(threshold)
    shard = build_single_shard(
        index, create_names_df(spark, left), create_names_df(spark, right)
    )
    batches = index._search(shard, spark.sparkContext.accumulator(0))
    actual = {
        (
            *(row["longer"], row["shorter"])[:: 1 if row["side"] == LEFT else -1],
            row["score"],
        )
        for batch in batches
        for row in batch.to_pylist()
    }
    assert actual == set(brute_force_join(left, right, threshold))


def test_peak_memory_grows_sublinearly_with_number_of_long_names(spark):
    index, peak_bytes = SegmentIndex(75), []
    for num_names in (2_000, 8_000):
        long_names_df = spark.range(num_names).selectExpr(
            "repeat(sha(string(id)), 7) as form"
        )
        shard = build_single_shard(
            index,
            create_names_df(spark, [long_names_df.first().form[:-1]]),
            long_names_df,
        )
        tracemalloc.start()
        try:
            num_matches = sum(
                map(len, index._search(shard, spark.sparkContext.accumulator(0)))
            )
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
        assert num_matches == 1
    assert peak_bytes[1] < 1.5 * peak_bytes[0]
