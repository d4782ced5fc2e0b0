"""Test that processing a shard in slices returns the same pairs without copying the entire shard."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.test_name_joins import (
    brute_force_join,
    create_names_df,
    generate_name_variants,
)
from tests.test_name_memory import build_single_shard
from tests.test_queries import QUERIES, SQL
from tieout.functions.packs import PackedBatches, packed
from tieout.operators import segment_index
from tieout.operators.segment_index import SegmentIndex
from tieout.operators.similar_names import LEFT, similar_pairs


def test_search_does_not_copy_entire_shard(spark):
    index = SegmentIndex(75, reach=0)
    hot_key_df = spark.range(600_000).selectExpr(
        "'zz' || left(sha(string(id)), 28) form"
    )
    shard = build_single_shard(
        index, create_names_df(spark, [hot_key_df.first().form[:-1]]), hot_key_df
    )
    shard = shard.filter(pc.field("start").is_valid() == (pc.field("side") == LEFT))
    baseline_bytes = pa.total_allocated_bytes()
    batches = index._search(shard, spark.sparkContext.accumulator(0))
    [extra_bytes] = [
        pa.total_allocated_bytes() - baseline_bytes
        for batch in batches
        for _ in range(len(batch))
    ]
    assert extra_bytes < shard.nbytes / 2


@pytest.mark.parametrize("threshold", [60, 75])
def test_finds_all_pairs_across_slice_boundaries(spark, monkeypatch, threshold):
    monkeypatch.setattr(segment_index, "_ENTRIES_PER_SLICE", 23)
    left = generate_name_variants(1)
    right = generate_name_variants(2)
    pairs_df = similar_pairs(
        create_names_df(spark, left), create_names_df(spark, right), threshold
    )
    assert_same_rows(pairs_df, brute_force_join(left, right, threshold))


@pytest.mark.parametrize(
    "name",
    [
        "backfill_account_ids",
        "one_to_one_name_assignment",
        "propose_new_crm_accounts",
    ],
)
def test_small_slice_size_preserves_query_results(
    spark, awkward_exports, monkeypatch, name
):
    expected = (
        run_sql(SQL[name], awkward_exports)[1]
        if SQL[name]
        else QUERIES[name](spark, awkward_exports).collect()
    )
    monkeypatch.setattr(segment_index, "_ENTRIES_PER_SLICE", 23)
    assert_same_rows(QUERIES[name](spark, awkward_exports), expected)


def test_shard_stays_compressed_during_search(spark):
    index = SegmentIndex(75, reach=0)
    hot_key_df = spark.range(600_000).selectExpr(
        "'zz' || left(sha(string(id)), 28) form"
    )
    shard = build_single_shard(
        index, create_names_df(spark, [hot_key_df.first().form[:-1]]), hot_key_df
    )
    shard = shard.filter(pc.field("start").is_valid() == (pc.field("side") == LEFT))
    batches = (
        pa.table(shard)
        .append_column("group", pa.repeat(0, len(shard)))
        .to_batches(10_000)
    )
    packed_batches = PackedBatches(
        (
            pack
            for batch in batches
            for pack in packed([batch], "group", "form", ["key"])
        ),
        "form",
    )
    baseline_bytes = pa.total_allocated_bytes()
    result_batches = index._search(packed_batches, spark.sparkContext.accumulator(0))
    [extra_bytes] = [
        pa.total_allocated_bytes() - baseline_bytes
        for batch in result_batches
        for _ in range(len(batch))
    ]
    assert extra_bytes < shard.nbytes / 2
