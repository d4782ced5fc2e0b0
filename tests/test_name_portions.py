"""Test that each task builds index entries from a bounded number of names."""

import re

from tests.comparing import assert_same_rows, get_physical_plan
from tests.test_name_joins import (
    brute_force_join,
    create_names_df,
    generate_name_variants,
)
from tieout.operators import segment_index
from tieout.operators.name_index import NameIndex
from tieout.operators.similar_names import NameSearch


def test_index_build_partition_count_scales_with_name_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segment_index, "NAMES_PER_PORTION", 20)
    left = generate_name_variants(1)
    right = generate_name_variants(2)
    pairs_df = NameSearch(
        create_names_df(spark, left),
        create_names_df(spark, right),
        index=NameIndex(spark, tmp_path),
    ).scored_pairs(75)
    [num_partitions] = set(
        re.findall(
            r"hashpartitioning\(form#[^)]*, (\d+)\), REPARTITION_BY_NUM",
            get_physical_plan(pairs_df),
        )
    )
    assert int(num_partitions) >= len(left) / 20
    assert_same_rows(pairs_df.drop("edits"), brute_force_join(left, right, 75))
