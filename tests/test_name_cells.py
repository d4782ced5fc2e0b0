"""Test that the replication factor of hot-key grids is independent of the number of names."""

import pytest

from tieout.operators import similar_names
from tieout.operators.similar_names import NameSearch
from tieout.operators.skew import hot_key_grids


def test_grid_height_is_stable_when_name_count_quadruples(spark, monkeypatch):
    heights = []

    def spy_hot_key_grids(*args, **kwargs):
        grids_df = hot_key_grids(*args, **kwargs)
        heights.append(max(row["_height"] for row in grids_df.collect()))
        return grids_df

    monkeypatch.setattr(similar_names, "hot_key_grids", spy_hot_key_grids)
    for count in (80_000, 320_000):
        names_df = spark.range(count).selectExpr(
            "if(id % 2 = 0, 'zz', '') || left(sha(string(id)), 12) as form"
        )
        NameSearch(names_df).scored_pairs(75, reach=0)
    assert heights == pytest.approx([4.5, 4.5], abs=1)
