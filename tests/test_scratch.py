"""Tests for the on-disk size of staged tables."""

from tieout.scratch import stage
from tieout.sizing import largest_source_bytes


def test_staged_table_is_smaller_than_default_parquet(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "left(sha(string(id)), 12) || '@example.org' as address"
    )
    df.write.parquet(baseline_path := str(tmp_path / "plain"))
    assert largest_source_bytes(stage(df, "addresses")) < 0.8 * largest_source_bytes(
        spark.read.parquet(baseline_path)
    )
