"""Represent the distinct pairs of names that share a key, to compute statistics without materialising every pair.

A hot key, with many names on both sides, produces too many pairs to materialise. Names with the same set of hot
keys form an equivalence class, and two classes that share a hot key form a block in which every pair is linked.
Blocks are disjoint, so their pairs can be counted by multiplying class sizes and sampled by position.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.ranking import rank_in_group
from tieout.operators.skew import lookup_join, salted_join
from tieout.scratch import stage, stage_if_large

# A key is hot if it produces more than this many pairs per name.
PAIRS_PER_NAME = 50


@dataclass(frozen=True)
class LinkedPairs:
    """``listed`` holds explicit ``(left, right)`` pairs; ``blocks`` encodes the rest as ``(block, is_left, name)``."""

    listed: DataFrame
    blocks: DataFrame | None

    def weighted_sample(self, size: int) -> DataFrame:
        """Return all explicit pairs and about ``size`` pairs from the blocks. ``weight`` sums to the exact pair count."""
        explicit_pairs = self.listed.withColumn("weight", F.lit(1).cast("long"))
        if self.blocks is None:
            return explicit_pairs
        block_sizes = self.blocks.groupBy("block").agg(
            F.count_if("is_left").alias("lefts"),
            F.expr("count_if(not is_left) as rights"),
        )
        fraction = min(
            size / block_sizes.selectExpr("sum(lefts * rights)").first()[0], 1.0
        )
        # Stratified sampling: for each left name, split the block's right names into even ranges and pick one from each.
        samples = (
            lookup_join(self.blocks.filter("is_left"), block_sizes, "block")
            .withColumn("runs", F.ceil(F.col("rights") * fraction))
            .withColumn("run", F.expr("explode(sequence(0, runs - 1))"))
            .selectExpr(
                "block",
                "name",
                "run * rights div runs as low",
                "(run + 1) * rights div runs as high",
            )
            .selectExpr(
                "block",
                "name as left",
                "high - low as weight",
                "low + 1 + pmod(xxhash64(name, low), high - low) as rank",
            )
        )
        ranked_right = rank_in_group(
            self.blocks.filter("not is_left"), ["block"], ["name"]
        )
        return explicit_pairs.union(
            lookup_join(samples, ranked_right, ["block", "rank"]).select(
                "left", "name", "weight"
            )
        )


def linked_pairs(
    left: DataFrame, right: DataFrame, pairs_per_name: int = PAIRS_PER_NAME
) -> LinkedPairs:
    """Pair the names that share a key across two ``(key, name)`` DataFrames. Rows containing a null are ignored."""
    left, right = (
        stage_if_large(df.toDF("key", side).dropna().distinct(), "keyed-names")
        for df, side in ((left, "left"), (right, "right"))
    )
    key_counts = (
        left.groupBy("key")
        .agg(F.count("*").alias("lefts"))
        .join(right.groupBy("key").count(), "key")
    )
    hot_keys = stage(
        key_counts.filter(f"lefts * count > {pairs_per_name} * (lefts + count)").select(
            "key"
        ),
        "crowded-keys",
    )
    if hot_keys.isEmpty():
        return LinkedPairs(salted_join(left, right, "key").drop("key").distinct(), None)

    explicit_pairs = (
        salted_join(lookup_join(left, hot_keys, "key", "anti"), right, "key")
        .drop("key")
        .distinct()
    )
    classes, class_keys = {}, []
    for side, df in (("left", left), ("right", right)):
        hot_rows = lookup_join(df, hot_keys, "key")
        # Fingerprint each name's key set with two order-independent hashes to avoid collecting the set.
        signature = F.struct(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "key")).alias(seed) for seed in "ab")
        )
        classes[side] = stage(
            hot_rows.groupBy(side).agg(signature.alias(f"{side}_class")), "classes"
        )
        class_keys.append(
            stage(
                lookup_join(hot_rows, classes[side], side).drop(side).distinct(),
                "class-keys",
            )
        )
        explicit_pairs = lookup_join(
            stage_if_large(explicit_pairs, "listed"), classes[side], side, "left"
        )

    block_columns = ["left_class", "right_class"]
    blocks = stage(
        salted_join(*class_keys, "key").select(*block_columns).distinct(), "blocks"
    )
    explicit_pairs = lookup_join(explicit_pairs, blocks, block_columns, "anti").select(
        "left", "right"
    )
    left_members, right_members = (
        salted_join(members, blocks, f"{side}_class").select(
            F.struct(*block_columns), F.lit(side == "left"), side
        )
        for side, members in classes.items()
    )
    return LinkedPairs(
        explicit_pairs,
        stage(
            left_members.union(right_members).toDF("block", "is_left", "name"), "blocks"
        ),
    )
