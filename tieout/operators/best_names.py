"""Top-k name similarity search that avoids generating unnecessary pairs.

As in :mod:`~tieout.operators.similar_names`, inputs have a ``form`` column. Results have ``left_form``,
``right_form`` and ``score``. They contain the top ``k`` matches for each left name, and may contain more.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.similarity import similarity
from tieout.operators.name_index import NameIndex
from tieout.operators.similar_names import LEFT, RIGHT, NameSearch
from tieout.operators.skew import lookup_join, salted_join, with_exists_flag
from tieout.scratch import stage, stage_if_large
from tieout.sizing import repartition_if_small

# A group is indexed only if both sides have more than this many names.
BRUTE_FORCE_MAX_NAMES = 32


def top_k_pairs(
    left: DataFrame,
    right: DataFrame,
    threshold: int,
    k: int,
    within: Sequence[str] = (),
    right_rows: DataFrame | None = None,
    index: NameIndex | None = None,
) -> DataFrame:
    """Return the top pairs scoring at least ``threshold``, including ties, within each ``within`` group.

    ``right_rows`` lists each ``right_form`` once per top-k slot it can fill, up to ``k``. By default each fills one.
    """
    search = NameSearch(left, right, within=within, index=index)
    query_keys = [*within, "left_form"]
    resolved_dfs = []
    current_threshold = search.next_threshold(threshold)
    while current_threshold > threshold:
        pairs = search.pairs(current_threshold, k)
        matches = (
            pairs
            if right_rows is None
            else lookup_join(pairs, right_rows, [*within, "right_form"])
        )
        resolved = stage(
            matches.groupBy(*query_keys).count().filter(f"count >= {k}").drop("count"),
            "served-names",
        )
        resolved_dfs.append(lookup_join(pairs, resolved, query_keys, "semi"))
        left_names = search.side(LEFT).select(*within, "form")
        unresolved = lookup_join(
            left_names, resolved, dict(zip(left_names.columns, query_keys)), "anti"
        )
        search = NameSearch(unresolved, search.side(RIGHT), within=within, index=index)
        current_threshold = search.next_threshold(threshold, current_threshold)
    return reduce(DataFrame.unionByName, resolved_dfs, search.pairs(threshold, k))


def top_k_pairs_in_groups(
    left: DataFrame, right: DataFrame, threshold: int, k: int, within: Sequence[str]
) -> DataFrame:
    """Variant of :func:`top_k_pairs` for data where most groups are small.

    When one side of a group has only a few names, brute-force comparison is cheaper than indexing the other side.
    """
    names = left.selectExpr(*within, "form", "true as is_left").union(
        right.selectExpr(*within, "form", "false")
    )
    names = names.dropna().distinct()
    min_side_count = F.expr("least(count_if(is_left), count_if(not is_left)) as fewer")
    large_groups = (
        names.groupBy(*within)
        .agg(min_side_count)
        .filter(f"fewer > {BRUTE_FORCE_MAX_NAMES}")
    )
    names = stage(
        repartition_if_small(with_exists_flag(names, large_groups, within, "crowded")),
        "grouped-names",
    )
    left_names = names.filter("is_left")
    right_names = names.filter("not is_left")

    small_group_left = left_names.filter("not crowded").selectExpr(
        *within, "form as left_form"
    )
    small_group_right = right_names.filter("not crowded").selectExpr(
        *within, "form as right_form"
    )
    brute_force_pairs = (
        salted_join(small_group_left, small_group_right, within)
        .withColumn("score", similarity("left_form", "right_form", once=True))
        .filter(f"score >= {threshold}")
    )
    indexed_pairs = top_k_pairs(
        left_names.filter("crowded"),
        right_names.filter("crowded"),
        threshold,
        k,
        within,
    )
    return stage_if_large(brute_force_pairs, "similar-pairs").union(indexed_pairs)
