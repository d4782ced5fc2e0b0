"""Parallel greedy one-to-one assignment.

Greedy matching by descending score is sequential, but a locally dominant candidate (the best for both its endpoints)
is always selected (Preis, 1999). Each iteration selects all such candidates and drops those that conflict with them,
which gives exactly the same result as the sequential algorithm.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.skew import lookup_join
from tieout.scratch import release_staged, restage, stage


def greedy_assignment(
    candidates: DataFrame, left_col: str, right_col: str, score_col: str = "score"
) -> DataFrame:
    """Greedily select distinct candidates in order of descending score, then ``left_col``, then ``right_col``.

    A candidate is selected if no previously selected candidate shares its left or right value.
    """
    remaining = stage(
        candidates.select(left_col, right_col, score_col).toDF("a", "b", "score"),
        "candidates",
    )
    match_dfs = []
    while not match_dfs or not remaining.isEmpty():
        mutual_best = _best_candidate_per_key(remaining, "a", "b").join(
            _best_candidate_per_key(remaining, "b", "a"), remaining.columns
        )
        matched = stage(mutual_best, "winners")
        match_dfs.append(matched)
        unmatched = lookup_join(
            lookup_join(remaining, matched, "a", "anti"), matched, "b", "anti"
        )
        remaining = restage(remaining, unmatched, "candidates")
    release_staged(remaining)
    return reduce(DataFrame.unionByName, match_dfs).toDF(left_col, right_col, score_col)


def _best_candidate_per_key(
    candidates: DataFrame, key_col: str, match_col: str
) -> DataFrame:
    best = F.min(F.struct((-F.col("score")).alias("loss"), match_col)).alias("best")
    return (
        candidates.groupBy(key_col)
        .agg(best)
        .selectExpr(key_col, f"best.{match_col}", "-best.loss as score")
    )
