"""Top-k fuzzy joins on name similarity.

Search and ranking run on distinct normalised names. The full rows are joined back afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.concurrency import run_concurrently
from tieout.functions.similarity import DEFAULT_THRESHOLD
from tieout.functions.text import normalize_name
from tieout.operators.best_names import top_k_pairs
from tieout.operators.name_index import NameIndex
from tieout.operators.name_tiles import NameTiles
from tieout.operators.ranking import top_k_per_group
from tieout.operators.skew import lookup_join, salted_join
from tieout.operators.tallies import propagate_key_stats
from tieout.scratch import stage, stage_if_large, stage_with_metrics

DEFAULT_TOP_K = 10


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    *,
    threshold: int = DEFAULT_THRESHOLD,
    k: int = DEFAULT_TOP_K,
    order_by: Sequence[str] = (),
    within: Sequence[str] = (),
    index: NameIndex | None = None,
) -> DataFrame:
    """Left-join each row to the right rows with the most similar names.

    Right rows whose normalised names score at least ``threshold`` are ranked by score, then ``order_by``, then
    name. Every right row whose name appears in the top ``k`` is joined, so a left row can have more than ``k``
    matches. Adds ``score`` and ``places``, the number of top-k rows with that name. A left row with a null name
    or no match is kept once, with nulls.

    The two sides must share no column names except ``within``, which are exact-match join keys. When joining many
    DataFrames to largely the same right side, reuse one ``index`` across the calls.
    """
    right_columns = [column for column in right.columns if column not in within]
    options = {
        "threshold": threshold,
        "k": k,
        "order_by": order_by,
        "within": within,
        "index": index,
    }
    candidates = stage_if_large(
        fuzzy_candidates(left, right, left_on, right_on, **options), "name-candidates"
    )
    joined = salted_join(
        propagate_key_stats(left, candidates), right, [*within, right_on], "left"
    )
    return joined.select(*left.columns, *right_columns, "score", "places")


def fuzzy_candidates(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    *,
    threshold: int = DEFAULT_THRESHOLD,
    k: int = DEFAULT_TOP_K,
    order_by: Sequence[str] = (),
    within: Sequence[str] = (),
    index: NameIndex | None = None,
) -> DataFrame:
    """Like :func:`fuzzy_join`, but join only the top-k names, not their rows, giving at most ``k`` per left row."""
    left = left.withColumn("left_form", normalize_name(left_on))
    top_names = _top_k_names(
        left, right, right_on, threshold, k, order_by, within, index
    )
    return lookup_join(left, top_names, [*within, "left_form"], "left").drop(
        "left_form"
    )


def nearest_names(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    *,
    k: int = DEFAULT_TOP_K,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to its ``k`` most similar right rows with no threshold, adding ``score`` and ``rank``."""
    left = left.withColumn("left_form", normalize_name(left_on))
    query_names, (candidates, [name_count]) = run_concurrently(
        left.sparkSession,
        lambda: stage(left.select("left_form").dropna().distinct(), "seekers"),
        lambda: stage_with_metrics(
            _prune_candidate_rows(right, right_on, order_by, k),
            "contenders",
            F.expr("count_if(turn = 1)"),
        ),
    )
    right_names = (
        candidates.filter("turn = 1")
        .select("right_form", F.struct(*order_by, right_on))
        .toDF("form", "order")
    )
    pairs = NameTiles(right_names, name_count).nearest(query_names, k)
    top_matches = stage_if_large(
        _place(pairs, candidates, right_on, order_by, k), "placed"
    )
    return lookup_join(left, top_matches, "left_form").select(
        *left.columns[:-1], *right.columns, "score", "rank"
    )


def _top_k_names(
    left: DataFrame,
    right: DataFrame,
    right_on: str,
    threshold: int,
    k: int,
    order_by: Sequence[str],
    within: Sequence[str],
    index: NameIndex | None,
) -> DataFrame:
    right_names = right.select(*within, right_on, *order_by)
    candidates = stage_if_large(
        _prune_candidate_rows(right_names, right_on, order_by, k, within), "contenders"
    )
    forms = left.selectExpr(*within, "left_form as form"), right_names.withColumn(
        "form", normalize_name(right_on)
    )
    pairs = top_k_pairs(
        *forms, threshold, k, within, candidates.select(*within, "right_form"), index
    )
    top_matches = _place(pairs, candidates, right_on, order_by, k, within)
    return stage(
        top_matches.groupBy(*within, "left_form", right_on, "score").agg(
            F.count("*").alias("places")
        ),
        "placed",
    )


def _prune_candidate_rows(
    right: DataFrame,
    right_on: str,
    order_by: Sequence[str],
    k: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Keep the first ``k`` rows per normalised name. Its rows tie on score, so later ones cannot reach the top k."""
    normalized = right.filter(F.isnotnull(right_on)).withColumn(
        "right_form", normalize_name(right_on)
    )
    return top_k_per_group(
        normalized, [*within, "right_form"], [*order_by, right_on], k, "turn"
    )


def _place(
    pairs: DataFrame,
    candidates: DataFrame,
    right_on: str,
    order_by: Sequence[str],
    k: int,
    within: Sequence[str] = (),
) -> DataFrame:
    scored_candidates = lookup_join(pairs, candidates, [*within, "right_form"])
    return top_k_per_group(
        scored_candidates,
        [*within, "left_form"],
        [F.desc("score"), *order_by, right_on],
        k,
    )
