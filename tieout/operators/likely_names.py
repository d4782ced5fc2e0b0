"""An approximate similarity join that trades a little recall for lower cost.

The segment index finds most pairs within a few edits, but most of its entries exist for the rare pairs that need
many. This join searches all names with a low edit ratio, which still finds every pair scoring 90 or more. It also
matches on suffixes, because similar names with different prefixes usually share a suffix. In the same pass, a sample
of names is searched with the full edit ratio to estimate recall. If recall is too low, or the sample is inconclusive,
a second pass extends the search to the edit ratio that the sample indicates.
"""

from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.similarity import validate_threshold
from tieout.operators.segment_index import LOWEST_THRESHOLD, max_edit_ratio
from tieout.operators.similar_names import LEFT, RIGHT, NameSearch
from tieout.operators.tallies import (
    stage_with_key_stats_and_metrics,
    stage_with_key_stats,
    propagate_key_stats,
)

FULL_RECALL_THRESHOLD = 90
FULL_RECALL_EDIT_RATIO = max_edit_ratio(FULL_RECALL_THRESHOLD)
TARGET_RECALL = 0.93
# A suffix of this length covers more than a company's legal form, so it is selective.
SUFFIX_LENGTH = 10
# Sample this fraction of each side, so no large cluster of similar names is missed, and at least this many names.
# For the same number of pairs, sampling both sides needs far fewer index entries than sampling only one.
SAMPLE_SHARE, FEWEST_SAMPLED = 0.1, 1_500
# With fewer similar pairs than this in the sample, the recall estimate is unreliable, so fall back to an exact search.
FEWEST_PAIRS = 200

_FORM_KEYS = (["left_form"], ["right_form"])


def likely_pairs(
    left: DataFrame, right: DataFrame, threshold: int, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return a subset of :func:`~tieout.operators.similar_names.similar_pairs` with at least the given ``recall``."""
    return pairs_within_reach(NameSearch(left, right), threshold, recall)


def pairs_within_reach(
    search: NameSearch, threshold: int, recall: float = TARGET_RECALL
) -> DataFrame:
    """Compute :func:`likely_pairs` for an existing ``NameSearch``."""
    validate_threshold(threshold)
    fractions = [
        max(SAMPLE_SHARE, FEWEST_SAMPLED / max(search.count(side), 1))
        for side in (LEFT, RIGHT)
    ]
    if min(fractions) >= 1 or not LOWEST_THRESHOLD <= threshold < FULL_RECALL_THRESHOLD:
        return search.pairs(threshold)

    def is_sampled(form_col: str, side: int | str) -> str:
        return f"pmod(xxhash64({form_col}, {side}), 10000) < 10000 * if({side} = {LEFT}, {fractions[LEFT]}D, {fractions[RIGHT]}D)"

    initial_pairs = search.scored_pairs(
        threshold,
        f"if({is_sampled('form', 'side')}, 1, {FULL_RECALL_EDIT_RATIO}D)",
        ending=SUFFIX_LENGTH,
    )
    sample_edit_ratio = F.when(
        F.expr(
            f"{is_sampled('left_form', LEFT)} and {is_sampled('right_form', RIGHT)}"
        ),
        F.expr("edits / greatest(least(length(left_form), length(right_form)), 1)"),
    )
    percentiles_agg = F.percentile_approx(
        sample_edit_ratio,
        F.expr(f"array{tuple(percent / 100 for percent in range(101))}"),
    )
    pairs, (sample_size, percentiles) = stage_with_key_stats_and_metrics(
        initial_pairs,
        "likely-pairs",
        _FORM_KEYS,
        F.count(sample_edit_ratio),
        percentiles_agg,
    )
    if (
        edit_ratio := _edit_ratio_for_recall(sample_size, percentiles, recall)
    ) > FULL_RECALL_EDIT_RATIO:
        additional_pairs = search.scored_pairs(
            threshold, edit_ratio, done=FULL_RECALL_EDIT_RATIO
        )
        return stage_with_key_stats(
            pairs.union(additional_pairs).drop("edits").distinct(),
            "likely-pairs",
            *_FORM_KEYS,
        )
    return propagate_key_stats(pairs, pairs.drop("edits"))


def _edit_ratio_for_recall(
    sample_size: int, percentiles: list[float] | None, recall: float
) -> float:
    """Return the edit ratio at which recall on the sampled pairs exceeds ``recall`` by two standard errors."""
    if sample_size < FEWEST_PAIRS:
        return 1.0
    required_recall = recall + 2 * sqrt(recall * (1 - recall) / sample_size)
    return percentiles[min(ceil(100 * required_recall), 100)] + 1e-9
