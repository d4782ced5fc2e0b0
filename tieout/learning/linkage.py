"""Unsupervised Fellegi-Sunter record linkage of contacts, fitted by expectation-maximisation (EM).

The model needs only the number of contact pairs per agreement pattern. Those counts are derived from
group sizes, so pairs are never materialised, however large an account is.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import blank_to_null, lower_trim
from tieout.sizing import repartition_if_small
from tieout.sources.layouts import CRM, USAGE_LAYOUT

COMPARISON_FIELDS = ("first", "last", "email")
DEFAULT_ITERATIONS = 20

AgreementPattern = tuple[bool, ...]
_AGREEMENT_PATTERNS: list[AgreementPattern] = list(
    product((False, True), repeat=len(COMPARISON_FIELDS))
)
# Initial EM parameters: the match prior, and the probability that a field agrees in a match (m) and a non-match (u).
_START_SHARE = 0.1
_START_MATCH = 0.9
_START_OTHER = 0.1
# Parameters are clipped this far from 0 and 1 so that no pattern gets zero probability.
_EPSILON = 1e-9


def estimate_linkage_weights(
    usage: DataFrame, crm: DataFrame, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return the pair count and match probability of each agreement pattern among contacts of the same account."""
    counts = count_agreement_patterns(usage, crm)
    match_probs = (
        _fit_em(
            np.array(list(counts)), np.array(list(counts.values()), float), iterations
        )
        if counts
        else []
    )
    rows = [
        (*pattern, pair_count, float(prob))
        for (pattern, pair_count), prob in zip(counts.items(), match_probs)
    ]
    columns = [f"{field}_agrees boolean" for field in COMPARISON_FIELDS]
    return usage.sparkSession.createDataFrame(
        rows, ", ".join([*columns, "pairs long", "match_probability double"])
    )


def count_agreement_patterns(
    usage: DataFrame, crm: DataFrame
) -> dict[AgreementPattern, int]:
    """Count the same-account usage/CRM contact pairs that agree on exactly each subset of ``COMPARISON_FIELDS``."""
    name_parts = "split(trim(contact_name), ' ', 2)"
    left = (
        USAGE_LAYOUT.conform(usage)
        .select("account_id", "contact_name", "contact_email")
        .distinct()
    )
    left = left.selectExpr(
        "account_id",
        f"get({name_parts}, 0)",
        f"get({name_parts}, 1)",
        "contact_email",
        "true",
    )
    right = (
        CRM.conform(crm)
        .select(
            "account_id", "contact_first_name", "contact_last_name", "contact_email"
        )
        .distinct()
    )
    contacts = left.union(right.selectExpr("*", "false")).toDF(
        "account_id", *COMPARISON_FIELDS, "is_left"
    )

    # Group contacts by every subset of the fields. Contacts in the same group agree on at least that subset.
    in_subset = [F.grouping(field) == 0 for field in COMPARISON_FIELDS]
    not_null_filter = " and ".join(
        f"({field} is not null or not subset[{i}])"
        for i, field in enumerate(COMPARISON_FIELDS)
    )
    grouping_sets = [
        [
            "account_id",
            *(field for field, agrees in zip(COMPARISON_FIELDS, pattern) if agrees),
        ]
        for pattern in _AGREEMENT_PATTERNS
    ]
    totals = (
        repartition_if_small(contacts.filter("account_id is not null"))
        .withColumns(
            {field: blank_to_null(lower_trim(field)) for field in COMPARISON_FIELDS}
        )
        .groupingSets(grouping_sets, "account_id", *COMPARISON_FIELDS)
        .agg(
            F.array(*in_subset).alias("subset"),
            F.expr("count_if(is_left) * count_if(not is_left) as pairs"),
        )
        .filter(not_null_filter)
        .groupBy("subset")
        .sum("pairs")
    )
    at_least_counts = {
        tuple(subset): pair_count for subset, pair_count in totals.collect()
    }
    exact_counts = {
        pattern: _count_exact_pattern(pattern, at_least_counts)
        for pattern in _AGREEMENT_PATTERNS
    }
    return {
        pattern: pair_count
        for pattern, pair_count in exact_counts.items()
        if pair_count
    }


def _count_exact_pattern(
    pattern: AgreementPattern, at_least_counts: dict[AgreementPattern, int]
) -> int:
    """Count the pairs with exactly ``pattern`` by inclusion-exclusion over its supersets."""
    return sum(
        (-1) ** (sum(superset) - sum(pattern)) * pair_count
        for superset, pair_count in at_least_counts.items()
        if all(
            in_superset or not agrees for in_superset, agrees in zip(superset, pattern)
        )
    )


def _fit_em(
    patterns: np.ndarray, pair_counts: np.ndarray, iterations: int
) -> np.ndarray:
    def e_step(
        match_prior: float, m_probs: np.ndarray | float, u_probs: np.ndarray | float
    ) -> np.ndarray:
        likelihoods = [
            np.where(patterns, prob, 1 - prob).prod(axis=1)
            for prob in (m_probs, u_probs)
        ]
        joint = np.array([[match_prior], [1 - match_prior]]) * likelihoods
        return joint / joint.sum(axis=0)

    posteriors = e_step(_START_SHARE, _START_MATCH, _START_OTHER)
    for _ in range(iterations):
        weights = posteriors * pair_counts
        class_sizes = weights.sum(axis=1)
        estimates = (
            class_sizes[0] / pair_counts.sum(),
            *(weights @ patterns / class_sizes[:, None]),
        )
        posteriors = e_step(
            *(np.clip(estimate, _EPSILON, 1 - _EPSILON) for estimate in estimates)
        )
    return posteriors[0]
