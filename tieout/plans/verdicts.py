"""Apply manual review verdicts on name pairs to the Accounts result."""

from pyspark.sql import DataFrame

from tieout.functions.similarity import (
    DEFAULT_THRESHOLD,
    validate_threshold,
    name_similarity,
)
from tieout.operators.changes import latest_per_key
from tieout.operators.skew import lookup_join, salted_join
from tieout.plans.accounts import (
    CRM_ACCOUNT_COLUMNS,
    stage_account_inputs,
    name_candidates,
    split_by_key_match,
    union_with_match_evidence,
)
from tieout.plans.company_names import CRM_NAME, USAGE_NAME
from tieout.scratch import stage, stage_if_large

_NAME_PAIR_COLUMNS = [USAGE_NAME, CRM_NAME]


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``verdict`` for each pair of raw names, breaking ties by highest review id."""
    order_by = ["reviewed_at", "review_id"]
    verdicts = reviews.select("usage_name", "crm_name", "same_company", *order_by).toDF(
        *_NAME_PAIR_COLUMNS, "verdict", *order_by
    )
    return latest_per_key(
        verdicts.dropna(subset=[*_NAME_PAIR_COLUMNS, "verdict"]),
        _NAME_PAIR_COLUMNS,
        order_by,
    ).drop(*order_by)


def apply_verdicts(
    usage: DataFrame,
    roles: DataFrame,
    crm: DataFrame,
    reviews: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the Accounts result with manual reviews applied, including the ``verdict`` for each row's name pair.

    Matches on account id or license key are kept regardless of the verdict. For all other accounts, rejected names are
    removed without backfilling the top ten candidates, and confirmed names are added regardless of score.
    """
    validate_threshold(threshold)
    verdicts = stage(latest_verdicts(reviews), "verdicts")
    usage_accounts, crm_accounts = stage_account_inputs(usage, roles, crm)
    key_matches, unmatched = split_by_key_match(usage_accounts, crm_accounts)

    names = unmatched.select(USAGE_NAME).distinct()
    candidates = (
        name_candidates(names, crm_accounts, threshold)
        .dropna(subset=CRM_NAME)
        .select(*_NAME_PAIR_COLUMNS)
    )
    confirmed = lookup_join(
        verdicts.filter("verdict"), names, USAGE_NAME, "semi"
    ).select(*_NAME_PAIR_COLUMNS)
    pairs = (
        candidates.join(verdicts, _NAME_PAIR_COLUMNS, "anti")
        .union(confirmed)
        .withColumn("score", name_similarity(*_NAME_PAIR_COLUMNS))
    )
    crm_matches = salted_join(
        stage(pairs, "reviewed-names"),
        crm_accounts.select(*CRM_ACCOUNT_COLUMNS),
        CRM_NAME,
    )
    name_matches = salted_join(
        unmatched, stage_if_large(crm_matches, "name-hits"), USAGE_NAME, "left"
    )
    return lookup_join(
        stage_if_large(
            union_with_match_evidence(key_matches, name_matches), "accounts"
        ),
        verdicts,
        _NAME_PAIR_COLUMNS,
        "left",
    )
