"""The Accounts result: each eligible usage account against the CRM by id, else license key, else name.

Where a function takes ``within``, these columns of all inputs mark groups, such as offices, that are matched apart.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.concurrency import run_concurrently
from tieout.functions.similarity import (
    DEFAULT_THRESHOLD,
    validate_threshold,
    similarity,
)
from tieout.functions.text import non_null_equal
from tieout.operators.cascade import NO_RULE, RULE_COLUMN, MatchRule, cascade_join
from tieout.operators.fuzzy_join import fuzzy_candidates, fuzzy_join
from tieout.operators.name_index import NameIndex
from tieout.operators.shaping import distinct_entities, prefix_columns
from tieout.operators.tallies import counted, stage_with_key_stats, propagate_key_stats
from tieout.plans.eligibility import eligible_usage
from tieout.scratch import stage_with_metrics
from tieout.sources.layouts import CRM

# Columns that identify a distinct account on each side. The usage side also includes the role.
USAGE_GRAIN = ("account_id", "company_name", "license_key", "status")
CRM_GRAIN = ("account_id", "company_name", "products", "license_key")
KEY_RULES = ("account_id", "license_key")

USAGE_ACCOUNT_COLUMNS = prefix_columns("usage", [*USAGE_GRAIN, "user_role"])
CRM_ACCOUNT_COLUMNS = prefix_columns("crm", CRM_GRAIN)
# Columns used for matching; status and role are only passed through.
USAGE_IDENTITY_COLUMNS = USAGE_ACCOUNT_COLUMNS[:3]
MATCH_STAGES = (*KEY_RULES, "name", "unmatched")


def reconcile_accounts(
    usage: DataFrame,
    roles: DataFrame,
    crm: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    within: Sequence[str] = (),
    index: NameIndex | None = None,
) -> DataFrame:
    """Match every eligible usage account to the CRM, from the three exports. See :func:`match_accounts`."""
    validate_threshold(threshold)
    return match_accounts(
        *stage_account_inputs(usage, roles, crm, within), threshold, within, index
    )


def stage_account_inputs(
    usage: DataFrame, roles: DataFrame, crm: DataFrame, within: Sequence[str] = ()
) -> list[DataFrame]:
    """Stage :func:`usage_accounts` and :func:`crm_accounts` concurrently. Both are reread by every match rule."""
    return run_concurrently(
        usage.sparkSession,
        lambda: stage_with_key_stats(
            usage_accounts(usage, roles, within=within),
            "accounts",
            *rule_join_keys("usage", within),
        ),
        lambda: crm_accounts(crm, within),
    )


def usage_accounts(
    usage: DataFrame,
    roles: DataFrame,
    *,
    nulls_match: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct eligible accounts, with columns prefixed by ``usage_``."""
    eligible = eligible_usage(
        usage, roles, USAGE_GRAIN, nulls_match=nulls_match, within=within
    )
    return eligible.toDF(*USAGE_ACCOUNT_COLUMNS, *within)


def crm_accounts(crm: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Stage the distinct CRM accounts as ``crm_`` columns, keeping the first ``row_id`` if the export has that column."""
    order_columns = ["row_id"] if "row_id" in crm.columns else []
    accounts = distinct_entities(
        CRM.conform(crm, *order_columns, *within),
        CRM_GRAIN,
        "crm",
        *order_columns,
        within=within,
    )
    return stage_with_key_stats(
        accounts,
        "crm-accounts",
        *rule_join_keys("crm", within),
        [*within, "crm_company_name"],
    )


def rule_join_keys(side: str, within: Sequence[str] = ()) -> list[list[str]]:
    """Return the join keys of each exact-match rule for ``side``, which is ``usage`` or ``crm``."""
    return [[f"{side}_{key}", *within] for key in KEY_RULES]


def match_by_keys(
    accounts: DataFrame, crm: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Apply only the exact-match rules. ``match_rule`` is ``account_id``, ``license_key`` or ``none``."""
    crm, group_keys = propagate_key_stats(
        crm, crm.select(*CRM_ACCOUNT_COLUMNS, *within)
    ), dict(zip(within, within))
    return cascade_join(
        accounts,
        [
            MatchRule(key, crm, {f"usage_{key}": f"crm_{key}", **group_keys})
            for key in KEY_RULES
        ],
    )


def match_by_name(
    df: DataFrame,
    crm: DataFrame,
    threshold: int,
    name: str = "usage_company_name",
    within: Sequence[str] = (),
    index: NameIndex | None = None,
) -> DataFrame:
    """Fuzzy match on company name. Ties at the top-k cutoff are broken by CRM row order, or else by name."""
    order_columns = _source_order_columns(crm)
    options = {
        "threshold": threshold,
        "order_by": order_columns,
        "within": within,
        "index": index,
    }
    return fuzzy_join(df, crm, name, "crm_company_name", **options).drop(*order_columns)


def name_candidates(df: DataFrame, crm: DataFrame, threshold: int) -> DataFrame:
    """Like :func:`match_by_name`, but return one row per CRM name, even if several accounts share it."""
    name_columns = ("usage_company_name", "crm_company_name")
    return fuzzy_candidates(
        df, crm, *name_columns, threshold=threshold, order_by=_source_order_columns(crm)
    )


def match_accounts(
    accounts: DataFrame,
    crm: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    within: Sequence[str] = (),
    index: NameIndex | None = None,
) -> DataFrame:
    """Match :func:`usage_accounts` to :func:`crm_accounts`: one row per match, or one row with nulls if unmatched.

    Each account uses the first rule that matches: equal id, equal license key, or the ten most similar names that
    score at least ``threshold``. The name search runs only for accounts without a key match. With an ``index``,
    it builds entries only for CRM names that have not been indexed yet.
    """
    key_matches, unmatched = split_by_key_match(accounts, crm, within)
    return union_with_match_evidence(
        key_matches,
        match_by_name(unmatched, crm, threshold, within=within, index=index),
        *within,
    )


def split_by_key_match(
    accounts: DataFrame, crm: DataFrame, within: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the matches from :func:`match_by_keys` and the unmatched accounts left for name matching."""
    is_unmatched = F.col(RULE_COLUMN) == NO_RULE
    results, [unmatched_count] = stage_with_metrics(
        match_by_keys(accounts, crm, within), "key-matches", F.count_if(is_unmatched)
    )
    return results.filter(~is_unmatched), counted(
        results.filter(is_unmatched).select(*accounts.columns), unmatched_count
    )


def union_with_match_evidence(
    key_matches: DataFrame, name_results: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union the key matches and name results into the twelve output columns, followed by ``extra_columns``.

    The match flags indicate which keys are equal. For name matches, the fuzzy ratio is the search score. Key matches
    are scored on their raw names, so even a difference in case is reflected.
    """
    scored = key_matches.withColumn(
        "score", similarity("usage_company_name", "crm_company_name")
    )
    return scored.unionByName(name_results, allowMissingColumns=True).select(
        *USAGE_ACCOUNT_COLUMNS,
        *CRM_ACCOUNT_COLUMNS,
        *(
            non_null_equal(f"usage_{key}", f"crm_{key}").alias(f"match_{key}")
            for key in KEY_RULES
        ),
        F.col("score").alias("match_fuzzy_ratio"),
        *extra_columns,
    )


def match_stage() -> Column:
    """Derive which of ``MATCH_STAGES`` produced a result row from its match evidence columns."""
    return (
        F.when(F.col("match_account_id"), "account_id")
        .when(F.col("match_license_key"), "license_key")
        .when(F.isnotnull("match_fuzzy_ratio"), "name")
        .otherwise("unmatched")
    )


def _source_order_columns(crm: DataFrame) -> list[str]:
    return ["crm_row_id"] if "crm_row_id" in crm.columns else []
