"""Contact reconciliation: match each eligible usage contact to the CRM by exact e-mail address."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tieout.concurrency import run_concurrently
from tieout.operators.shaping import distinct_entities, prefix_columns
from tieout.operators.skew import salted_join
from tieout.operators.tallies import stage_with_key_stats
from tieout.plans.eligibility import eligible_usage
from tieout.sources.layouts import CRM

# Columns that identify a distinct contact on each side. The usage side also includes the role.
USAGE_GRAIN = ("account_id", "company_name", "contact_name", "contact_email", "status")
CRM_GRAIN = (
    "account_id",
    "company_name",
    "contact_first_name",
    "contact_last_name",
    "contact_email",
)

USAGE_CONTACT_COLUMNS = prefix_columns("usage", [*USAGE_GRAIN, "user_role"])
CRM_CONTACT_COLUMNS = prefix_columns("crm", CRM_GRAIN)


def reconcile_contacts(
    usage: DataFrame, roles: DataFrame, crm: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Match every eligible usage contact to the CRM, starting from the three exports. See :func:`match_contacts`."""
    staged_inputs = run_concurrently(
        usage.sparkSession,
        lambda: stage_with_key_stats(
            usage_contacts(usage, roles, within=within),
            "contacts",
            email_join_key("usage", within),
        ),
        lambda: stage_crm_contacts(crm, within),
    )
    return match_contacts(*staged_inputs, within)


def usage_contacts(
    usage: DataFrame,
    roles: DataFrame,
    *,
    nulls_match: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct eligible contacts, with columns prefixed by ``usage_``."""
    eligible = eligible_usage(
        usage, roles, USAGE_GRAIN, nulls_match=nulls_match, within=within
    )
    return eligible.toDF(*USAGE_CONTACT_COLUMNS, *within)


def crm_contacts(crm: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the distinct CRM contacts, with columns prefixed by ``crm_``."""
    return distinct_entities(CRM.conform(crm, *within), CRM_GRAIN, "crm", within=within)


def stage_crm_contacts(crm: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Stage :func:`crm_contacts` with join key statistics for :func:`match_contacts`."""
    return stage_with_key_stats(
        crm_contacts(crm, within), "crm-contacts", email_join_key("crm", within)
    )


def email_join_key(side: str, within: Sequence[str] = ()) -> list[str]:
    """Return the join key columns for ``side``, which is ``usage`` or ``crm``."""
    return [f"{side}_contact_email", *within]


def match_contacts(
    contacts: DataFrame, crm: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Left join usage contacts to CRM contacts on e-mail: one row per match, or one row with nulls if unmatched.

    Matching is case- and whitespace-sensitive, null e-mails never match, and accounts are ignored. The ``within``
    columns are also part of the join key and come last in the output.
    """
    join_keys = dict(
        zip(email_join_key("usage", within), email_join_key("crm", within))
    )
    return salted_join(contacts, crm, join_keys, "left").select(
        *USAGE_CONTACT_COLUMNS, *CRM_CONTACT_COLUMNS, *within
    )
