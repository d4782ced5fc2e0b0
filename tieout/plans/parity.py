"""Compute Accounts and Contacts results with pandas merge semantics, to validate a migration from a pandas job.

In that job, null keys match each other, a missing name becomes ``nan``, and a duplicate name is joined once for each
top-k position it occupies. This multiplies rows, so these functions count the copies instead of materializing them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.similarity import DEFAULT_THRESHOLD, validate_threshold
from tieout.operators.skew import lookup_join
from tieout.plans.accounts import (
    crm_accounts,
    match_by_name,
    split_by_key_match,
    usage_accounts,
    union_with_match_evidence,
)
from tieout.plans.contacts import crm_contacts, usage_contacts
from tieout.scratch import stage_if_large

# The string representation of a missing value in pandas.
MISSING_AS_TEXT = "nan"


def accounts_with_copy_counts(
    usage: DataFrame,
    roles: DataFrame,
    crm: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the distinct Accounts rows, each with the number of ``copies`` that pandas semantics would produce.

    A null key still does not count as a match, but its row falls through to the next rule once per CRM account
    where that key is also null.
    """
    validate_threshold(threshold)
    usage_df = usage_accounts(usage, roles, nulls_match=True)
    crm_df = crm_accounts(crm)
    null_id_count, null_license_count = crm_df.selectExpr(
        "count_if(crm_account_id is null)", "count_if(crm_license_key is null)"
    ).first()

    key_matches, unmatched = split_by_key_match(usage_df, crm_df)
    unmatched = unmatched.withColumn(
        "scored_name", F.coalesce("usage_company_name", F.lit(MISSING_AS_TEXT))
    )
    rows = union_with_match_evidence(
        key_matches,
        match_by_name(unmatched, crm_df, threshold, "scored_name"),
        "places",
    )
    fanout_factors = (
        "coalesce(places, 1L)",
        f"if(usage_account_id is null, {max(null_id_count, 1)}L, 1L)",
        f"if(usage_license_key is null and not match_account_id, {max(null_license_count, 1)}L, 1L)",
    )
    return rows.withColumn("copies", F.expr(" * ".join(fanout_factors))).drop("places")


def contact_row_counts(usage: DataFrame, roles: DataFrame, crm: DataFrame) -> DataFrame:
    """Count the matching CRM contacts, CRM accounts and result rows per usage contact, with a null-safe email join."""
    counts_by_email = (
        crm_contacts(crm)
        .groupBy(F.col("crm_contact_email").alias("usage_contact_email"))
        .agg(
            F.count("*").alias("crm_contacts"),
            F.count_distinct("crm_account_id").alias("crm_accounts"),
        )
    )
    contacts = stage_if_large(
        usage_contacts(usage, roles, nulls_match=True), "usage-contacts"
    )
    return (
        lookup_join(
            contacts, counts_by_email, "usage_contact_email", "left", nulls_match=True
        )
        .fillna(0)
        .withColumn("result_rows", F.greatest("crm_contacts", F.lit(1)))
    )
