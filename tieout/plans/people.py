"""Contact matching beyond exact email, and detection of contacts that are missing or misassigned in the CRM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.similarity import DEFAULT_THRESHOLD
from tieout.functions.text import email_address, has_words, name_key, normalize_name
from tieout.operators.best_names import top_k_pairs_in_groups
from tieout.operators.cascade import RULE_COLUMN, MatchRule, cascade_join
from tieout.operators.ranking import top_k_per_group
from tieout.operators.skew import lookup_join
from tieout.plans.eligibility import kept_roles
from tieout.scratch import stage_if_large, stage_concurrently
from tieout.sizing import repartition_if_small
from tieout.sources.layouts import CRM, USAGE_LAYOUT

_PERSON_COLUMNS = ["account_id", "contact_name", "contact_email"]
# Join keys for each match rule, in priority order.
_CONTACT_RULES = {
    "email": ["contact_email"],
    "address": ["address"],
    "name": ["account_id", "name_key"],
}


def crm_full_name() -> Column:
    """Concatenate a CRM contact's first and last name, skipping nulls."""
    return F.concat_ws(" ", "contact_first_name", "contact_last_name")


def with_person_keys(df: DataFrame) -> DataFrame:
    """Add the join keys ``address`` (from ``contact_email``) and ``name_key`` (from ``contact_name``)."""
    return df.withColumns(
        {
            "address": email_address("contact_email"),
            "name_key": name_key("contact_name"),
        }
    )


def match_contacts_by_cascade(
    usage: DataFrame, roles: DataFrame, crm: DataFrame
) -> DataFrame:
    """Match each eligible contact by exact email, then normalized email, then name tokens within the account.

    Returns one row per contact, with the count and lowest row id of the CRM rows that satisfy its match rule. The CRM
    is pre-aggregated by join key, so a placeholder email shared by many rows does not cause join fan-out.
    """
    contact_licenses = stage_if_large(
        USAGE_LAYOUT.conform(usage).select(*_PERSON_COLUMNS, "license_key").distinct(),
        "people",
    )
    usage_contacts = (
        lookup_join(contact_licenses, kept_roles(roles), "license_key", "semi")
        .select(*_PERSON_COLUMNS)
        .distinct()
    )
    crm_contacts = (
        CRM.conform(crm, "row_id")
        .withColumn("contact_name", crm_full_name())
        .select(*_PERSON_COLUMNS, "row_id")
    )
    usage_contacts, crm_contacts = stage_concurrently(
        people=with_person_keys(repartition_if_small(usage_contacts)),
        known=with_person_keys(repartition_if_small(crm_contacts)),
    )
    match_aggs = (F.count("*").alias("crm_rows"), F.min("row_id").alias("crm_row_id"))
    rules = [
        MatchRule(name, crm_contacts.groupBy(*keys).agg(*match_aggs), keys)
        for name, keys in _CONTACT_RULES.items()
    ]
    return (
        cascade_join(usage_contacts, rules)
        .select(*_PERSON_COLUMNS, RULE_COLUMN, "crm_rows", "crm_row_id")
        .fillna({"crm_rows": 0})
    )


def fuzzy_contact_match(
    usage: DataFrame, crm: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Match each contact whose email is not in the CRM to the most similar CRM contact name in the same account."""
    crm = CRM.conform(crm, "row_id")
    usage_contacts = (
        USAGE_LAYOUT.conform(usage)
        .filter(F.isnotnull("account_id") & has_words("contact_name"))
        .select(*_PERSON_COLUMNS)
    )
    unmatched = lookup_join(
        stage_if_large(usage_contacts.distinct(), "people"),
        crm,
        "contact_email",
        "anti",
    )
    left = (
        unmatched.select("account_id", "contact_name")
        .distinct()
        .withColumn("form", normalize_name("contact_name"))
    )
    right = (
        repartition_if_small(
            crm.select("account_id", "row_id", crm_full_name().alias("full_name"))
        )
        .filter(F.isnotnull("account_id") & has_words("full_name"))
        .groupBy("account_id", normalize_name("full_name").alias("form"))
        .agg(
            F.min("row_id").alias("crm_row_id"),
            F.min_by("full_name", "row_id").alias("crm_full_name"),
        )
    )
    left, right = stage_concurrently(unknown=left, known=right)

    pairs = top_k_pairs_in_groups(left, right, threshold, 1, ["account_id"])
    candidates = lookup_join(
        pairs, right, {"account_id": "account_id", "right_form": "form"}
    ).drop("form")
    best_matches = top_k_per_group(
        candidates, ["account_id", "left_form"], [F.desc("score"), "crm_row_id"], 1
    )
    return lookup_join(
        left, best_matches, {"account_id": "account_id", "form": "left_form"}
    ).select("account_id", "contact_name", "crm_row_id", "crm_full_name", "score")


def find_account_mismatches(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return contacts whose matched CRM accounts do not overlap with the CRM accounts matched to their company."""
    company_keys = ["usage_account_id", "usage_company_name"]
    is_matched = "crm_account_id is not null"
    account_matches, contact_matches = stage_concurrently(
        matched=accounts.filter(is_matched)
        .select(*company_keys, "crm_account_id")
        .distinct(),
        filed=contacts.filter(is_matched)
        .select(*company_keys, "usage_contact_email", "crm_account_id")
        .distinct(),
    )
    company_stats = account_matches.groupBy(*company_keys).agg(
        F.count("*").alias("company_accounts"),
        F.min("crm_account_id").alias("first_company_account"),
    )
    mismatches = (
        lookup_join(
            contact_matches,
            account_matches.withColumn("shared", F.lit(True)),
            account_matches.columns,
            "left",
            nulls_match=True,
        )
        .groupBy(*company_keys, "usage_contact_email")
        .agg(
            F.count("*").alias("contact_accounts"),
            F.min("crm_account_id").alias("first_contact_account"),
            F.count("shared").alias("shared"),
        )
        .filter("shared = 0")
    )
    return lookup_join(
        stage_if_large(mismatches, "elsewhere"),
        company_stats,
        company_keys,
        nulls_match=True,
    ).select(
        *company_keys,
        "usage_contact_email",
        "company_accounts",
        "contact_accounts",
        "first_company_account",
        "first_contact_account",
    )


def find_missing_contacts(
    usage: DataFrame, roles: DataFrame, crm: DataFrame
) -> DataFrame:
    """Return eligible users of existing CRM accounts whose email is not in the CRM, with their first non-null name."""
    crm = CRM.conform(crm).withColumn("address", email_address("contact_email"))
    name_with_row_id = F.when(
        F.isnotnull("contact_name"), F.struct("row_id", "contact_name")
    )
    users = (
        USAGE_LAYOUT.conform(usage, "row_id")
        .withColumn("address", email_address("contact_email"))
        .dropna(subset=["account_id", "address", "license_key"])
        .groupBy("account_id", "address", "license_key")
        .agg(F.min(name_with_row_id).alias("named"), F.count("*").alias("usage_rows"))
    )
    new_users = stage_if_large(
        lookup_join(stage_if_large(users, "users"), crm, "address", "anti"), "new-users"
    )
    eligible = lookup_join(
        lookup_join(new_users, crm, "account_id", "semi"),
        kept_roles(roles),
        "license_key",
        "semi",
    )
    return eligible.groupBy("account_id", "address").agg(
        F.min("named")["contact_name"].alias("contact_name"),
        F.sum("usage_rows").alias("usage_rows"),
    )
