"""Detect and repair missing, stale, mistyped or conflicting account ids and license keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import clean_account_id, clean_license_keys, email_domain
from tieout.operators.chains import resolve_chains
from tieout.operators.changes import latest_per_key
from tieout.operators.skew import lookup_join, salted_join, with_exists_flag
from tieout.plans.accounts import USAGE_IDENTITY_COLUMNS
from tieout.scratch import stage, stage_if_large
from tieout.sources.layouts import CRM, USAGE_LAYOUT
from tieout.sources.results import Merge, Result

USAGE_TABLE = "Usage"
# A domain used by more CRM accounts than this is treated as a public email provider.
MAX_ACCOUNTS_PER_DOMAIN = 10


def find_key_conflicts(usage: DataFrame, crm: DataFrame) -> DataFrame:
    """Find usage pairs of account id and license key that both exist in the CRM, but never on the same account.

    The account id rule matches these first, so the reconciliation does not show that the license belongs to another
    account.
    """
    key_columns = ["account_id", "license_key"]
    usage_keys = (
        USAGE_LAYOUT.conform(usage)
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("usage_rows"))
    )
    crm_keys = stage_if_large(
        CRM.conform(crm)
        .filter("account_id is not null")
        .select(*key_columns)
        .distinct(),
        "held-keys",
    )
    license_owners = crm_keys.groupBy("license_key").agg(
        F.count("*").alias("key_accounts"),
        F.min("account_id").alias("first_key_account"),
    )
    unmatched = stage_if_large(
        usage_keys.join(crm_keys, key_columns, "anti"), "keys-apart"
    )
    return lookup_join(
        lookup_join(unmatched, crm_keys, "account_id", "semi"),
        license_owners,
        "license_key",
    )


def match_by_cleaned_keys(usage: DataFrame, crm: DataFrame) -> DataFrame:
    """Find CRM ids for usage keys that match only after cleaning, by account id first and then by license key."""
    crm_keys = stage_if_large(
        CRM.conform(crm).select("account_id", "license_key").distinct(), "crm-keys"
    )
    unmatched = stage_if_large(
        USAGE_LAYOUT.conform(usage).select("account_id", "license_key").distinct(),
        "usage-keys",
    )
    for key in crm_keys.columns:
        unmatched = lookup_join(unmatched, crm_keys, key, "anti")
    unmatched = stage(
        unmatched.withColumn("cleaned", clean_account_id("account_id")), "lost-keys"
    )

    cleaned_keys = F.explode(clean_license_keys("license_key"))
    crm_ids, crm_licenses = (
        crm_keys.select(
            F.col("account_id").alias("crm_account_id"), cleaned.alias("cleaned")
        )
        .dropna()
        .distinct()
        for cleaned in (clean_account_id("account_id"), cleaned_keys)
    )
    remainder = lookup_join(unmatched, crm_ids, "cleaned", "anti").withColumn(
        "cleaned", cleaned_keys
    )
    id_matches, license_matches = (
        salted_join(left, right, "cleaned")
        .drop("cleaned")
        .withColumn("match_rule", F.lit(rule))
        for rule, left, right in (
            ("account_id", unmatched, crm_ids),
            ("license_key", remainder, crm_licenses),
        )
    )
    matches = id_matches.union(license_matches.distinct())
    return matches.toDF(
        "usage_account_id", "usage_license_key", "crm_account_id", "match_rule"
    )


def match_by_email_domain(
    usage: DataFrame, crm: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_DOMAIN
) -> DataFrame:
    """Suggest CRM ids for companies without a valid id, based on shared contact email domains."""
    crm = CRM.conform(crm)
    domain = email_domain("contact_email").alias("domain")
    crm_domains = (
        crm.select(F.col("account_id").alias("crm_account_id"), domain)
        .dropna()
        .distinct()
    )
    crm_domains = stage_if_large(crm_domains, "domains")
    public_domains = (
        crm_domains.groupBy("domain").count().filter(F.col("count") > max_accounts)
    )

    named_usage = USAGE_LAYOUT.conform(usage).filter("company_name is not null")
    domain_counts = named_usage.groupBy("account_id", "company_name", domain).count()
    unmatched = (
        lookup_join(
            stage_if_large(domain_counts, "sightings"), crm, "account_id", "anti"
        )
        .groupBy("company_name", "domain")
        .agg(F.sum("count").alias("count"))
    )
    return (
        lookup_join(
            unmatched,
            lookup_join(crm_domains, public_domains, "domain", "anti"),
            "domain",
        )
        .groupBy(F.col("company_name").alias("usage_company_name"), "crm_account_id")
        .agg(F.count("*").alias("shared_domains"), F.sum("count").alias("usage_rows"))
    )


def resolve_merged_ids(
    usage: DataFrame, crm: DataFrame, merges: DataFrame
) -> DataFrame:
    """Resolve each usage account id to its surviving account by following the CRM's merge log.

    Only the latest merge of each id is used. ``outcome`` is ``in_crm``, ``unknown`` or, for a cycle, ``loop``.
    """
    valid_merges = merges.filter("new_account_id != old_account_id").select(
        "old_account_id", "new_account_id", "merged_at"
    )
    successors = latest_per_key(
        valid_merges, ["old_account_id"], ["merged_at", "new_account_id"]
    ).drop("merged_at")
    final_ids = resolve_chains(successors)
    usage_ids = USAGE_LAYOUT.conform(usage).select("account_id").dropna().distinct()
    resolved = usage_ids.join(
        final_ids, F.col("account_id") == F.col("node"), "left"
    ).selectExpr(
        "account_id",
        "if(node is null, account_id, final) as final_account_id",
        "int(if(node is null, 0, hops)) as hops",
    )
    resolved = stage_if_large(resolved, "resolved")
    flagged = with_exists_flag(
        resolved, CRM.conform(crm), {"final_account_id": "account_id"}, "known"
    )
    outcome = (
        F.when(F.isnull("final_account_id"), "loop")
        .when(F.col("known"), "in_crm")
        .otherwise("unknown")
    )
    return flagged.select(*resolved.columns, outcome.alias("outcome"))


def find_id_corrections(accounts: DataFrame) -> DataFrame:
    """Return the usage accounts in an Accounts result that matched exactly one CRM id, where it differs from theirs."""
    return (
        accounts.groupBy(*USAGE_IDENTITY_COLUMNS)
        .agg(
            F.min("crm_account_id").alias("correction"),
            F.max("crm_account_id").alias("last"),
        )
        .filter("correction = last and not correction <=> usage_account_id")
        .drop("last")
    )


def store_usage(usage: DataFrame, result: Result) -> Result:
    """Save a copy of the export as the table Usage, remembering each row's id as ``previous_account_id``."""
    return result.save(
        {USAGE_TABLE: usage.withColumn("previous_account_id", F.col("account_id"))},
        keep_others=True,
    )


def backfill_account_ids(result: Result, corrections: DataFrame) -> Result:
    """Merge the output of :func:`find_id_corrections` into the stored Usage table, writing only changed rows.

    This is idempotent: a corrected row has an id that exists in the CRM, and such ids are never corrected.
    """
    usage = result.read(USAGE_TABLE)
    join_keys = {
        column.removeprefix("usage_"): column for column in USAGE_IDENTITY_COLUMNS
    }
    corrected = lookup_join(
        usage, stage_if_large(corrections, "corrections"), join_keys, nulls_match=True
    )
    updates = corrected.withColumn("account_id", F.col("correction")).select(
        *usage.columns
    )
    return result.update({USAGE_TABLE: Merge(updates, ["row_id"])})
