"""Build the tables to load back into the CRM: the deduplicated CRM and the companies not yet in it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.similarity import DEFAULT_THRESHOLD, validate_threshold
from tieout.functions.text import email_address, has_words, name_key, normalize_name
from tieout.operators.components import with_component
from tieout.operators.skew import equi_join, lookup_join, salted_join
from tieout.operators.tallies import stage_with_key_stats
from tieout.plans.accounts import KEY_RULES, USAGE_IDENTITY_COLUMNS, match_stage
from tieout.plans.crm_cleanup import build_golden_accounts
from tieout.plans.identity import build_name_edges, name_node_id
from tieout.scratch import stage, temporary_stages
from tieout.sources.layouts import CRM, USAGE_LAYOUT
from tieout.sources.results import Result

CLEANED_CRM = "CleanedCrm"
MERGE_LOG = "MergeLog"
NEW_ACCOUNTS = "NewAccounts"

_CONTACT_COLUMNS = ("contact_first_name", "contact_last_name", "contact_email")


@temporary_stages()
def deduplicate(
    crm: DataFrame, location: str, threshold: int = DEFAULT_THRESHOLD
) -> Result:
    """Deduplicate companies and contacts, saving CleanedCrm and the MergeLog from :func:`find_account_merges`."""
    crm = CRM.conform(crm, "row_id")
    merges = stage(find_account_merges(crm, threshold), "merges")
    return Result(crm.sparkSession, location).save(
        {CLEANED_CRM: apply_account_merges(crm, merges), MERGE_LOG: merges}
    )


def find_account_merges(
    crm: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Map each direct or transitive duplicate ``old_account_id`` to its surviving ``new_account_id``.

    Two ids are duplicates if they share a license key or an email address and any pair of their names has a similarity
    of at least ``threshold``. The id with the most rows survives, with ties broken by the earliest row.

    Ids are never compared pairwise. Each id is linked to its names within a block (``circle``) of ids that share a key
    or an email address, and only the distinct names in a block are compared, using the segment index. This avoids a
    quadratic blowup when thousands of accounts share one email address.
    """
    validate_threshold(threshold)
    account_rows = CRM.conform(crm, "row_id").filter("account_id is not null")
    names = (
        account_rows.select("account_id", "company_name")
        .distinct()
        .select("account_id", _normalized_form("company_name"))
    )
    join_inputs = (
        stage_with_key_stats(df, "ids", ["account_id"])
        for df in (_shared_key_groups(account_rows), names.dropna().distinct())
    )
    block_names = stage(salted_join(*join_inputs, "account_id"), "circle-names")
    node_id = F.concat(F.lit("id:"), "account_id").alias("node")
    edges = block_names.select(node_id, name_node_id("form", ["circle"])).union(
        build_name_edges(block_names, threshold, ["circle"])
    )

    account_stats = account_rows.groupBy("account_id").agg(
        F.expr("struct(count(*) as rows, -min(row_id) as age) as standing")
    )
    account_stats = stage(
        with_component(account_stats.select("*", node_id), edges), "companies"
    )
    survivor_id = F.when(F.count("*") > 1, F.max_by("account_id", "standing")).alias(
        "new_account_id"
    )
    survivors = account_stats.groupBy("component").agg(survivor_id).dropna()
    duplicates = lookup_join(account_stats, survivors, "component").filter(
        "account_id != new_account_id"
    )
    return duplicates.selectExpr("account_id as old_account_id", "new_account_id")


def apply_account_merges(crm: DataFrame, merges: DataFrame) -> DataFrame:
    """Merge accounts and return one row per company and contact, with golden record values and a ``source_rows`` count.

    Within a company, rows are the same contact if they have the same email address and the same name tokens, either of
    which may be missing. The contact's spelling comes from its earliest row. Rows without an account id pass through
    unchanged.
    """
    crm = CRM.conform(crm, "row_id")
    account_rows = lookup_join(
        crm.filter("account_id is not null"),
        merges,
        {"account_id": "old_account_id"},
        "left",
    )
    account_rows = account_rows.withColumn(
        "account_id", F.coalesce("new_account_id", "account_id")
    )
    contact_keys = email_address("contact_email"), name_key(
        F.concat_ws(" ", *_CONTACT_COLUMNS[:2])
    )
    first_row = F.min(F.struct("row_id", *_CONTACT_COLUMNS)).alias("first")
    row_count = F.count("*").alias("source_rows")
    contacts = (
        account_rows.groupBy("account_id", *contact_keys)
        .agg(first_row, row_count)
        .select("account_id", "first.*", "source_rows")
    )
    merged = lookup_join(
        stage(contacts, "contacts"),
        stage(build_golden_accounts(account_rows), "master-records"),
        "account_id",
    )
    rows_without_id = crm.filter("account_id is null").selectExpr(
        "row_id", *CRM.columns, "1L as source_rows"
    )
    return merged.select(*rows_without_id.columns).union(rows_without_id)


def find_new_companies(
    accounts: DataFrame, usage: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row per company that has only unmatched rows in the Accounts result, merging name variants.

    Unmatched accounts that share a license key or id with a matched account are excluded. The rest are grouped into
    connected components, linked by equal keys, equal ids or a name similarity of at least ``threshold``. Each company
    has its sorted ``license_keys``, the first of them as ``license_key``, its ``usage_rows`` count, and the most
    frequent name in those rows, with ties broken by the earliest row.
    """
    validate_threshold(threshold)
    match_status = accounts.select(
        *USAGE_IDENTITY_COLUMNS, (match_stage() != "unmatched").alias("hit")
    )
    match_status = stage(match_status.distinct(), "outcomes")
    unmatched = match_status.filter("not hit").drop("hit")
    for key in KEY_RULES:
        unmatched = lookup_join(
            unmatched, match_status.filter("hit"), f"usage_{key}", "anti"
        )
    identity_columns = [
        column.removeprefix("usage_") for column in USAGE_IDENTITY_COLUMNS
    ]
    aggregations = F.count("*").alias("rows"), F.min("row_id").alias("first")
    usage_stats = (
        USAGE_LAYOUT.conform(usage, "row_id")
        .groupBy(*identity_columns)
        .agg(*aggregations)
    )
    unmatched = equi_join(
        usage_stats,
        unmatched,
        dict(zip(identity_columns, USAGE_IDENTITY_COLUMNS)),
        "semi",
        nulls_match=True,
    )
    unmatched = stage(
        unmatched.select(
            "*",
            F.expr("'key:' || license_key as node"),
            _normalized_form("company_name"),
        ),
        "unknown",
    )

    identity_edges = unmatched.selectExpr(
        "node", "explode(array('id:' || account_id, form))"
    ).dropna()
    name_variants = (
        with_component(
            unmatched, identity_edges.union(build_name_edges(unmatched, threshold))
        )
        .groupBy("component", "company_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("first").alias("first"),
            F.collect_set("license_key").alias("keys"),
        )
    )
    return (
        name_variants.groupBy("component")
        .agg(
            F.expr(
                "max_by(company_name, (rows, -first)) filter (where company_name is not null) as company_name"
            ),
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(keys)))) as license_keys"
            ),
            F.sum("rows").alias("usage_rows"),
        )
        .selectExpr(
            "license_keys[0] as license_key",
            "company_name",
            "license_keys",
            "usage_rows",
        )
    )


def _shared_key_groups(account_rows: DataFrame) -> DataFrame:
    """Group account ids into blocks (``circle``) by shared license key or email, deduplicating identical blocks."""
    email_key = F.concat(F.lit("address:"), email_address("contact_email"))
    blocking_keys = F.array(F.concat(F.lit("key:"), "license_key"), email_key)
    account_keys = stage(
        account_rows.select("account_id", F.explode(blocking_keys).alias("shared"))
        .dropna()
        .distinct(),
        "shared-values",
    )
    members_hash = F.concat_ws(
        "-",
        *(F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "account_id"))) for seed in (0, 1)),
    )
    blocks = (
        account_keys.groupBy("shared")
        .agg(F.when(F.count("*") > 1, members_hash).alias("circle"))
        .dropna()
    )
    return (
        lookup_join(account_keys, blocks, "shared")
        .select("account_id", "circle")
        .distinct()
    )


def _normalized_form(name: str) -> Column:
    return F.when(has_words(name), normalize_name(name)).alias("form")
