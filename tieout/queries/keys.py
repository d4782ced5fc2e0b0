"""Queries that recover and repair account IDs and license keys."""

from pyspark.sql import DataFrame, SparkSession

from tieout.plans import key_repair
from tieout.queries import sql_parts as sql
from tieout.queries.reconciliation import reconcile_accounts
from tieout.scratch import new_scratch_location
from tieout.sources.exports import ExportDirectory
from tieout.sources.results import Result


def account_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find usage whose account ID matches one CRM account but whose license key matches only other accounts."""
    exports = ExportDirectory(spark, folder)
    return key_repair.find_key_conflicts(exports.usage, exports.crm)


ACCOUNT_KEY_CONFLICTS_SQL = """
SELECT u.*, count(DISTINCT c.account_id) AS key_accounts, min(c.account_id) AS first_key_account
FROM (SELECT account_id, license_key, count(*) AS usage_rows FROM usage_export GROUP BY ALL) u
JOIN crm_export c ON c.license_key = u.license_key AND c.account_id IS NOT NULL
WHERE u.account_id IN (SELECT account_id FROM crm_export)
GROUP BY ALL HAVING NOT bool_or(c.account_id = u.account_id)
"""


def match_by_cleaned_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Recover key matches missed because of whitespace padding, truncated IDs, case or punctuation."""
    exports = ExportDirectory(spark, folder)
    return key_repair.match_by_cleaned_keys(exports.usage, exports.crm)


_CLEANED_KEYS_SQL = """DISTINCT account_id, license_key, nullif(left(trim(account_id, ' '), 15), '') AS id,
    list_filter(
        list_transform(string_split(license_key, ';'), lambda key: upper(regexp_replace(key, '[^A-Za-z0-9]', '', 'g'))),
        lambda key: key <> '') AS keys"""
MATCH_BY_CLEANED_KEYS_SQL = f"""
SELECT DISTINCT u.account_id AS usage_account_id, u.license_key AS usage_license_key, c.account_id AS crm_account_id,
    if(u.id = c.id, 'account_id', 'license_key') AS match_rule
FROM (SELECT {_CLEANED_KEYS_SQL} FROM usage_export
      ANTI JOIN (SELECT account_id FROM crm_export) USING (account_id)
      ANTI JOIN (SELECT license_key FROM crm_export) USING (license_key)) u
JOIN (SELECT {_CLEANED_KEYS_SQL} FROM crm_export WHERE account_id IS NOT NULL) c ON u.id = c.id OR list_has_any(u.keys, c.keys)
QUALIFY match_rule = min(match_rule) OVER (PARTITION BY u.account_id, u.license_key)
"""


def match_by_email_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest CRM accounts for companies without a valid account ID, based on their contacts' email domains."""
    exports = ExportDirectory(spark, folder)
    return key_repair.match_by_email_domain(exports.usage, exports.crm)


_EMAIL_DOMAIN_SQL = "nullif(lower(trim(regexp_extract(contact_email, '@([^@]*)$', 1), ' ')), '') AS domain"
MATCH_BY_EMAIL_DOMAIN_SQL = f"""
WITH owners AS (
    SELECT * FROM (SELECT DISTINCT account_id, {_EMAIL_DOMAIN_SQL} FROM crm_export WHERE account_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY domain) <= 10),
unlinked AS (
    SELECT company_name, {_EMAIL_DOMAIN_SQL} FROM usage_export ANTI JOIN crm_export USING (account_id)
    WHERE company_name IS NOT NULL)
SELECT company_name AS usage_company_name, account_id AS crm_account_id,
    count(DISTINCT domain) AS shared_domains, count(*) AS usage_rows
FROM unlinked JOIN owners USING (domain) GROUP BY ALL
"""


def resolve_merged_account_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each usage account ID to its surviving CRM account by following merges transitively."""
    exports = ExportDirectory(spark, folder)
    return key_repair.resolve_merged_ids(exports.usage, exports.crm, exports.crm_merges)


RESOLVE_MERGED_ACCOUNT_IDS_SQL = """
WITH RECURSIVE successors AS (
    SELECT old_account_id, first(new_account_id ORDER BY merged_at DESC, new_account_id DESC) AS successor
    FROM crm_merges WHERE new_account_id <> old_account_id GROUP BY ALL),
walks AS (
    SELECT DISTINCT account_id, [account_id] AS path FROM usage_export WHERE account_id IS NOT NULL
    UNION ALL
    SELECT account_id, list_append(path, successor) FROM walks JOIN successors ON path[-1] = old_account_id
    WHERE NOT list_contains(path, successor))
SELECT account_id, if(successor IS NULL, path[-1], NULL) AS final_account_id,
    if(successor IS NULL, len(path) - 1, NULL)::INT AS hops,
    CASE WHEN successor IS NOT NULL THEN 'loop'
        WHEN path[-1] IN (SELECT account_id FROM crm_export) THEN 'in_crm' ELSE 'unknown' END AS outcome
FROM walks LEFT JOIN successors ON path[-1] = old_account_id
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY account_id)
"""


def backfill_account_ids(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Save the usage export, backfill account IDs from unambiguous matches, and return each row's old and new ID."""
    result = Result(spark, location or new_scratch_location(spark, "backfill"))
    key_repair.store_usage(ExportDirectory(spark, folder).usage, result)
    key_repair.backfill_account_ids(
        result, key_repair.find_id_corrections(reconcile_accounts(spark, folder))
    )
    return (
        result.compact()
        .read(key_repair.USAGE_TABLE)
        .selectExpr(
            "row_id",
            "previous_account_id",
            "account_id",
            "not previous_account_id <=> account_id as changed",
        )
    )


BACKFILL_ACCOUNT_IDS_SQL = f"""
WITH corrections AS (
    SELECT usage_account_id, usage_company_name, usage_license_key, min(crm_account_id) AS correction
    FROM {sql.accounts()} GROUP BY ALL HAVING count(DISTINCT crm_account_id) = 1)
SELECT row_id, u.account_id AS previous_account_id, coalesce(correction, u.account_id) AS account_id,
    coalesce(correction, u.account_id) IS DISTINCT FROM u.account_id AS changed
FROM usage_export u LEFT JOIN corrections
    ON u.account_id IS NOT DISTINCT FROM usage_account_id AND company_name IS NOT DISTINCT FROM usage_company_name
    AND license_key IS NOT DISTINCT FROM usage_license_key
"""
