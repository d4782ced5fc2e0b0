"""Core reconciliation queries: individual stages, the Accounts and Contacts results, and end-to-end jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.cascade import NO_RULE, RULE_COLUMN
from tieout.plans import (
    accounts,
    contacts,
    eligibility,
    offices,
    parity,
    reconciliation,
    verdicts,
)
from tieout.queries import sql_parts as sql
from tieout.scratch import new_scratch_location
from tieout.sources.exports import ExportDirectory
from tieout.sources.layouts import LAYOUTS
from tieout.sources.results import Result

# Names in manually maintained workbooks use a stricter similarity threshold than the default.
WORKBOOK_THRESHOLD = 85


def eligible_usage(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return usage whose license has a role above Regular User, one row per role, and save it as the Result table."""
    exports = ExportDirectory(spark, folder)
    eligible_df = eligibility.eligible_usage(exports.usage, exports.roles)
    return reconciliation.save_stage(
        eligible_df, location or new_scratch_location(spark, "eligible")
    )


ELIGIBLE_USAGE_SQL = f"SELECT * FROM {sql.ELIGIBLE_USAGE}"


def match_accounts_by_keys(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Match by exact account ID or license key only, save the Hits and Misses tables, and return their union."""
    exports = ExportDirectory(spark, folder)
    matched_df, unmatched_df = accounts.split_by_key_match(
        *accounts.stage_account_inputs(exports.usage, exports.roles, exports.crm)
    )
    result = Result(spark, location or new_scratch_location(spark, "key-matches")).save(
        {"Hits": matched_df, "Misses": unmatched_df}
    )
    saved_unmatched_df = result.read("Misses").withColumn(RULE_COLUMN, F.lit(NO_RULE))
    return result.read("Hits").unionByName(saved_unmatched_df, allowMissingColumns=True)


MATCH_ACCOUNTS_BY_KEYS_SQL = f"""
WITH {sql.key_matches()}
SELECT * EXCLUDE (crm_row_id, form) FROM (
    SELECT *, 'account_id' AS match_rule FROM by_id
    UNION ALL BY NAME SELECT *, 'license_key' AS match_rule FROM by_license
    UNION ALL BY NAME SELECT *, 'none' AS match_rule FROM remainder)
"""


def reconcile_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligible usage account with its CRM accounts by id, else license key, else similar name."""
    exports = ExportDirectory(spark, folder)
    return accounts.reconcile_accounts(exports.usage, exports.roles, exports.crm)


RECONCILE_ACCOUNTS_SQL = f"SELECT * FROM {sql.accounts()}"


def reconcile_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Left join eligible usage contacts to CRM contacts on exact email."""
    exports = ExportDirectory(spark, folder)
    return contacts.reconcile_contacts(exports.usage, exports.roles, exports.crm)


RECONCILE_CONTACTS_SQL = f"SELECT * FROM {sql.contacts()}"


def reconcile_all(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Run the full job on the export tables and return the union of the saved Accounts and Contacts tables."""
    exports = ExportDirectory(spark, folder)
    location = location or new_scratch_location(spark, "reconciliation")
    return _union_tables(
        reconciliation.reconcile(
            exports.usage, exports.roles, exports.crm, location
        ).tables
    )


def reconcile_workbooks(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Run the full job on the uploaded workbooks and return the union of the saved Accounts and Contacts tables."""
    uploads_df = ExportDirectory(spark, folder).workbooks
    source_dfs = (
        uploads_df.where(F.col("export_kind") == layout.kind) for layout in LAYOUTS
    )
    location = location or new_scratch_location(spark, "reconciliation")
    return _union_tables(
        reconciliation.reconcile_workbooks(
            *source_dfs, location, WORKBOOK_THRESHOLD
        ).tables
    )


def reconcile_office_workbooks(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Run the full job on each office's latest uploads and return the union of all offices' output rows."""
    uploads_df = ExportDirectory(spark, folder).workbooks
    output = offices.reconcile_offices(
        uploads_df, location or new_scratch_location(spark, "offices")
    )
    return _union_tables(output.tables, offices.OFFICE_COLUMN)


def apply_review_verdicts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Drop rejected name matches from the Accounts result, add confirmed ones, and save it as the Accounts table."""
    exports = ExportDirectory(spark, folder)
    reviewed_df = verdicts.apply_verdicts(
        exports.usage, exports.roles, exports.crm, exports.reviews
    )
    result = Result(spark, location or new_scratch_location(spark, "reviewed"))
    return result.save(
        {reconciliation.ACCOUNTS_TABLE: reviewed_df}, keep_others=True
    ).read(reconciliation.ACCOUNTS_TABLE)


APPLY_REVIEW_VERDICTS_SQL = f"""
WITH {sql.key_matches()},
accounts AS MATERIALIZED {sql.accounts()},
verdicts AS (
    SELECT usage_name AS usage_company_name, crm_name AS crm_company_name,
        arg_max(same_company, (reviewed_at, review_id)) AS verdict
    FROM match_reviews WHERE same_company IS NOT NULL GROUP BY ALL),
confirmed AS (
    SELECT remainder.*, crm.* EXCLUDE (crm_row_id), {sql.normalized("usage_company_name")} AS own_form
    FROM remainder JOIN verdicts USING (usage_company_name) JOIN crm USING (crm_company_name) WHERE verdict),
hits AS (
    SELECT accounts.* FROM accounts LEFT JOIN verdicts USING (usage_company_name, crm_company_name)
    WHERE match_account_id OR match_license_key OR match_fuzzy_ratio IS NOT NULL AND verdict IS NULL
    UNION ALL SELECT * EXCLUDE (form, own_form), false, false, {sql.score("own_form", "form")} FROM confirmed),
unmatched AS (FROM remainder EXCEPT SELECT COLUMNS('^usage_') FROM hits)
SELECT * FROM (
    FROM hits UNION ALL BY NAME SELECT *, false AS match_account_id, false AS match_license_key FROM unmatched)
LEFT JOIN verdicts USING (usage_company_name, crm_company_name)
"""


def reconcile_accounts_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Accounts rows under pandas merge semantics, with the number of copies of each row."""
    exports = ExportDirectory(spark, folder)
    return parity.accounts_with_copy_counts(exports.usage, exports.roles, exports.crm)


_ELIGIBLE_WITH_NULL_KEYS_SQL = f"""(
    SELECT u.*, user_role FROM usage_export u
    JOIN {sql.ELIGIBLE_ROLES} r ON u.license_key IS NOT DISTINCT FROM r.license_key)"""
_COPY_COUNT_SQL = """,
    coalesce(places, 1)
    * if(usage_account_id IS NULL, (SELECT greatest(count(*), 1) FROM crm WHERE crm.crm_account_id IS NULL), 1)
    * if(usage_license_key IS NULL AND NOT match_account_id,
         (SELECT greatest(count(*), 1) FROM crm WHERE crm.crm_license_key IS NULL), 1) AS copies"""
RECONCILE_ACCOUNTS_COMPAT_SQL = "SELECT * FROM " + sql.accounts(
    _ELIGIBLE_WITH_NULL_KEYS_SQL,
    name="coalesce(usage_company_name, 'nan')",
    extra=_COPY_COUNT_SQL,
)


def reconcile_contacts_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Count the Contacts rows that each usage contact produces under pandas merge semantics."""
    exports = ExportDirectory(spark, folder)
    return parity.contact_row_counts(exports.usage, exports.roles, exports.crm)


RECONCILE_CONTACTS_COMPAT_SQL = f"""
SELECT u.*, count(c.present) AS crm_contacts, count(DISTINCT crm_account_id) AS crm_accounts, count(*) AS result_rows
FROM {sql.usage_contacts(_ELIGIBLE_WITH_NULL_KEYS_SQL)} u
LEFT JOIN (SELECT *, true AS present FROM {sql.crm_contacts()}) c
    ON usage_contact_email IS NOT DISTINCT FROM crm_contact_email
GROUP BY ALL
"""


def _union_tables(tables: Mapping[str, DataFrame], *leading_columns: str) -> DataFrame:
    """Union the two saved tables by name, tagging rows with ``table_name`` and ordering columns by prefix."""
    first_df, second_df = (
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    union_df = first_df.unionByName(second_df, allowMissingColumns=True)
    ordered_columns = (
        column
        for prefix in ("usage_", "crm_", "match_")
        for column in union_df.columns
        if column.startswith(prefix)
    )
    return union_df.select(
        *leading_columns, "table_name", *ordered_columns, "row_index"
    )
