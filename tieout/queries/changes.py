"""Queries that apply CRM changes and compute their effect on the Accounts result."""

from pyspark.sql import DataFrame, SparkSession

from tieout.concurrency import run_concurrently
from tieout.plans import account_reports, accounts
from tieout.plans.incremental import (
    CRM_TABLE,
    read_current_crm,
    init_crm_table,
    apply_crm_edits,
    get_name_index,
    take_in_changes,
)
from tieout.plans.reconciliation import ACCOUNTS_TABLE, reconcile
from tieout.queries import sql_parts as sql
from tieout.scratch import new_scratch_location, stage
from tieout.sources.exports import ExportDirectory
from tieout.sources.results import Result


def apply_crm_changes(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Save the CRM export as the Crm table, merge the changes into it, and return the current rows."""
    exports = ExportDirectory(spark, folder)
    result = Result(spark, location or new_scratch_location(spark, "crm")).save(
        {CRM_TABLE: init_crm_table(exports.crm)}
    )
    return read_current_crm(take_in_changes(result, exports.crm_changes))


APPLY_CRM_CHANGES_SQL = f"SELECT * FROM {sql.CHANGED_CRM}"


def incremental_reconcile_accounts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Save the Accounts result, then rematch only the accounts that the CRM changes can affect."""
    exports = ExportDirectory(spark, folder)
    initial_accounts = accounts.reconcile_accounts(
        exports.usage, exports.roles, exports.crm
    )
    result = Result(spark, location or new_scratch_location(spark, "accounts"))
    result.save(
        {CRM_TABLE: init_crm_table(exports.crm), ACCOUNTS_TABLE: initial_accounts}
    )
    return take_in_changes(result, exports.crm_changes).read(ACCOUNTS_TABLE)


INCREMENTAL_RECONCILE_ACCOUNTS_SQL = (
    f"SELECT * FROM {sql.accounts(crm=sql.CHANGED_CRM)}"
)


def reconcile_edited_crm(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Fully reconcile before and after the CRM changes, reusing one name index, and return the final Accounts table."""
    exports = ExportDirectory(spark, folder)
    result = Result(spark, location or new_scratch_location(spark, "reconciliation"))
    for crm in (exports.crm, apply_crm_edits(exports.crm, exports.crm_changes)):
        result = reconcile(
            exports.usage,
            exports.roles,
            crm,
            result.location,
            index=get_name_index(result),
        )
    return result.read(ACCOUNTS_TABLE).drop("row_index")


RECONCILE_EDITED_CRM_SQL = INCREMENTAL_RECONCILE_ACCOUNTS_SQL


def reconciliation_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the usage accounts that gain, lose or switch CRM matches after the CRM changes."""
    exports = ExportDirectory(spark, folder)
    usage_accounts = stage(
        accounts.usage_accounts(exports.usage, exports.roles), "usage-accounts"
    )
    before, after = run_concurrently(
        spark,
        lambda: accounts.match_accounts(
            usage_accounts, accounts.crm_accounts(exports.crm)
        ),
        lambda: accounts.match_accounts(
            usage_accounts,
            accounts.crm_accounts(apply_crm_edits(exports.crm, exports.crm_changes)),
        ),
    )
    return account_reports.account_diff(before, after)


_MATCHED_IDS_SQL = """(
    SELECT [usage_account_id, usage_company_name, usage_license_key] AS account,
        list_sort(list_distinct(list(crm_account_id))) AS ids
    FROM {} GROUP BY ALL)"""
RECONCILIATION_DIFF_SQL = f"""
SELECT account[1] AS usage_account_id, account[2] AS usage_company_name, account[3] AS usage_license_key,
    CASE WHEN len(b.ids) = 0 THEN 'gained' WHEN len(a.ids) = 0 THEN 'lost' ELSE 'switched' END AS change_kind,
    b.ids AS ids_before, a.ids AS ids_after
FROM {_MATCHED_IDS_SQL.format(sql.accounts())} b
JOIN {_MATCHED_IDS_SQL.format(sql.accounts(crm=sql.CHANGED_CRM))} a USING (account)
WHERE b.ids <> a.ids
"""
