"""Intermediate reconciliation tables, for debugging why a row did or did not match."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.shaping import nest_prefixed_columns
from tieout.plans import accounts, eligibility
from tieout.queries import sql_parts as sql
from tieout.queries.reconciliation import reconcile_contacts
from tieout.sources.exports import ExportDirectory
from tieout.sources.layouts import CRM, USAGE_LAYOUT


def usage_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the usage export as reconciliation input: validated, projected to required columns and deduplicated."""
    return USAGE_LAYOUT.conform(ExportDirectory(spark, folder).usage).distinct()


USAGE_SOURCE_SQL = f"SELECT DISTINCT {sql.USAGE_COLUMNS} FROM usage_export"


def roles_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct license key and role pairs in the role export that make usage eligible."""
    return eligibility.kept_roles(ExportDirectory(spark, folder).roles)


ROLES_SOURCE_SQL = f"SELECT * FROM {sql.ELIGIBLE_ROLES}"


def crm_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CRM export as reconciliation input: validated, projected to required columns and deduplicated."""
    return CRM.conform(ExportDirectory(spark, folder).crm).distinct()


CRM_SOURCE_SQL = f"SELECT DISTINCT {sql.CRM_COLUMNS} FROM crm_export"


def entity_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate eligible usage to one row per account and role, the left side of the account join."""
    exports = ExportDirectory(spark, folder)
    return accounts.usage_accounts(exports.usage, exports.roles)


ENTITY_PROJECTION_SQL = f"WITH {sql.key_matches()} SELECT * FROM usage"


def namespace_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Contacts result with its prefixed columns nested into ``usage`` and ``crm`` structs."""
    return nest_prefixed_columns(reconcile_contacts(spark, folder), ["usage", "crm"])


NAMESPACE_COLUMNS_SQL = f"""
SELECT
    struct_pack(account_id := usage_account_id, company_name := usage_company_name, contact_name := usage_contact_name,
        contact_email := usage_contact_email, status := usage_status, user_role := usage_user_role) AS usage,
    struct_pack(account_id := crm_account_id, company_name := crm_company_name,
        contact_first_name := crm_contact_first_name, contact_last_name := crm_contact_last_name,
        contact_email := crm_contact_email) AS crm
FROM {sql.contacts()}
"""
