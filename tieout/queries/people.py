"""Queries for contacts that the exact email join does not match."""

from pyspark.sql import DataFrame, SparkSession

from tieout.plans import collective, people
from tieout.queries import sql_parts as sql
from tieout.scratch import new_scratch_location, stage
from tieout.sources.exports import ExportDirectory
from tieout.sources.results import Result

_FULL_NAME_SQL = "concat_ws(' ', contact_first_name, contact_last_name)"


def contact_match_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Match each eligible contact by exact email, falling back to normalized email, then name within the account."""
    exports = ExportDirectory(spark, folder)
    return people.match_contacts_by_cascade(exports.usage, exports.roles, exports.crm)


CONTACT_MATCH_CASCADE_SQL = f"""
WITH u AS (
    SELECT DISTINCT account_id, contact_name, contact_email, {sql.address()} AS address,
        list_sort(list_distinct({sql.words("contact_name")})) AS words
    FROM {sql.ELIGIBLE_USAGE}),
c AS (SELECT *, {sql.address()} AS address, list_sort(list_distinct({sql.words(_FULL_NAME_SQL)})) AS words FROM crm_export),
met AS (
    SELECT u.*, 1 AS rule, row_id FROM u JOIN c USING (contact_email)
    UNION ALL SELECT u.*, 2, row_id FROM u JOIN c USING (address)
    UNION ALL SELECT u.*, 3, row_id FROM u JOIN c USING (account_id, words) WHERE len(words) > 0
    UNION ALL SELECT u.*, 4, NULL FROM u)
SELECT account_id, contact_name, contact_email, ['email', 'address', 'name', 'none'][rule] AS match_rule,
    count(row_id) AS crm_rows, min(row_id) AS crm_row_id
FROM met GROUP BY account_id, contact_name, contact_email, rule
QUALIFY rule = min(rule) OVER (PARTITION BY account_id, contact_name, contact_email)
"""


def fuzzy_contact_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match contacts whose email is not in the CRM to the most similarly named CRM contact in the same account."""
    exports = ExportDirectory(spark, folder)
    return people.fuzzy_contact_match(exports.usage, exports.crm)


FUZZY_CONTACT_MATCH_SQL = f"""
WITH u AS (
    SELECT DISTINCT account_id, contact_name, {sql.normalized("contact_name")} AS a
    FROM usage_export ANTI JOIN crm_export USING (contact_email)),
c AS (
    SELECT account_id, row_id AS crm_row_id, {_FULL_NAME_SQL} AS crm_full_name, {sql.normalized("crm_full_name")} AS b
    FROM crm_export),
scored AS MATERIALIZED (
    SELECT *, {sql.score("a", "b")} AS score FROM u JOIN c USING (account_id) WHERE a <> '' AND b <> '')
SELECT account_id, contact_name, crm_row_id, crm_full_name, score FROM scored WHERE score >= 75
QUALIFY row_number() OVER (PARTITION BY account_id, contact_name ORDER BY score DESC, crm_row_id) = 1
"""


def missing_crm_contacts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return eligible users of known accounts who are not yet CRM contacts, and save them as the NewContacts import CSV."""
    exports = ExportDirectory(spark, folder)
    new_contacts_df = stage(
        people.find_missing_contacts(exports.usage, exports.roles, exports.crm),
        "new-contacts",
    )
    Result(spark, location or new_scratch_location(spark, "load-file")).save(
        {"NewContacts": new_contacts_df}, file_format="csv"
    )
    return new_contacts_df


MISSING_CRM_CONTACTS_SQL = f"""
SELECT account_id, address, first(contact_name ORDER BY row_id) FILTER (contact_name IS NOT NULL) AS contact_name,
    count(*) AS usage_rows
FROM (SELECT *, {sql.address()} AS address FROM usage_export)
ANTI JOIN (SELECT {sql.address()} AS address FROM crm_export) USING (address)
WHERE address IS NOT NULL AND account_id IN (SELECT account_id FROM crm_export)
    AND license_key IN (SELECT license_key FROM {sql.ELIGIBLE_ROLES})
GROUP BY account_id, address
"""


def collective_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve companies and contacts jointly, using matches of each as evidence for the other until convergence."""
    exports = ExportDirectory(spark, folder)
    return collective.resolve_collectively(exports.usage, exports.roles, exports.crm)
