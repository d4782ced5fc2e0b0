"""Exact data profiles and low-cost approximate statistics for the exports."""

from pyspark.sql import DataFrame, SparkSession

from tieout.plans import eligibility, estimates, profiling
from tieout.queries import sql_parts as sql
from tieout.sources.exports import ExportDirectory
from tieout.sources.layouts import CRM, ROLES_LAYOUT, USAGE_LAYOUT


def usage_exclusion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Label each usage row as eligible for reconciliation or with the reason it is excluded."""
    exports = ExportDirectory(spark, folder)
    return eligibility.audit_exclusions(exports.usage, exports.roles)


USAGE_EXCLUSION_AUDIT_SQL = f"""
SELECT row_id,
    CASE WHEN row_id > min(row_id) OVER (PARTITION BY {sql.USAGE_COLUMNS}) THEN 'repeat'
        WHEN license_key IS NULL THEN 'no_key' WHEN kept IS NULL THEN 'unknown_key'
        WHEN kept = 0 THEN 'no_kept_role' ELSE 'eligible' END AS outcome,
    coalesce(kept, 0) AS kept_roles
FROM usage_export LEFT JOIN (
    SELECT license_key, count(DISTINCT user_role) FILTER (user_role <> 'Regular User') AS kept
    FROM role_export GROUP BY ALL
) USING (license_key)
"""


def license_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which of the three source systems contain each license key."""
    exports = ExportDirectory(spark, folder)
    return profiling.license_coverage(exports.usage, exports.roles, exports.crm)


LICENSE_COVERAGE_SQL = """
SELECT license_key, coalesce(u.n, 0) AS usage_rows, coalesce(r.n, 0) AS role_rows, coalesce(c.n, 0) AS crm_rows,
    coalesce(accounts, 0) AS crm_accounts, coalesce(kept, false) AS has_kept_role
FROM (SELECT license_key, count(*) AS n FROM usage_export GROUP BY ALL) u
FULL JOIN (SELECT license_key, count(*) AS n, bool_or(user_role <> 'Regular User') AS kept
           FROM role_export GROUP BY ALL) r USING (license_key)
FULL JOIN (SELECT license_key, count(*) AS n, count(DISTINCT account_id) AS accounts FROM crm_export GROUP BY ALL) c
    USING (license_key)
WHERE license_key IS NOT NULL
"""


def source_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each required column of the three exports for data quality issues that break exact matching."""
    exports = ExportDirectory(spark, folder)
    return profiling.profile_data_quality(exports.usage, exports.roles, exports.crm)


SOURCE_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows, count(*) - count(v) AS null_rows,
        count(*) FILTER (trim(v, ' ') = '') AS blank_rows,
        count(*) FILTER (trim(v, ' ') <> '' AND (v LIKE ' %' OR v LIKE '% ')) AS padded_rows,
        count(DISTINCT v) AS distinct_values, count(DISTINCT lower(trim(v, ' '))) AS distinct_folded
    FROM (SELECT {column} AS v FROM {table})"""
    for table, layout in (
        ("usage_export", USAGE_LAYOUT),
        ("role_export", ROLES_LAYOUT),
        ("crm_export", CRM),
    )
    for column in layout.columns
)


def join_fanout_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Find join key values that would cause many-to-many fan-out."""
    exports = ExportDirectory(spark, folder)
    return profiling.profile_join_fanout(exports.usage, exports.roles, exports.crm)


JOIN_FANOUT_PROFILE_SQL = f"WITH {sql.key_matches()}" + " UNION ALL ".join(
    f"""
    SELECT '{join_key}' AS join_column, l.key_value, l.n AS left_rows, r.n AS right_rows, l.n * r.n AS pairs
    FROM (SELECT usage_{join_key} AS key_value, count(*) AS n FROM {left} GROUP BY ALL) l
    JOIN (SELECT crm_{join_key} AS key_value, count(*) AS n FROM {right} GROUP BY ALL) r
        ON l.key_value IS NOT DISTINCT FROM r.key_value
    WHERE l.n > 1 AND r.n > 1"""
    for join_key, left, right in (
        ("account_id", "usage", "crm"),
        ("license_key", "usage", "crm"),
        ("contact_email", sql.usage_contacts(), sql.crm_contacts()),
    )
)


def blocking_key_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report the candidate pair count and the recall on known matches for each simple name blocking key."""
    exports = ExportDirectory(spark, folder)
    return profiling.evaluate_blocking_keys(exports.usage, exports.crm)


_BLOCKING_KEYS_SQL = """(
    SELECT DISTINCT account_id, form,
        [left(form, 1), left(form, 3), string_split(form, ' ')[1], string_split(form, ' ')[-1]] AS keys
    FROM {table} JOIN {names} USING (company_name))"""
BLOCKING_KEY_QUALITY_SQL = f"""
WITH u AS {_BLOCKING_KEYS_SQL.format(table="usage_export", names=sql.names("usage_export"))},
c AS {_BLOCKING_KEYS_SQL.format(table="crm_export", names=sql.names("crm_export"))},
pairs AS (
    SELECT u.form, c.form, u.keys AS a, c.keys AS b, bool_or(u.account_id = c.account_id) AS known
    FROM u, c GROUP BY ALL)
SELECT ['first_character', 'first_three', 'first_word', 'last_word'][k] AS blocking_key,
    count(*) FILTER (a[k] = b[k]) AS candidate_pairs, count(*) FILTER (known) AS known_pairs,
    count(*) FILTER (known AND a[k] = b[k]) AS known_kept, known_kept / nullif(known_pairs, 0) AS recall,
    candidate_pairs / nullif(count(a), 0) AS candidate_share
FROM range(1, 5) keys(k) LEFT JOIN pairs ON true GROUP BY k
"""


def approx_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality and overlap of account IDs, license keys and emails in usage and the CRM."""
    exports = ExportDirectory(spark, folder)
    return estimates.estimate_key_overlap(exports.usage, exports.crm)


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the account IDs, license keys, names and emails that appear in roughly 1% or more of usage rows."""
    return estimates.hot_keys(ExportDirectory(spark, folder).usage)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the name similarity score for accounts matched by key."""
    exports = ExportDirectory(spark, folder)
    return estimates.estimate_score_quantiles(exports.usage, exports.crm)
