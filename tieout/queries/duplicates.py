"""Queries for deduplication, golden records and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tieout.plans import accounts, crm_cleanup, crm_merging, identity
from tieout.queries import sql_parts as sql
from tieout.scratch import new_scratch_location
from tieout.sources.exports import ExportDirectory
from tieout.sources.results import Result

# Labels each node with the lowest node in its component. Requires nodes(node) and edges(a, b), with edges in both directions.
_CONNECTED_COMPONENTS_CTE = """
reached AS (
    SELECT node, node AS lowest FROM nodes
    UNION SELECT b, lowest FROM reached JOIN edges ON node = a WHERE lowest < b),
clusters AS (SELECT node, min(lowest) AS lowest FROM reached GROUP BY node)"""


def crm_duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of CRM accounts that are likely duplicates based on name similarity."""
    return crm_cleanup.find_duplicate_names(ExportDirectory(spark, folder).crm)


CRM_DUPLICATE_NAMES_SQL = f"""
WITH named AS (SELECT DISTINCT account_id, form FROM crm_export JOIN {sql.names("crm_export")} USING (company_name)),
licenses AS (SELECT account_id, list(DISTINCT license_key) AS keys FROM crm_export GROUP BY ALL),
accounts AS (FROM named JOIN licenses USING (account_id))
SELECT a.account_id AS account_id_a, b.account_id AS account_id_b, max(score) AS score,
    bool_or(list_has_any(a.keys, b.keys)) AS same_license
FROM {sql.similarity_join("named", "named", 85)} JOIN accounts a ON a.form = left_form JOIN accounts b ON b.form = right_form
WHERE a.account_id < b.account_id GROUP BY ALL
"""


def approx_shared_contact_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of CRM accounts whose sets of contact emails have a Jaccard similarity of at least 0.5."""
    return crm_cleanup.find_duplicates_by_contacts(ExportDirectory(spark, folder).crm)


APPROX_SHARED_CONTACT_ACCOUNTS_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS size
    FROM (SELECT DISTINCT account_id, {sql.address()} AS address FROM crm_export) WHERE address IS NOT NULL
    QUALIFY size > 1)
SELECT a.account_id AS account_id_a, b.account_id AS account_id_b,
    count(*) / (min(a.size + b.size) - count(*)) AS overlap
FROM members a JOIN members b USING (address) WHERE a.account_id < b.account_id GROUP BY ALL HAVING overlap >= 0.5
"""


def crm_duplicate_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Find email addresses shared by multiple CRM contacts, which cause fan-out in the contact join."""
    return crm_cleanup.find_duplicate_contacts(ExportDirectory(spark, folder).crm)


CRM_DUPLICATE_CONTACTS_SQL = f"""
SELECT {sql.address()} AS address,
    count(DISTINCT [account_id, company_name, contact_first_name, contact_last_name, contact_email]) AS contacts,
    count(DISTINCT account_id) AS accounts, count(DISTINCT contact_email) AS spellings, min(row_id) AS first_row_id
FROM crm_export WHERE address IS NOT NULL GROUP BY address HAVING contacts > 1
"""


def golden_crm_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Build one golden record per CRM account from its conflicting rows."""
    return crm_cleanup.build_golden_accounts(ExportDirectory(spark, folder).crm)


GOLDEN_CRM_ACCOUNTS_SQL = f"""
WITH votes AS (
    SELECT account_id, field, value, count(*) AS n, min(row_id) AS row_id
    FROM crm_export UNPIVOT (value FOR field IN (company_name, billing_country, brand_id, license_key)) GROUP BY ALL),
winners AS (
    SELECT account_id, field, first(value ORDER BY n DESC, row_id) AS value, count(*) AS rivals
    FROM votes GROUP BY ALL),
owned AS (
    SELECT account_id, string_agg(DISTINCT product, '; ' ORDER BY product) AS products
    FROM (SELECT account_id, unnest({sql.products()}) AS product FROM crm_export) GROUP BY ALL)
SELECT account_id, min(value) FILTER (field = 'company_name') AS company_name,
    min(value) FILTER (field = 'billing_country') AS billing_country,
    min(value) FILTER (field = 'brand_id') AS brand_id,
    min(value) FILTER (field = 'license_key') AS license_key, products, count(*) FILTER (rivals > 1)::INT AS conflicts
FROM (SELECT DISTINCT account_id FROM crm_export WHERE account_id IS NOT NULL)
LEFT JOIN winners USING (account_id) LEFT JOIN owned USING (account_id) GROUP BY ALL
"""


def deduplicate_crm(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Deduplicate CRM companies and contacts, save the CleanedCrm and MergeLog tables, and return CleanedCrm."""
    result = crm_merging.deduplicate(
        ExportDirectory(spark, folder).crm,
        location or new_scratch_location(spark, "cleaned-crm"),
    )
    return result.read(crm_merging.CLEANED_CRM)


DEDUPLICATE_CRM_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT account_id AS node, count(*) AS n, min(row_id) AS earliest
    FROM crm_export WHERE node IS NOT NULL GROUP BY node),
held AS (
    SELECT DISTINCT account_id, unnest(['key ' || license_key, 'address ' || {sql.address()}]) AS shared
    FROM crm_export),
named AS (SELECT DISTINCT account_id, form FROM crm_export JOIN {sql.names("crm_export")} USING (company_name)),
sharing AS MATERIALIZED (
    SELECT DISTINCT x.account_id AS a, y.account_id AS b, x.form AS ours, y.form AS theirs
    FROM (FROM held NATURAL JOIN named) x JOIN (FROM held NATURAL JOIN named) y USING (shared) WHERE a <> b),
edges AS MATERIALIZED (SELECT a, b FROM sharing WHERE {sql.score("ours", "theirs")} >= 75),
{_CONNECTED_COMPONENTS_CTE},
survivors AS (
    SELECT node, first(node) OVER (PARTITION BY lowest ORDER BY n DESC, earliest) AS survivor
    FROM nodes JOIN clusters USING (node)),
merged AS (SELECT crm_export.* REPLACE (survivor AS account_id) FROM crm_export JOIN survivors ON account_id = node),
contacts AS (
    SELECT account_id, min(row_id) AS row_id, count(*) AS source_rows FROM merged
    GROUP BY account_id, {sql.address()},
        list_sort(list_distinct({sql.words("concat_ws(' ', contact_first_name, contact_last_name)")})))
SELECT row_id, {sql.CRM_COLUMNS}, source_rows
FROM contacts JOIN (SELECT row_id, COLUMNS('^contact_') FROM crm_export) USING (row_id)
JOIN ({GOLDEN_CRM_ACCOUNTS_SQL.replace("crm_export", "merged")}) USING (account_id)
UNION ALL SELECT row_id, {sql.CRM_COLUMNS}, 1 FROM crm_export WHERE account_id IS NULL
"""


def propose_new_crm_accounts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Deduplicate the usage companies that have no CRM match and save them as the NewAccounts load file."""
    exports = ExportDirectory(spark, folder)
    reconciled = accounts.reconcile_accounts(exports.usage, exports.roles, exports.crm)
    tables = {
        crm_merging.NEW_ACCOUNTS: crm_merging.find_new_companies(
            reconciled, exports.usage
        )
    }
    return (
        Result(spark, location or new_scratch_location(spark, "load-file"))
        .save(tables)
        .read(crm_merging.NEW_ACCOUNTS)
    )


PROPOSE_NEW_CRM_ACCOUNTS_SQL = f"""
WITH RECURSIVE outcomes AS MATERIALIZED (
    SELECT DISTINCT usage_account_id AS id, usage_company_name AS name, usage_license_key AS key,
        {sql.MATCH_STAGE} <> 'unmatched' AS hit
    FROM {sql.accounts()}),
nodes AS MATERIALIZED (
    SELECT *, row_number() OVER () AS node, nullif({sql.normalized("name")}, '') AS form FROM outcomes own
    WHERE NOT EXISTS (FROM outcomes other WHERE other.hit AND (other.key = own.key OR other.id = own.id))),
edges AS MATERIALIZED (
    SELECT x.node AS a, y.node AS b FROM nodes x JOIN nodes y ON x.key = y.key OR x.id = y.id
    UNION ALL SELECT x.node, y.node
    FROM {sql.similarity_join("nodes", "nodes", 75)} JOIN nodes x ON x.form = left_form JOIN nodes y ON y.form = right_form),
{_CONNECTED_COMPONENTS_CTE},
seen AS (
    SELECT lowest, name, key, row_id, count(name) OVER (PARTITION BY lowest, name) AS votes
    FROM nodes JOIN clusters USING (node) JOIN usage_export ON license_key = key
        AND account_id IS NOT DISTINCT FROM id AND company_name IS NOT DISTINCT FROM name)
SELECT min(key) AS license_key, first(name ORDER BY votes DESC, row_id) AS company_name,
    list_sort(list(DISTINCT key)) AS license_keys, count(*) AS usage_rows
FROM seen GROUP BY lowest
"""


def account_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group account ids and license keys into customer clusters using connected components."""
    exports = ExportDirectory(spark, folder)
    return identity.cluster_account_keys(exports.usage, exports.crm)


ACCOUNT_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT account_id, license_key FROM usage_export UNION ALL SELECT account_id, license_key FROM crm_export),
nodes AS (
    SELECT DISTINCT key_type, key_value, key_type || ':' || key_value AS node
    FROM links UNPIVOT (key_value FOR key_type IN (account_id, license_key))),
forward AS (SELECT DISTINCT 'account_id:' || account_id AS a, 'license_key:' || license_key AS b FROM links),
edges AS (SELECT a, b FROM forward UNION ALL SELECT b, a FROM forward),
{_CONNECTED_COMPONENTS_CTE}
SELECT key_type, key_value, lowest AS cluster_id,
    count(*) FILTER (key_type = 'account_id') OVER (PARTITION BY lowest) AS cluster_accounts,
    count(*) FILTER (key_type = 'license_key') OVER (PARTITION BY lowest) AS cluster_licenses
FROM nodes JOIN clusters USING (node)
"""


def crm_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the spelling variants of CRM company names."""
    return identity.cluster_company_names(ExportDirectory(spark, folder).crm)


CRM_NAME_CLUSTERS_SQL = f"""
WITH RECURSIVE named AS {sql.names("crm_export")},
nodes AS (SELECT DISTINCT company_name AS node FROM crm_export WHERE company_name IS NOT NULL),
edges AS MATERIALIZED (
    SELECT x.company_name AS a, y.company_name AS b
    FROM {sql.similarity_join("named", "named", 85)} JOIN named x ON x.form = left_form JOIN named y ON y.form = right_form),
{_CONNECTED_COMPONENTS_CTE}
SELECT node AS company_name, lowest AS cluster_name, count(*) OVER (PARTITION BY lowest) AS cluster_size FROM clusters
"""


def contact_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign one person id to CRM rows linked by email address, or by name within an account."""
    return identity.persons(ExportDirectory(spark, folder).crm)


CONTACT_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT row_id AS node, {sql.address()} AS address, account_id,
        nullif(lower(trim(contact_first_name, ' ')), '') AS given,
        nullif(lower(trim(contact_last_name, ' ')), '') AS family
    FROM crm_export),
edges AS MATERIALIZED (
    SELECT x.node AS a, y.node AS b FROM nodes x JOIN nodes y USING (address)
    UNION ALL SELECT x.node, y.node FROM nodes x JOIN nodes y USING (account_id, given, family)),
{_CONNECTED_COMPONENTS_CTE}
SELECT node AS row_id, lowest AS person_id, count(*) OVER (PARTITION BY lowest) AS person_rows FROM clusters
"""
