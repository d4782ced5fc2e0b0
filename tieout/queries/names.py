"""Queries that normalize, score and fuzzy-join company names."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.likely_names import likely_pairs
from tieout.plans import company_names
from tieout.queries import sql_parts as sql
from tieout.sources.exports import ExportDirectory

_LINKED_NAMES_SQL = """(
    SELECT DISTINCT account_id, u.company_name AS usage_company_name, c.company_name AS crm_company_name
    FROM (SELECT DISTINCT account_id, company_name FROM usage_export) u JOIN crm_export c USING (account_id))"""


def normalize_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lookup table from each raw company name to the normalized name used for matching."""
    exports = ExportDirectory(spark, folder)
    return company_names.name_dictionary(exports.usage, exports.crm)


NORMALIZE_COMPANY_NAMES_SQL = f"""
SELECT company_name, {sql.normalized("company_name")} AS normalized_name,
    count(*) FILTER (in_usage) AS usage_rows, count(*) FILTER (NOT in_usage) AS crm_rows,
    count(*) OVER (PARTITION BY normalized_name) AS spellings
FROM (SELECT company_name, true AS in_usage FROM usage_export UNION ALL SELECT company_name, false FROM crm_export)
WHERE company_name IS NOT NULL GROUP BY company_name
"""


def score_linked_names(spark: SparkSession, folder: str) -> DataFrame:
    """Compute raw and normalized similarity scores for usage and CRM names that share an account ID."""
    exports = ExportDirectory(spark, folder)
    return company_names.score_linked_names(exports.usage, exports.crm)


SCORE_LINKED_NAMES_SQL = f"""
SELECT account_id, usage_company_name, crm_company_name,
    {sql.score("usage_company_name", "crm_company_name")} AS raw_score,
    {sql.score("a", "b")} AS normalized_score, coalesce(normalized_score < 75, false) AS suspect
FROM (SELECT *, {sql.normalized("usage_company_name")} AS a, {sql.normalized("crm_company_name")} AS b
      FROM {_LINKED_NAMES_SQL})
"""


def fuzzy_name_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each usage name to its ten most similar CRM accounts at or above the threshold, ignoring keys."""
    exports = ExportDirectory(spark, folder)
    return company_names.fuzzy_name_join(exports.usage, exports.crm)


FUZZY_NAME_JOIN_SQL = f"""
WITH named AS (SELECT DISTINCT company_name, {sql.normalized("company_name")} AS form FROM usage_export),
crm AS {sql.crm_accounts()}
SELECT company_name AS usage_company_name, crm_account_id, crm_company_name, crm_products, crm_license_key, score
FROM named LEFT JOIN {sql.name_hits("named", "crm", 75)} ON form = left_form
"""


def top_name_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most similar CRM accounts for each usage name without a key match, with no minimum score."""
    exports = ExportDirectory(spark, folder)
    return company_names.nearest_accounts(exports.usage, exports.crm)


TOP_NAME_CANDIDATES_SQL = f"""
WITH unlinked AS (
    SELECT company_name FROM usage_export WHERE company_name IS NOT NULL
    EXCEPT
    SELECT company_name FROM usage_export
    WHERE account_id IN (SELECT account_id FROM crm_export) OR license_key IN (SELECT license_key FROM crm_export)),
scored AS MATERIALIZED (
    SELECT *, {sql.score("own", "form")} AS score
    FROM (SELECT *, {sql.normalized("company_name")} AS own FROM unlinked), {sql.crm_accounts()} WHERE form IS NOT NULL)
SELECT company_name AS usage_company_name,
    row_number() OVER (PARTITION BY company_name ORDER BY score DESC, crm_row_id)::INT AS candidate_rank,
    crm_row_id, crm_account_id, crm_company_name, score
FROM scored QUALIFY candidate_rank <= 10
"""


def approx_name_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find similar name pairs with an approximate join. Scores are exact; a little recall is traded for much lower cost."""
    exports = ExportDirectory(spark, folder)
    return company_names.similar_names(exports.usage, exports.crm, search=likely_pairs)


def word_order_name_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find all name pairs that are similar after sorting their tokens, so word order is ignored."""
    exports = ExportDirectory(spark, folder)
    return company_names.word_order_join(exports.usage, exports.crm)


_SORTED_FORM_SQL = f"array_to_string(list_sort({sql.words('company_name')}), ' ')"
WORD_ORDER_NAME_JOIN_SQL = f"""
WITH u AS {sql.names("usage_export", _SORTED_FORM_SQL)}, c AS {sql.names("crm_export", _SORTED_FORM_SQL)},
pairs AS (
    SELECT u.company_name AS usage_company_name, c.company_name AS crm_company_name, score AS sorted_score,
        {sql.normalized("u.company_name")} AS a, {sql.normalized("c.company_name")} AS b
    FROM {sql.similarity_join("u", "c", 75)} JOIN u ON u.form = left_form JOIN c ON c.form = right_form)
SELECT * EXCLUDE (a, b), {sql.score("a", "b")} AS plain_score FROM pairs
"""


def weighted_word_name_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find all name pairs that share rare tokens, using IDF-weighted cosine similarity."""
    exports = ExportDirectory(spark, folder)
    return company_names.weighted_word_join(exports.usage, exports.crm)


WEIGHTED_WORD_NAME_JOIN_SQL = f"""
WITH terms AS (
    SELECT DISTINCT company_name, unnest({sql.words("company_name")}) AS term
    FROM (SELECT company_name FROM usage_export UNION SELECT company_name FROM crm_export)),
weighted AS (
    SELECT *, ln(1 + (SELECT count(DISTINCT company_name) FROM terms) / count(*) OVER (PARTITION BY term)) ** 2 AS mass
    FROM terms),
vectors AS (SELECT *, sum(mass) OVER (PARTITION BY company_name) AS total FROM weighted)
SELECT u.company_name AS usage_company_name, c.company_name AS crm_company_name,
    sum(u.mass) / sqrt(min(u.total) * min(c.total)) AS similarity
FROM (FROM vectors SEMI JOIN usage_export USING (company_name)) u
JOIN (FROM vectors SEMI JOIN crm_export USING (company_name)) c USING (term)
GROUP BY ALL HAVING similarity >= 0.75
"""


def one_to_one_name_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily match usage and CRM names one-to-one, highest score first."""
    exports = ExportDirectory(spark, folder)
    return company_names.one_to_one_assignment(exports.usage, exports.crm)


def mine_word_substitutions(spark: SparkSession, folder: str) -> DataFrame:
    """Mine abbreviations and legal suffix variants from names that share an account ID."""
    exports = ExportDirectory(spark, folder)
    return company_names.word_substitutions(exports.usage, exports.crm)


MINE_WORD_SUBSTITUTIONS_SQL = f"""
WITH worded AS (
    SELECT account_id, list_distinct({sql.words("usage_company_name")}) AS a,
        list_distinct({sql.words("crm_company_name")}) AS b
    FROM {_LINKED_NAMES_SQL}),
differences AS (
    SELECT account_id, list_filter(a, lambda word: word NOT IN b) AS only_a,
        list_filter(b, lambda word: word NOT IN a) AS only_b
    FROM worded WHERE list_has_any(a, b))
SELECT only_a[1] AS usage_word, only_b[1] AS crm_word, count(DISTINCT account_id) AS accounts
FROM differences WHERE len(only_a) = 1 AND len(only_b) = 1 GROUP BY ALL
"""
