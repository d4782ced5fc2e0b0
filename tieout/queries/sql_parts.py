"""SQL fragments shared by the DuckDB queries."""

from tieout.sources.layouts import CRM, USAGE_LAYOUT

USAGE_COLUMNS = ", ".join(USAGE_LAYOUT.columns)
CRM_COLUMNS = ", ".join(CRM.columns)
ELIGIBLE_ROLES = "(SELECT DISTINCT license_key, user_role FROM role_export WHERE user_role <> 'Regular User')"
ELIGIBLE_USAGE = f"(SELECT DISTINCT {USAGE_COLUMNS}, user_role FROM usage_export JOIN {ELIGIBLE_ROLES} USING (license_key))"
MATCH_STAGE = """CASE WHEN match_account_id THEN 'account_id' WHEN match_license_key THEN 'license_key'
    WHEN match_fuzzy_ratio IS NOT NULL THEN 'name' ELSE 'unmatched' END"""
CHANGED_CRM = f"""(
    WITH deciding AS (
        SELECT * FROM crm_changes WHERE change_type IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT row_id, {CRM_COLUMNS}, changed_at FROM deciding WHERE change_type = 'upsert'
    UNION ALL
    SELECT row_id, {CRM_COLUMNS}, NULL FROM crm_export ANTI JOIN deciding USING (row_id))"""


def normalized(name: str) -> str:
    """Build an expression that replaces non-word characters in a name with spaces, then lowercases and trims it."""
    return rf"trim(lower(regexp_replace({name}, '[^\p{{L}}\p{{N}}_]', ' ', 'g')), ' ')"


def words(name: str) -> str:
    """Build an expression that splits a raw name into a list of normalized tokens."""
    return (
        f"list_filter(string_split({normalized(name)}, ' '), lambda word: word <> '')"
    )


def address(email: str = "contact_email") -> str:
    """Build an expression for the trimmed, lowercased email, or null if it has no ``@``."""
    return f"CASE WHEN contains({email}, '@') THEN lower(trim({email}, ' ')) END"


def products(column: str = "products") -> str:
    """Build an expression that splits a delimited column into a list of non-empty product names."""
    trimmed_items = (
        f"list_transform(string_split({column}, '; '), lambda piece: trim(piece, ' '))"
    )
    return f"list_filter({trimmed_items}, lambda piece: piece <> '')"


def score(a: str, b: str) -> str:
    """Build an expression for the 0-100 name similarity score, based on the longest common subsequence (LCS).

    Uses the Hunt-Szymanski algorithm: ``ends[k]`` is the earliest position in ``b`` at which a common
    subsequence of length ``k`` ends.
    """
    lcs_length = f"""len(list_reduce(
        list_transform(range(length({a})), lambda place: [unicode({a}[place + 1])]),
        lambda ends, letter: list_filter(
            list_transform(list_prepend(0, ends), lambda done, k:
                least(ends[k], done + nullif(strpos(substr({b}, done + 1), chr(letter[1])), 0))::INT),
            lambda done: done IS NOT NULL),
        []::INT[]))"""
    return f"if({a} = {b}, 100, round_even(100 * (2 * {lcs_length} / (length({a}) + length({b}))), 0))::INT"


def similarity_join(left: str, right: str, threshold: int) -> str:
    """Build a cross join of two tables' ``form`` values, keeping ``(left_form, right_form, score)`` at or above ``threshold``.

    Pairs are pruned before scoring by Levenshtein distance, a lower bound on their insertion/deletion distance.
    DuckDB measures Levenshtein distance in bytes, so each character is first mapped to a single byte.
    """
    left, right = (
        f"(SELECT DISTINCT form, regexp_replace(form, '[^ -~]', '?', 'g') AS plain FROM {table})"
        for table in (left, right)
    )
    return f"""(
        WITH near AS MATERIALIZED (
            SELECT l.form AS left_form, r.form AS right_form FROM {left} l, {right} r
            WHERE 200 * levenshtein(l.plain, r.plain) <= {201 - 2 * threshold} * (length(l.form) + length(r.form))),
        scored AS MATERIALIZED (SELECT *, {score("left_form", "right_form")} AS score FROM near)
        SELECT * FROM scored WHERE score >= {threshold})"""


def names(table: str, form: str = normalized("company_name")) -> str:
    """Build a subquery of a table's distinct company names with their normalized ``form``, where it is non-empty."""
    return f"(SELECT * FROM (SELECT DISTINCT company_name, {form} AS form FROM {table}) WHERE form <> '')"


def crm_accounts(crm: str = "crm_export") -> str:
    """Build a subquery of distinct CRM accounts with their lowest row ID and normalized name."""
    return f"""(
        SELECT account_id AS crm_account_id, company_name AS crm_company_name, products AS crm_products,
            license_key AS crm_license_key, min(row_id) AS crm_row_id, {normalized("company_name")} AS form
        FROM {crm} GROUP BY ALL)"""


def name_hits(left: str, right: str, threshold: int) -> str:
    """Build a subquery of the CRM accounts whose name is among the top ten matches for each ``left_form``.

    Each row includes the ``score`` and ``places``, the number of times the name occurs in that top ten.
    """
    return f"""(
        WITH placed AS (
            SELECT left_form, crm_company_name, score
            FROM {similarity_join(left, right, threshold)} JOIN {right} ON right_form = form
            QUALIFY row_number() OVER (PARTITION BY left_form ORDER BY score DESC, crm_row_id) <= 10)
        SELECT * EXCLUDE (form)
        FROM (SELECT *, count(*) AS places FROM placed GROUP BY ALL) JOIN {right} USING (crm_company_name))"""


def key_matches(eligible_usage: str = ELIGIBLE_USAGE, crm: str = "crm_export") -> str:
    """Build the CTEs for the two exact-match rules, including ``crm``, ``by_id``, ``by_license`` and ``remainder``."""
    return f"""
    usage AS (
        SELECT DISTINCT account_id AS usage_account_id, company_name AS usage_company_name,
            license_key AS usage_license_key, status AS usage_status, user_role AS usage_user_role
        FROM {eligible_usage}),
    crm AS {crm_accounts(crm)},
    by_id AS (SELECT * FROM usage JOIN crm ON usage_account_id = crm_account_id),
    no_id AS (SELECT * FROM usage ANTI JOIN crm ON usage_account_id = crm_account_id),
    by_license AS (SELECT * FROM no_id JOIN crm ON usage_license_key = crm_license_key),
    remainder AS (SELECT * FROM no_id ANTI JOIN crm ON usage_license_key = crm_license_key)"""


def accounts(
    eligible_usage: str = ELIGIBLE_USAGE,
    crm: str = "crm_export",
    name: str = "usage_company_name",
    extra: str = "",
) -> str:
    """Build a subquery for the Accounts result, using a name similarity threshold of 75."""
    return f"""(
    WITH {key_matches(eligible_usage, crm)},
    named AS (SELECT *, {normalized(name)} AS form FROM remainder),
    stacked AS (
        SELECT *, {score("usage_company_name", "crm_company_name")} AS score
        FROM (FROM by_id UNION ALL FROM by_license)
        UNION ALL BY NAME
        SELECT * FROM named LEFT JOIN {name_hits("named", "crm", 75)} ON form = left_form)
    SELECT usage_account_id, usage_company_name, usage_license_key, usage_status, usage_user_role,
        crm_account_id, crm_company_name, crm_products, crm_license_key,
        coalesce(usage_account_id = crm_account_id, false) AS match_account_id,
        coalesce(usage_license_key = crm_license_key, false) AS match_license_key,
        score AS match_fuzzy_ratio {extra}
    FROM stacked)"""


def usage_contacts(eligible_usage: str = ELIGIBLE_USAGE) -> str:
    """Build a subquery of distinct eligible usage contacts."""
    return f"""(
        SELECT DISTINCT account_id AS usage_account_id, company_name AS usage_company_name,
            contact_name AS usage_contact_name, contact_email AS usage_contact_email,
            status AS usage_status, user_role AS usage_user_role
        FROM {eligible_usage})"""


def crm_contacts(crm: str = "crm_export") -> str:
    """Build a subquery of distinct CRM contacts."""
    return f"""(
        SELECT DISTINCT account_id AS crm_account_id, company_name AS crm_company_name,
            contact_first_name AS crm_contact_first_name, contact_last_name AS crm_contact_last_name,
            contact_email AS crm_contact_email
        FROM {crm})"""


def contacts(crm: str = "crm_export") -> str:
    """Build a subquery for the Contacts result."""
    return f"(FROM {usage_contacts()} LEFT JOIN {crm_contacts(crm)} ON usage_contact_email = crm_contact_email)"
