"""Incrementally update a stored CRM table, and the results derived from it, from a change feed.

The stored table records the last edit applied to each row and keeps deleted rows as tombstones. Edits may therefore
arrive late, duplicated or out of order, and applying them is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.similarity import DEFAULT_THRESHOLD
from tieout.functions.text import normalize_name
from tieout.operators.best_names import top_k_pairs
from tieout.operators.changes import latest_per_key, diff_tables, with_contiguous_index
from tieout.operators.fuzzy_join import DEFAULT_TOP_K
from tieout.operators.name_index import NameIndex
from tieout.operators.ranking import INDEX_COLUMN
from tieout.operators.sifting import prefilter_by_keys, prefiltered_join
from tieout.operators.skew import lookup_join, with_exists_flag
from tieout.plans.accounts import (
    CRM_ACCOUNT_COLUMNS,
    CRM_GRAIN,
    KEY_RULES,
    USAGE_ACCOUNT_COLUMNS,
    match_accounts,
)
from tieout.plans.contacts import (
    CRM_CONTACT_COLUMNS,
    USAGE_CONTACT_COLUMNS,
    crm_contacts,
    match_contacts,
)
from tieout.plans.reconciliation import ACCOUNTS_TABLE, CONTACTS_TABLE
from tieout.scratch import stage, stage_if_large, temporary_stages
from tieout.sources.layouts import CRM
from tieout.sources.results import Merge, Result

CRM_TABLE = "Crm"
_EDIT_ORDER = ["changed_at", "change_id"]


def init_crm_table(crm: DataFrame) -> DataFrame:
    """Convert the export to the schema of the stored Crm table, with no edits recorded yet."""
    return CRM.conform(crm, "row_id").selectExpr(
        "row_id",
        *CRM.columns,
        "timestamp(null) as changed_at",
        "bigint(null) as change_id",
        "false as removed",
    )


def read_current_crm(result: Result) -> DataFrame:
    """Read the non-deleted rows of the stored Crm table, each with the timestamp of its last edit."""
    return result.read(CRM_TABLE).filter("not removed").drop("change_id", "removed")


def get_name_index(result: Result) -> NameIndex:
    """Return the CRM name index stored alongside the tables of ``result`` and shared by all its feeds."""
    return NameIndex(result.spark, f"{result.location}/_name_index")


def apply_crm_edits(crm: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the export with ``changes`` applied, without persisting anything."""
    initial = init_crm_table(crm)
    return (
        _before_after_rows(initial, _latest_edits(initial, changes))
        .filter("after")
        .select("row_id", *CRM.columns)
    )


@temporary_stages()
def take_in_changes(
    result: Result,
    changes: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    compact: bool = True,
) -> Result:
    """Merge upserts and deletes into the Crm table, and into Accounts and Contacts if ``result`` has them.

    All tables are updated together. ``threshold`` must be the one that the stored Accounts were matched with.
    Without ``compact``, only the changed rows are written, and direct file readers see them after a later compaction.
    """
    result.update(plan_table_merges(result, changes, threshold))
    return result.compact() if compact else result


def plan_table_merges(
    result: Result, changes: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> dict[str, Merge]:
    """Build the merge that :func:`take_in_changes` applies to each table."""
    stored = result.read(CRM_TABLE)
    edits = stage(_latest_edits(stored, changes), "crm-edits")
    merges = {CRM_TABLE: Merge(edits, ["row_id"])}
    versions = _before_after_rows(stored, edits)
    if ACCOUNTS_TABLE in result.names:
        merges[ACCOUNTS_TABLE] = _rematch_accounts(
            result.read(ACCOUNTS_TABLE), versions, threshold, get_name_index(result)
        )
    if CONTACTS_TABLE in result.names:
        merges[CONTACTS_TABLE] = _rematch_contacts(
            result.read(CONTACTS_TABLE), versions
        )
    return merges


def _latest_edits(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest edit of each row in the stored schema, dropping edits no newer than the stored row."""
    edits = (
        CRM.conform(changes, "row_id", "change_type", *_EDIT_ORDER)
        .filter("change_type in ('upsert', 'delete')")
        .withColumn("removed", F.col("change_type") == "delete")
        .select(*stored.columns)
    )
    last_applied = stored.filter("changed_at is not null").select(
        "row_id", F.struct(*_EDIT_ORDER).alias("decided")
    )
    return (
        latest_per_key(edits, ["row_id"], _EDIT_ORDER)
        .join(last_applied, "row_id", "left")
        .filter(F.isnull("decided") | (F.struct(*_EDIT_ORDER) > F.col("decided")))
        .drop("decided")
    )


def _before_after_rows(stored: DataFrame, edits: DataFrame) -> DataFrame:
    """Return every row version, flagged by whether it exists ``before`` and ``after`` the edits."""
    return (
        prefiltered_join(
            stored, edits.selectExpr("row_id", "false as after"), "row_id", "left"
        )
        .withColumns({"before": F.lit(True), "after": F.isnull("after")})
        .unionByName(edits.selectExpr("*", "false as before", "true as after"))
        .filter("not removed")
    )


def _rematch_accounts(
    accounts: DataFrame, versions: DataFrame, threshold: int, index: NameIndex
) -> Merge:
    """Rematch accounts linked to a changed CRM account by the rule that matched them or a higher-priority one."""
    first_row_ids = (
        F.min(F.when(F.col(flag), F.col("row_id"))) for flag in ("before", "after")
    )
    crm = stage(
        versions.groupBy(*CRM_GRAIN)
        .agg(*first_row_ids)
        .toDF(*CRM_ACCOUNT_COLUMNS, "was", "crm_row_id"),
        "crm-accounts",
    )
    # A change in an account's row position alone can affect tie-breaking between names, but not key matches.
    changed = crm.filter("not was <=> crm_row_id")
    added_or_removed = crm.filter("was is null or crm_row_id is null")

    no_key_match = ~F.col("match_account_id") & ~F.col("match_license_key")
    flagged = accounts.withColumn(
        "form", F.when(no_key_match, normalize_name("usage_company_name"))
    )
    candidate_pairs = top_k_pairs(
        flagged,
        changed.select(normalize_name("crm_company_name").alias("form")),
        threshold,
        k=1,
    )
    flagged = with_exists_flag(
        flagged,
        _affected_names(flagged, candidate_pairs),
        {"form": "left_form"},
        "name_changed",
    )
    for key in KEY_RULES:
        flagged = with_exists_flag(
            flagged, added_or_removed, {f"usage_{key}": f"crm_{key}"}, f"{key}_changed"
        )
    is_affected = "account_id_changed or license_key_changed and not match_account_id or name_changed"
    stale = stage(
        flagged.filter(is_affected).select(*accounts.columns), "stale-accounts"
    )

    current_crm = crm.filter("crm_row_id is not null").drop("was")
    rematched = match_accounts(
        stale.select(*USAGE_ACCOUNT_COLUMNS).distinct(),
        current_crm,
        threshold,
        index=index,
    )
    return _build_merge(
        accounts, stale, rematched, [*USAGE_ACCOUNT_COLUMNS, *CRM_ACCOUNT_COLUMNS]
    )


def _affected_names(accounts: DataFrame, candidate_pairs: DataFrame) -> DataFrame:
    """Return the ``left_form`` of the ``candidate_pairs`` that score high enough to enter or have been in the top k.

    An account that already has k matches is unaffected by names scoring below its lowest match. This pruning matters
    more as the CRM grows, because more accounts have such a low-scoring name among the changed ones.
    """
    min_scores = (
        accounts.filter("form is not null")
        .groupBy(*USAGE_ACCOUNT_COLUMNS, F.col("form").alias("left_form"))
        .agg(
            F.expr(
                f"if(count(*) >= {DEFAULT_TOP_K}, min(match_fuzzy_ratio), 0) as floor"
            )
        )
        .select("left_form", "floor")
    )
    scores = min_scores.unionByName(
        candidate_pairs.select("left_form", "score"), allowMissingColumns=True
    )
    affected = (
        scores.groupBy("left_form")
        .agg(F.expr("max(score) >= min(floor) as contested"))
        .filter("contested")
    )
    return stage(affected.select("left_form"), "contested-names")


def _rematch_contacts(contacts: DataFrame, versions: DataFrame) -> Merge:
    """Rematch contacts whose email appears in the old or new version of an edited row."""
    emails = stage(
        versions.filter("before != after").select("contact_email").distinct(),
        "edited-emails",
    )
    join_keys = {"usage_contact_email": "contact_email"}
    stale = stage(
        lookup_join(
            prefilter_by_keys(contacts, emails, join_keys), emails, join_keys, "semi"
        ),
        "stale-contacts",
    )
    crm_rows = lookup_join(
        prefilter_by_keys(versions.filter("after"), emails, "contact_email"),
        emails,
        "contact_email",
        "semi",
    )
    join_inputs = stale.select(*USAGE_CONTACT_COLUMNS).distinct(), crm_contacts(
        crm_rows
    )
    rematched = match_contacts(
        *(stage_if_large(df, "edited-contacts") for df in join_inputs)
    )
    return _build_merge(
        contacts, stale, rematched, [*USAGE_CONTACT_COLUMNS, *CRM_CONTACT_COLUMNS]
    )


def _build_merge(
    stored: DataFrame, stale: DataFrame, rematched: DataFrame, key: list[str]
) -> Merge:
    changes = diff_tables(stale, rematched, key)
    return Merge(
        (
            with_contiguous_index(stored, changes, key, INDEX_COLUMN)
            if INDEX_COLUMN in stored.columns
            else changes
        ),
        key,
    )
