"""End-to-end reconciliation: build the Accounts and Contacts tables from the usage, role and CRM exports."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.concurrency import run_concurrently
from tieout.functions.similarity import DEFAULT_THRESHOLD, validate_threshold
from tieout.operators.name_index import NameIndex
from tieout.operators.ranking import with_row_index
from tieout.operators.shaping import prefix_columns
from tieout.operators.tallies import (
    stage_with_key_stats,
    propagate_key_stats,
    get_key_stats,
)
from tieout.plans import accounts, contacts
from tieout.plans.eligibility import eligible_usage
from tieout.scratch import stage_if_large, temporary_stages
from tieout.sources.layouts import LAYOUTS, USAGE_LAYOUT, Layout
from tieout.sources.results import Result
from tieout.sources.workbooks import Intake

ACCOUNTS_TABLE = "Accounts"
CONTACTS_TABLE = "Contacts"
STAGE_TABLE = "Result"
QUARANTINE_TABLE = "Quarantine"

_log = logging.getLogger(__name__)


@temporary_stages()
def reconcile(
    usage: DataFrame,
    roles: DataFrame,
    crm: DataFrame,
    location: str,
    threshold: int = DEFAULT_THRESHOLD,
    file_format: str = "parquet",
    *,
    index: NameIndex | None = None,
) -> Result:
    """Reconcile accounts and contacts and save both tables, each with a ``row_index``, at ``location``.

    An invalid threshold or a missing required column raises before anything is saved. Both tables replace the
    previous result atomically, so the job is safe to rerun after an interruption. Runs that share an ``index``
    index each CRM name only once.
    """
    tables = build_reconciled_tables(usage, roles, crm, threshold, index=index)
    return Result(usage.sparkSession, location).save(tables, file_format=file_format)


def build_reconciled_tables(
    usage: DataFrame,
    roles: DataFrame,
    crm: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    *,
    within: Sequence[str] = (),
    index: NameIndex | None = None,
    number: Callable[[DataFrame], DataFrame] = with_row_index,
) -> dict[str, DataFrame]:
    """Build the Accounts and Contacts tables concurrently, applying the row-numbering function ``number`` to each.

    Usage is joined to roles once and staged for both tables to read. Join key statistics are collected while that data
    and the CRM accounts and contacts are written, so downstream joins need no extra Spark jobs to detect hot keys.
    """
    validate_threshold(threshold)
    spark = usage.sparkSession
    join_keys = [
        *accounts.rule_join_keys("usage", within),
        contacts.email_join_key("usage", within),
    ]
    usage_rows = eligible_usage(usage, roles, within=within).toDF(
        *prefix_columns("usage", [*USAGE_LAYOUT.columns, "user_role"]), *within
    )
    eligible, crm_accounts, crm_contacts = staged_inputs = run_concurrently(
        spark,
        lambda: stage_with_key_stats(usage_rows, "eligible", *join_keys),
        lambda: accounts.crm_accounts(crm, within),
        lambda: contacts.stage_crm_contacts(crm, within),
    )
    _log.info(
        "matching %d eligible rows to %d accounts and %d contacts",
        *(get_key_stats(df).rows for df in staged_inputs),
    )

    def select_distinct(columns: Sequence[str], label: str) -> DataFrame:
        return propagate_key_stats(
            eligible,
            stage_if_large(eligible.select(*columns, *within).distinct(), label),
        )

    def match_accounts() -> DataFrame:
        usage_accounts = select_distinct(accounts.USAGE_ACCOUNT_COLUMNS, "accounts")
        return number(
            accounts.match_accounts(
                usage_accounts, crm_accounts, threshold, within, index
            )
        )

    def match_contacts() -> DataFrame:
        return number(
            contacts.match_contacts(
                select_distinct(contacts.USAGE_CONTACT_COLUMNS, "contacts"),
                crm_contacts,
                within,
            )
        )

    return dict(
        zip(
            (ACCOUNTS_TABLE, CONTACTS_TABLE),
            run_concurrently(spark, match_accounts, match_contacts),
        )
    )


@temporary_stages()
def reconcile_workbooks(
    usage_files: DataFrame,
    role_files: DataFrame,
    crm_files: DataFrame,
    location: str,
    threshold: int = DEFAULT_THRESHOLD,
    file_format: str = "parquet",
    *,
    layouts: tuple[Layout, Layout, Layout] = LAYOUTS,
    index: NameIndex | None = None,
) -> Result:
    """Run :func:`reconcile` on three DataFrames of workbooks, each with ``file_id`` and ``content`` columns.

    Valid files of each export kind are combined into one input, ordered by ``file_id`` and sheet row. Invalid files
    are quarantined at ``<location>/_intake`` with the rejection reason.
    """
    validate_threshold(threshold)
    usage_files, role_files, crm_files = (
        files.select("file_id", F.lit(layout.kind).alias("export_kind"), "content")
        for files, layout in zip((usage_files, role_files, crm_files), layouts)
    )
    intake = Intake.of(usage_files.union(role_files).union(crm_files), layouts)
    quarantine_files(intake.unusable(), f"{location}/_intake")
    usage, roles, crm = map(intake.rows, layouts)
    crm = crm.withColumn("row_id", F.struct("file_id", "sheet_row"))
    return reconcile(usage, roles, crm, location, threshold, file_format, index=index)


def quarantine_files(invalid_files: DataFrame, location: str) -> Result:
    """Save invalid files to the Quarantine table, and log a warning if there are any."""
    result = Result(invalid_files.sparkSession, location).save(
        {QUARANTINE_TABLE: invalid_files}
    )
    if count := result.read(QUARANTINE_TABLE).count():
        _log.warning(
            "%d workbooks were unusable; the reasons are in %s",
            count,
            result.path(QUARANTINE_TABLE),
        )
    return result


def distinct_in_source_order(export: DataFrame, layout: Layout) -> DataFrame:
    """Select and deduplicate an export's required columns, adding a ``row_index`` ordered by lowest ``row_id``."""
    deduplicated = (
        layout.conform(export, "row_id")
        .groupBy(*layout.columns)
        .agg(F.min("row_id").alias("row_id"))
    )
    return with_row_index(deduplicated, ["row_id"]).drop("row_id")


def save_stage(df: DataFrame, location: str, file_format: str = "parquet") -> DataFrame:
    """Save the output of a pipeline stage as the Result table, overwriting any previous one, and read it back."""
    return (
        Result(df.sparkSession, location)
        .save({STAGE_TABLE: df}, file_format=file_format)
        .read(STAGE_TABLE)
    )
