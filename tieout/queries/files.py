"""Ingestion and export queries for workbooks, CSV files and saved results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.concurrency import run_concurrently
from tieout.operators.shaping import column_widths
from tieout.plans import eligibility
from tieout.plans.reconciliation import (
    ACCOUNTS_TABLE,
    CONTACTS_TABLE,
    STAGE_TABLE,
    distinct_in_source_order,
    quarantine_files,
    save_stage,
)
from tieout.queries import sql_parts as sql
from tieout.queries.reconciliation import reconcile_accounts, reconcile_contacts
from tieout.scratch import new_scratch_location, stage_concurrently
from tieout.sources.exports import ExportDirectory
from tieout.sources.layouts import CRM, ROLES_LAYOUT, USAGE_LAYOUT, Layout
from tieout.sources.results import Result
from tieout.sources.workbooks import Intake


def validate_workbooks(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return each upload's validation status. Invalid files are saved with their content in the Quarantine table."""
    intake = Intake.of(ExportDirectory(spark, folder).workbooks)
    quarantine_files(
        intake.unusable(), location or new_scratch_location(spark, "intake")
    )
    return intake.verdicts().select(
        "file_id", "export_kind", "verdict", "missing_headers"
    )


def load_usage_workbooks(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load the distinct rows of all usage workbooks. Invalid files are quarantined at ``location``."""
    return (
        _ingest_workbooks(spark, folder, USAGE_LAYOUT, location)
        .rows(USAGE_LAYOUT)
        .select(*USAGE_LAYOUT.columns)
        .distinct()
    )


def load_role_workbooks(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load the eligible licenses and roles from all role workbooks."""
    return eligibility.kept_roles(
        _ingest_workbooks(spark, folder, ROLES_LAYOUT, location).rows(ROLES_LAYOUT)
    )


def load_crm_workbooks(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load the distinct rows of all CRM workbooks, each with the file and row of its first occurrence."""
    return _ingest_workbooks(spark, folder, CRM, location).distinct_rows(CRM)


def save_crm_stage(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Save the CRM export's required columns as the Result table, deduplicated and numbered in source order."""
    deduplicated = distinct_in_source_order(ExportDirectory(spark, folder).crm, CRM)
    return save_stage(deduplicated, location or new_scratch_location(spark, "crm"))


SAVE_CRM_STAGE_SQL = f"""
SELECT row_number() OVER (ORDER BY min(row_id)) - 1 AS row_index, {sql.CRM_COLUMNS}
FROM crm_export GROUP BY {sql.CRM_COLUMNS}
"""


def replace_result_table(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Save the inputs, refresh the result in each write mode (keep or drop other tables), and list the final tables."""
    exports = ExportDirectory(spark, folder)
    location = location or new_scratch_location(spark, "refreshed")
    roles, usage = stage_concurrently(
        roles=ROLES_LAYOUT.conform(exports.roles).distinct(),
        usage=USAGE_LAYOUT.conform(exports.usage).distinct(),
    )
    updated_tables = {
        STAGE_TABLE: eligibility.eligible_usage(usage, roles),
        "Roles": roles.filter(eligibility.is_eligible_role()),
    }

    def refresh(mode: str) -> DataFrame:
        Result(spark, f"{location}/{mode}").save({"Roles": roles, "Usage": usage})
        result = Result(spark, f"{location}/{mode}").save(
            updated_tables, keep_others=mode == "keep_others"
        )
        table_summaries = (
            result.read(name).agg(
                F.lit(mode), F.lit(name), F.lit(position), F.count("*")
            )
            for position, name in enumerate(result.names)
        )
        return reduce(DataFrame.union, table_summaries).toDF(
            "write_mode", "table_name", "table_position", "row_count"
        )

    keep_others_summary, replace_all_summary = run_concurrently(
        spark, lambda: refresh("keep_others"), lambda: refresh("replace_all")
    )
    return keep_others_summary.union(replace_all_summary)


REPLACE_RESULT_TABLE_SQL = f"""
SELECT write_mode, table_name, table_position, row_count
FROM (VALUES ('keep_others', 'Roles', 0), ('keep_others', 'Usage', 1), ('keep_others', 'Result', 2),
             ('replace_all', 'Result', 0), ('replace_all', 'Roles', 1)) listed(write_mode, table_name, table_position)
JOIN (SELECT 'Roles' AS table_name, count(*) AS row_count FROM {sql.ELIGIBLE_ROLES}
      UNION ALL SELECT 'Usage', count(*) FROM (SELECT DISTINCT {sql.USAGE_COLUMNS} FROM usage_export)
      UNION ALL SELECT 'Result', count(*) FROM {sql.ELIGIBLE_USAGE}) USING (table_name)
"""


def export_result_workbooks(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the Contacts result as a folder of workbooks and read it back."""
    return _round_trip_workbooks(
        reconcile_contacts(spark, folder), CONTACTS_TABLE, location
    )


def export_account_workbooks(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the Accounts result as a folder of workbooks and read it back."""
    return _round_trip_workbooks(
        reconcile_accounts(spark, folder), ACCOUNTS_TABLE, location
    )


def export_flat_text(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Flatten the usage export's nested columns, write them as CSV and read them back."""
    usage = ExportDirectory(spark, folder).usage.selectExpr(
        "row_id",
        "company_name",
        "storage_gb",
        "devices as devices_text",
        "array_distinct(array_compact(settings.name)) as settings_text",
        "agent",
    )
    return save_stage(
        usage, location or new_scratch_location(spark, "flat-text"), "csv"
    )


EXPORT_FLAT_TEXT_SQL = """
SELECT row_id, nullif(company_name, '') AS company_name, if(isnan(storage_gb), NULL, storage_gb) AS storage_gb,
    nullif(array_to_string(list_transform(devices, lambda item: coalesce(item, 'None')), ', '), '') AS devices_text,
    nullif(array_to_string(first_keys, ', '), '') AS settings_text,
    nullif(agent.channel, '') AS agent_channel, agent.build AS agent_build
FROM (
    SELECT *, list_transform(settings, lambda entry: entry.name) AS keys,
        list_filter(keys, lambda key, place: key IS NOT NULL AND list_position(keys, key) = place) AS first_keys
    FROM usage_export)
"""


def column_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum text length and display width of each string column in the CRM export."""
    return column_widths(CRM.conform(ExportDirectory(spark, folder).crm, "notes"))


COLUMN_WIDTH_PROFILE_SQL = f"""
WITH cells AS (FROM crm_export UNPIVOT INCLUDE NULLS (text FOR column_name IN ({sql.CRM_COLUMNS}, notes))),
texts AS (
    SELECT column_name, text FROM cells UNION ALL SELECT name, name FROM unnest({[*CRM.columns, "notes"]}) t(name))
SELECT column_name, max(length(text))::INT AS longest_text,
    max(list_max(list_transform(string_split(text, chr(10)), lambda line: length(line))))::INT AS longest_line,
    least(greatest(1.1::DOUBLE * longest_text + 2.5, 10), 50) AS width,
    least(greatest(1.1::DOUBLE * longest_line + 2.5, 10), 50) AS wrapped_width
FROM texts GROUP BY column_name
"""


def _round_trip_workbooks(df: DataFrame, name: str, location: str | None) -> DataFrame:
    spark = df.sparkSession
    result = Result(spark, location or new_scratch_location(spark, "workbooks")).save(
        {name: df}, file_format="xlsx"
    )
    return result.read(name).select(*df.columns, "row_index", "file_name")


def _ingest_workbooks(
    spark: SparkSession, folder: str, layout: Layout, location: str | None
) -> Intake:
    uploads = ExportDirectory(spark, folder).workbooks.filter(
        F.col("export_kind") == layout.kind
    )
    intake = Intake.of(uploads.select("file_id", "export_kind", "content"))
    quarantine_files(
        intake.unusable(), location or new_scratch_location(spark, "intake")
    )
    return intake
