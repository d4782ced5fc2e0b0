"""Streaming jobs run on stored exports. Each replays its input in micro-batches and returns the final state."""

from pyspark.sql import DataFrame, SparkSession

from tieout.plans.contacts import reconcile_contacts
from tieout.plans.incremental import CRM_TABLE, init_crm_table
from tieout.plans.reconciliation import ACCOUNTS_TABLE, CONTACTS_TABLE
from tieout.queries import sql_parts as sql
from tieout.scratch import new_scratch_location
from tieout.sources.exports import ExportDirectory
from tieout.sources.layouts import ROLES_LAYOUT, USAGE_LAYOUT
from tieout.sources.results import Result
from tieout.streaming import intake, matching, monitoring
from tieout.streaming.runner import replay_as_stream


def stream_workbook_intake(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Ingest usage workbooks as they are uploaded and return their distinct rows."""
    exports, result = _open(spark, folder, location)
    intake.ingest_workbooks(
        replay_as_stream(exports.workbooks, result, "uploads"), result
    ).awaitTermination()
    return result.compact().read(intake.ROWS_TABLE)


def stream_distinct_usage(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Deduplicate the usage stream, tracking each row's occurrence count and first and last seen timestamps."""
    exports, result = _open(spark, folder, location)
    usage_stream = replay_as_stream(
        USAGE_LAYOUT.conform(exports.usage, "recorded_at"), result, "usage"
    )
    intake.deduplicate_usage(usage_stream, result).awaitTermination()
    return result.compact().read(intake.ROWS_TABLE)


STREAM_DISTINCT_USAGE_SQL = f"""
SELECT {sql.USAGE_COLUMNS}, count(*) AS sightings, min(recorded_at) AS first_seen, max(recorded_at) AS last_seen
FROM usage_export GROUP BY ALL
"""


def stream_eligible_usage(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Compute eligible usage with a stream-stream join of usage and roles."""
    exports, result = _open(spark, folder, location)
    usage_stream = replay_as_stream(
        USAGE_LAYOUT.conform(exports.usage), result, "usage"
    )
    roles_stream = replay_as_stream(
        ROLES_LAYOUT.conform(exports.roles), result, "roles"
    )
    matching.append_eligible_usage(
        usage_stream, roles_stream, result
    ).awaitTermination()
    return result.read(matching.ELIGIBLE_TABLE)


STREAM_ELIGIBLE_USAGE_SQL = f"SELECT * FROM {sql.ELIGIBLE_USAGE}"


def stream_reconcile_accounts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Build the Accounts result incrementally as new usage accounts arrive."""
    exports, result = _open(spark, folder, location)
    usage_stream = replay_as_stream(
        USAGE_LAYOUT.conform(exports.usage), result, "usage"
    )
    matching.append_matched_accounts(
        usage_stream, exports.roles, exports.crm, result
    ).awaitTermination()
    return result.read(ACCOUNTS_TABLE)


STREAM_RECONCILE_ACCOUNTS_SQL = f"SELECT * FROM {sql.accounts()}"


def stream_reconcile_contacts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Build the Contacts result incrementally as new usage contacts arrive."""
    exports, result = _open(spark, folder, location)
    usage_stream = replay_as_stream(
        USAGE_LAYOUT.conform(exports.usage), result, "usage"
    )
    matching.append_matched_contacts(
        usage_stream, exports.roles, exports.crm, result
    ).awaitTermination()
    return result.read(CONTACTS_TABLE)


STREAM_RECONCILE_CONTACTS_SQL = f"SELECT * FROM {sql.contacts()}"


def stream_crm_changes_to_contacts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Keep the Contacts result up to date by applying a CRM change data capture (CDC) stream."""
    exports, result = _open(spark, folder, location)
    if not result.names:
        initial_contacts_df = reconcile_contacts(
            exports.usage, exports.roles, exports.crm
        )
        result.save(
            {
                CRM_TABLE: init_crm_table(exports.crm),
                CONTACTS_TABLE: initial_contacts_df,
            }
        )
    matching.apply_crm_changes(
        replay_as_stream(exports.crm_changes, result, "changes"), result
    ).awaitTermination()
    return result.compact().read(CONTACTS_TABLE)


STREAM_CRM_CHANGES_TO_CONTACTS_SQL = f"SELECT * FROM {sql.contacts(sql.CHANGED_CRM)}"


def stream_daily_match_rate(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Track the daily share of incoming usage rows that match the CRM by account ID or license key."""
    exports, result = _open(spark, folder, location)
    usage_stream = replay_as_stream(
        USAGE_LAYOUT.conform(exports.usage, "recorded_at"), result, "usage"
    )
    monitoring.track_daily_match_rate(
        usage_stream, exports.crm, result
    ).awaitTermination()
    return result.compact().read(monitoring.DAYS_TABLE)


STREAM_DAILY_MATCH_RATE_SQL = """
SELECT make_timestamp(epoch_us(recorded_at))::DATE AS usage_day, count(*) AS usage_rows,
    count(*) FILTER (link = 'id') AS by_id, count(*) FILTER (link = 'license') AS by_license,
    count(*) - count(link) AS unlinked, count(link) / count(*) AS match_rate
FROM (
    SELECT recorded_at,
        CASE WHEN account_id IN (SELECT account_id FROM crm_export) THEN 'id'
            WHEN license_key IN (SELECT license_key FROM crm_export) THEN 'license' END AS link
    FROM usage_export WHERE recorded_at IS NOT NULL)
GROUP BY ALL
"""


def stream_license_status(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Track the latest status of each license, flagging active licenses that are missing from the CRM."""
    exports, result = _open(spark, folder, location)
    usage_stream = replay_as_stream(
        USAGE_LAYOUT.conform(exports.usage, "recorded_at", "row_id"), result, "usage"
    )
    monitoring.track_license_status(
        usage_stream, exports.crm, result
    ).awaitTermination()
    return result.compact().read(monitoring.LICENSES_TABLE)


STREAM_LICENSE_STATUS_SQL = """
SELECT license_key, status, company_name, recorded_at,
    status IS NOT DISTINCT FROM 'Active' AND NOT EXISTS (FROM crm_export c WHERE c.license_key = u.license_key) AS alert
FROM usage_export u WHERE license_key IS NOT NULL AND recorded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY license_key ORDER BY recorded_at DESC, row_id DESC) = 1
"""


def _open(
    spark: SparkSession, folder: str, location: str | None
) -> tuple[ExportDirectory, Result]:
    return ExportDirectory(spark, folder), Result(
        spark, location or new_scratch_location(spark, "stream")
    )
