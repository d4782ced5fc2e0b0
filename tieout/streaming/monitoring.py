"""Streaming jobs that monitor incoming usage against a static CRM snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.operators.skew import with_exists_flag
from tieout.scratch import stage
from tieout.sources.layouts import CRM, USAGE_LAYOUT
from tieout.sources.results import Merge, Result
from tieout.streaming.runner import start_update_query

DAYS_TABLE = "Days"
LICENSES_TABLE = "Licenses"
# A license with this status (exact match) raises an alert if it is missing from the CRM.
ACTIVE_STATUS = "Active"

_DAILY_COUNT_EXPRS = {
    "usage_rows": "count",
    "by_id": "if(known_account_id, count, 0)",
    "by_license": "if(known_license_key and not known_account_id, count, 0)",
    "unlinked": "if(known_license_key or known_account_id, 0, count)",
}


def track_daily_match_rate(
    usage_df: DataFrame, crm_df: DataFrame, result: Result, interval: str | None = None
) -> StreamingQuery:
    """Maintain the Days table: usage row counts per UTC day, split by CRM match (account ID, license key or none).

    Late-arriving rows are added to the stored counts for their event date, no matter how late they are.
    """
    join_keys = ["account_id", "license_key"]
    crm_keys_df = stage(CRM.conform(crm_df).select(*join_keys).distinct(), "crm-keys")
    # Derive the date from epoch days, because a cast to date would depend on the session time zone.
    day_expr = "date_from_unix_date(int(floor(unix_seconds(recorded_at) / 86400))) as usage_day"
    events_df = (
        USAGE_LAYOUT.conform(usage_df, "recorded_at")
        .filter("recorded_at is not null")
        .selectExpr(day_expr, *join_keys)
    )

    def build_updates(batch_df: DataFrame) -> dict[str, Merge]:
        key_counts_df = batch_df.groupBy("usage_day", *join_keys).count()
        for key in join_keys:
            key_counts_df = with_exists_flag(
                key_counts_df, crm_keys_df, key, f"known_{key}"
            )
        count_exprs = (f"{sql} as {name}" for name, sql in _DAILY_COUNT_EXPRS.items())
        counts_df = key_counts_df.selectExpr(
            "usage_day", *count_exprs, "true as arrived"
        )
        if DAYS_TABLE in result.names:
            counts_df = counts_df.union(
                result.read(DAYS_TABLE).selectExpr(
                    "usage_day", *_DAILY_COUNT_EXPRS, "false"
                )
            )
        daily_df = (
            counts_df.groupBy("usage_day")
            .agg(
                *(F.sum(name).alias(name) for name in _DAILY_COUNT_EXPRS),
                F.bool_or("arrived").alias("arrived"),
            )
            .filter("arrived")
            .selectExpr(
                "usage_day",
                *_DAILY_COUNT_EXPRS,
                "(by_id + by_license) / usage_rows as match_rate",
            )
        )
        return {DAYS_TABLE: Merge(daily_df, ["usage_day"])}

    return start_update_query(
        events_df,
        result,
        build_updates,
        output_mode="append",
        interval=interval,
        staged=True,
    )


def track_license_status(
    usage_df: DataFrame, crm_df: DataFrame, result: Result, interval: str | None = None
) -> StreamingQuery:
    """Upsert each license's latest status into the Licenses table, setting ``alert`` if active and not in the CRM.

    Records are ordered by ``recorded_at``, then ``row_id``, so a late-arriving row never overwrites a newer one.
    """
    crm_licenses_df = stage(
        CRM.conform(crm_df).select("license_key").distinct(), "crm-licenses"
    )
    latest_df = (
        USAGE_LAYOUT.conform(usage_df, "recorded_at", "row_id")
        .dropna(subset=["license_key", "recorded_at"])
        .groupBy("license_key")
        .agg(
            F.max(F.struct("recorded_at", "row_id", "status", "company_name")).alias(
                "latest"
            )
        )
        .select(
            "license_key", "latest.status", "latest.company_name", "latest.recorded_at"
        )
    )

    def build_updates(batch_df: DataFrame) -> dict[str, Merge]:
        flagged_df = with_exists_flag(batch_df, crm_licenses_df, "license_key", "known")
        alert = F.col("status").eqNullSafe(ACTIVE_STATUS) & ~F.col("known")
        return {
            LICENSES_TABLE: Merge(
                flagged_df.select(*batch_df.columns, alert.alias("alert")),
                ["license_key"],
            )
        }

    return start_update_query(
        latest_df,
        result,
        build_updates,
        output_mode="update",
        interval=interval,
        staged=True,
    )
