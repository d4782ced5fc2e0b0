"""Streaming reconciliation jobs. Once a job has caught up, its output table equals that of the batch job.

Streaming state is only used to deduplicate on entire rows, so no license becomes a hot key in the state store. Joins
run per micro-batch using that batch's key counts, so skew is handled whenever a key becomes hot. Tables that later
batches look up are appended in key order; see :mod:`~tieout.streaming.history`.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.similarity import DEFAULT_THRESHOLD, validate_threshold
from tieout.operators.skew import lookup_join
from tieout.operators.tallies import stage_with_key_stats
from tieout.plans import accounts, contacts
from tieout.plans.eligibility import is_eligible_role, kept_roles
from tieout.plans.incremental import plan_table_merges, get_name_index
from tieout.plans.reconciliation import ACCOUNTS_TABLE, CONTACTS_TABLE
from tieout.scratch import stage, stage_if_large
from tieout.sizing import fits_broadcast
from tieout.sources.layouts import ROLES_LAYOUT, USAGE_LAYOUT
from tieout.sources.results import Append, Result
from tieout.streaming.history import cluster_by_key, prune_by_batch_keys, find_new_rows
from tieout.streaming.runner import start_update_query

ELIGIBLE_TABLE = "Eligible"
SEEN_TABLE = "Seen"


def append_eligible_usage(
    usage_df: DataFrame,
    roles_df: DataFrame,
    result: Result,
    interval: str | None = None,
) -> StreamingQuery:
    """Join the usage and role streams into the Eligible table, appending each row once regardless of arrival order.

    The Seen table stores the distinct usage rows and eligible roles received so far. Only role rows have a non-null
    ``user_role``.
    """
    eligible_roles_df = ROLES_LAYOUT.conform(roles_df).filter(is_eligible_role())
    combined_df = (
        USAGE_LAYOUT.conform(usage_df)
        .unionByName(eligible_roles_df, allowMissingColumns=True)
        .filter("license_key is not null")
    )

    def join_usage_to_roles(
        usage_source_df: DataFrame, roles_source_df: DataFrame
    ) -> DataFrame:
        role_rows_df = roles_source_df.filter("user_role is not null").select(
            *ROLES_LAYOUT.columns
        )
        return lookup_join(
            usage_source_df.filter("user_role is null").drop("user_role"),
            role_rows_df,
            "license_key",
        )

    def build_updates(batch_df: DataFrame) -> dict[str, Append]:
        history_df = (
            prune_by_batch_keys(result.read(SEEN_TABLE), batch_df, "license_key")
            if SEEN_TABLE in result.names
            else batch_df.limit(0)
        )
        eligible_df = join_usage_to_roles(batch_df, history_df.union(batch_df)).union(
            join_usage_to_roles(history_df, batch_df)
        )
        return {
            ELIGIBLE_TABLE: Append(eligible_df),
            SEEN_TABLE: Append(cluster_by_key(batch_df, "license_key")),
        }

    deduped_df = _deduplicate_stream(combined_df)
    return start_update_query(
        deduped_df,
        result,
        build_updates,
        output_mode="append",
        interval=interval,
        staged=True,
    )


def append_matched_accounts(
    usage_df: DataFrame,
    roles_df: DataFrame,
    crm_df: DataFrame,
    result: Result,
    threshold: int = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Match each eligible account when it first appears in the usage stream and append it to the Accounts table."""
    validate_threshold(threshold)
    eligible_roles_df = stage(kept_roles(roles_df), "roles")
    crm_accounts_df = accounts.crm_accounts(crm_df)
    name_index = get_name_index(result)

    def build_updates(batch_df: DataFrame) -> dict[str, Append]:
        eligible_df = lookup_join(batch_df, eligible_roles_df, "license_key").toDF(
            *accounts.USAGE_ACCOUNT_COLUMNS
        )
        eligible_df = stage_with_key_stats(
            eligible_df, "accounts", *accounts.rule_join_keys("usage")
        )
        return {
            ACCOUNTS_TABLE: Append(
                accounts.match_accounts(
                    eligible_df, crm_accounts_df, threshold, index=name_index
                )
            )
        }

    new_accounts_df = _deduplicate_stream(
        USAGE_LAYOUT.conform(usage_df).select(*accounts.USAGE_GRAIN)
    )
    return start_update_query(
        new_accounts_df,
        result,
        build_updates,
        output_mode="append",
        interval=interval,
        staged=True,
    )


def append_matched_contacts(
    usage_df: DataFrame,
    roles_df: DataFrame,
    crm_df: DataFrame,
    result: Result,
    interval: str | None = None,
) -> StreamingQuery:
    """Match each eligible contact when it first appears in the usage stream and append it to the Contacts table.

    Different licenses can produce the same contact, so each batch is also deduplicated against the stored contacts.
    """
    eligible_roles_df = stage(kept_roles(roles_df), "roles")
    crm_contacts = contacts.stage_crm_contacts(crm_df)
    [email_key] = contacts.email_join_key("usage")

    def build_updates(batch_df: DataFrame) -> dict[str, Append]:
        eligible_df = lookup_join(batch_df, eligible_roles_df, "license_key").select(
            *contacts.USAGE_GRAIN, "user_role"
        )
        incoming_df = eligible_df.toDF(*contacts.USAGE_CONTACT_COLUMNS)
        if CONTACTS_TABLE not in result.names:
            new_contacts_df = incoming_df.distinct()
        elif fits_broadcast(batch_df):
            new_contacts_df = find_new_rows(
                stage(incoming_df, "arrivals"), result.read(CONTACTS_TABLE), email_key
            )
        else:
            new_contacts_df = find_new_rows(
                incoming_df,
                result.read(CONTACTS_TABLE),
                email_key,
                batch_df.withColumnRenamed("contact_email", email_key),
            )
        matched_df = contacts.match_contacts(
            stage_with_key_stats(new_contacts_df, "contacts", [email_key]), crm_contacts
        )
        return {
            CONTACTS_TABLE: Append(
                cluster_by_key(
                    stage_if_large(matched_df, "matched-contacts"), email_key
                )
            )
        }

    new_usage_df = _deduplicate_stream(USAGE_LAYOUT.conform(usage_df))
    return start_update_query(
        new_usage_df,
        result,
        build_updates,
        output_mode="append",
        interval=interval,
        staged=True,
    )


def apply_crm_changes(
    changes_df: DataFrame,
    result: Result,
    threshold: int = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply :func:`~tieout.plans.incremental.take_in_changes` to each micro-batch of a CRM change stream."""
    return start_update_query(
        changes_df,
        result,
        lambda batch_df: plan_table_merges(result, batch_df, threshold),
        output_mode="append",
        interval=interval,
        staged=True,
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    return _deduplicate_within_batches(stream_df).dropDuplicates()


def _deduplicate_within_batches(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch of a task.

    Streaming ``dropDuplicates`` has no map-side aggregation, so it would shuffle every copy of a row to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
