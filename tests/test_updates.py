"""Tests for incremental updates to stored results and for streaming query restarts."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import create_string_df
from tieout.operators import skew
from tieout.operators.name_index import NameIndex
from tieout.plans import incremental, key_repair
from tieout.plans.accounts import USAGE_ACCOUNT_COLUMNS
from tieout.plans.incremental import (
    CRM_TABLE,
    read_current_crm,
    init_crm_table,
    plan_table_merges,
    take_in_changes,
)
from tieout.plans.reconciliation import (
    ACCOUNTS_TABLE,
    CONTACTS_TABLE,
    QUARANTINE_TABLE,
    reconcile,
)
from tieout.queries import changes, reconciliation, streams
from tieout.scratch import stage
from tieout.sources.exports import ExportDirectory
from tieout.sources.layouts import ROLES_LAYOUT, USAGE_LAYOUT
from tieout.sources.results import Result
from tieout.sources.workbooks import Intake
from tieout.streaming import intake, matching


def run_with_injected_failures(query, spark, folder, location, monkeypatch):
    """Run ``query``, failing once before a batch is committed and once after, and restarting it each time."""
    original_update = Result.update
    pending_failures = [(1, "before"), (1, "after")]

    def maybe_fail(failure_point):
        if pending_failures[:1] == [failure_point]:
            pending_failures.pop(0)
            raise RuntimeError("stopped by the test")

    def flaky_update(result, tables, batch_id=None):
        maybe_fail((batch_id, "before"))
        original_update(result, tables, batch_id)
        maybe_fail((batch_id, "after"))

    monkeypatch.setattr(Result, "update", flaky_update)
    while pending_failures:
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            query(spark, folder, str(location))
    return query(spark, folder, str(location))


@pytest.mark.parametrize(
    "name",
    [
        "stream_distinct_usage",
        "stream_eligible_usage",
        "stream_daily_match_rate",
        "stream_reconcile_accounts",
        "stream_reconcile_contacts",
        "stream_crm_changes_to_contacts",
        "stream_license_status",
    ],
)
def test_restarted_stream_writes_rows_exactly_once(
    spark, awkward_exports, tmp_path, monkeypatch, name
):
    df = run_with_injected_failures(
        getattr(streams, name), spark, awkward_exports, tmp_path, monkeypatch
    )
    assert_matches_sql(df, getattr(streams, f"{name.upper()}_SQL"), awkward_exports)


def test_streaming_workbook_ingestion_matches_batch(
    spark, awkward_exports, tmp_path, monkeypatch
):
    df = run_with_injected_failures(
        streams.stream_workbook_intake, spark, awkward_exports, tmp_path, monkeypatch
    )
    uploads = ExportDirectory(spark, awkward_exports).workbooks
    batch_records = (
        Intake.of(uploads)
        .rows(USAGE_LAYOUT)
        .join(uploads, "file_id")
        .select(*USAGE_LAYOUT.columns, "uploaded_at")
        .collect()
    )
    expected = [
        (
            *row,
            file_count,
            min(record.uploaded_at for record in batch_records if record[:-1] == row),
        )
        for row, file_count in Counter(record[:-1] for record in batch_records).items()
    ]
    assert_same_rows(df, expected)
    assert_same_rows(
        Result(spark, tmp_path).read(QUARANTINE_TABLE).select("file_id", "verdict"),
        [(6, "unreadable")],
    )


def test_running_stream_ingests_new_files_and_preserves_session_conf(
    spark, awkward_exports, tmp_path
):
    usage = ExportDirectory(spark, awkward_exports).usage
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    original_conf = spark.conf.getAll
    usage_stream = spark.readStream.schema(usage.schema).parquet(str(input_dir))
    query = intake.deduplicate_usage(
        usage_stream, Result(spark, tmp_path / "result"), interval="100 milliseconds"
    )
    try:
        for remainder in (0, 1):
            usage.filter(usage.row_id % 2 == remainder).write.mode("append").parquet(
                str(input_dir)
            )
            query.processAllAvailable()
        assert (
            "rocksdbGetCount"
            in query.recentProgress[-1].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    df = Result(spark, tmp_path / "result").read(intake.ROWS_TABLE)
    assert_matches_sql(df, streams.STREAM_DISTINCT_USAGE_SQL, awkward_exports)
    assert spark.conf.getAll == original_conf


def test_account_stream_indexes_crm_names_once(spark, awkward_exports, monkeypatch):
    original_covering = NameIndex.covering
    added_counts = []

    def spy_covering(index, *args):
        stored_index = original_covering(index, *args)
        added_counts.append(index.added)
        return stored_index

    monkeypatch.setattr(NameIndex, "covering", spy_covering)
    streams.stream_reconcile_accounts(spark, awkward_exports)
    assert added_counts[0] > 0 and added_counts == added_counts[:1] * 3


def test_salts_license_key_that_becomes_skewed_in_last_batch(
    spark, as_if_large, tmp_path, monkeypatch
):
    original_assign_cells = skew.assign_cells
    salted_keys = set()

    def spy_assign_cells(left, right, on, grids):
        salted_keys.update(row[:2] for row in grids.collect())
        return original_assign_cells(left, right, on, grids)

    def append_to_stream(name, rows, layout):
        df = create_string_df(spark, rows, layout.columns)
        df.write.mode("append").parquet(str(tmp_path / name))
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / name))

    monkeypatch.setattr(skew, "assign_cells", spy_assign_cells)
    roles = append_to_stream("roles", [("K", "Admin")], ROLES_LAYOUT)
    result = Result(spark, tmp_path / "result")
    for account_ids, expected in ((range(1), set()), (range(1, 41), {("K", 10)})):
        usage = append_to_stream(
            "usage",
            [
                (str(account_id), None, None, None, "K", None)
                for account_id in account_ids
            ],
            USAGE_LAYOUT,
        )
        matching.append_eligible_usage(usage, roles, result).awaitTermination()
        assert salted_keys == expected
    assert result.read(matching.ELIGIBLE_TABLE).count() == 41


def test_incremental_update_matches_full_recompute_with_contiguous_row_index(
    spark, awkward_exports, tmp_path
):
    exports = ExportDirectory(spark, awkward_exports)
    result = reconcile(exports.usage, exports.roles, exports.crm, str(tmp_path))
    take_in_changes(
        result.save({CRM_TABLE: init_crm_table(exports.crm)}, keep_others=True),
        exports.crm_changes,
    )
    reference_sql = {
        ACCOUNTS_TABLE: changes.INCREMENTAL_RECONCILE_ACCOUNTS_SQL,
        CONTACTS_TABLE: streams.STREAM_CRM_CHANGES_TO_CONTACTS_SQL,
    }
    for name, sql in reference_sql.items():
        df = spark.read.parquet(str(tmp_path / name))
        assert_matches_sql(df.drop("row_index"), sql, awkward_exports)
        assert_same_rows(df.select("row_index"), zip(range(df.count())))


def test_late_arriving_changes_do_not_overwrite_newer_ones(
    spark, awkward_exports, tmp_path
):
    exports = ExportDirectory(spark, awkward_exports)
    result = Result(spark, tmp_path).save({CRM_TABLE: init_crm_table(exports.crm)})
    latest_changes = exports.crm_changes.orderBy(
        "changed_at", "change_id", ascending=False
    ).limit(30)
    for batch_df in (
        latest_changes,
        exports.crm_changes.subtract(latest_changes),
        latest_changes,
    ):
        take_in_changes(result, batch_df)
    assert_matches_sql(
        read_current_crm(result), changes.APPLY_CRM_CHANGES_SQL, awkward_exports
    )


def test_changes_rematch_subset_of_accounts_and_are_idempotent(
    spark, exports, tmp_path, monkeypatch
):
    original_match_accounts = incremental.match_accounts
    rematched_counts = []
    indexes = []

    def spy_match_accounts(accounts, *args, index):
        rematched_counts.append(accounts.count())
        indexes.append(index)
        return original_match_accounts(accounts, *args, index=index)

    monkeypatch.setattr(incremental, "match_accounts", spy_match_accounts)
    accounts = changes.incremental_reconcile_accounts(spark, exports, str(tmp_path))
    assert_matches_sql(accounts, changes.INCREMENTAL_RECONCILE_ACCOUNTS_SQL, exports)
    assert (
        0
        < rematched_counts[0]
        < 0.7 * accounts.select(*USAGE_ACCOUNT_COLUMNS).distinct().count()
    )

    replay_merges = plan_table_merges(
        Result(spark, tmp_path), ExportDirectory(spark, exports).crm_changes
    )
    assert (
        replay_merges[CRM_TABLE].rows.isEmpty()
        and replay_merges[ACCOUNTS_TABLE].rows.isEmpty()
    )
    assert indexes[0].added > 0 == indexes[1].added


def test_backfill_updates_only_account_ids_and_is_idempotent(
    spark, awkward_exports, tmp_path
):
    usage = ExportDirectory(spark, awkward_exports).usage
    result = key_repair.store_usage(usage, Result(spark, tmp_path))
    corrections = key_repair.find_id_corrections(
        reconciliation.reconcile_accounts(spark, awkward_exports)
    )
    first_run_df = stage(
        key_repair.backfill_account_ids(result, corrections).read(
            key_repair.USAGE_TABLE
        ),
        "once",
    )
    second_run_df = key_repair.backfill_account_ids(result, corrections).read(
        key_repair.USAGE_TABLE
    )
    assert not first_run_df.filter("not account_id <=> previous_account_id").isEmpty()
    assert first_run_df.exceptAll(second_run_df).isEmpty()
    assert (
        usage.drop("account_id")
        .exceptAll(second_run_df.drop("account_id", "previous_account_id"))
        .isEmpty()
    )
