"""Reconciliation tests on a small synthetic dataset with hand-computed expected results."""

import csv
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tests.samples import create_df, sheet, create_string_df, build_workbook
from tieout import cli
from tieout.plans import parity
from tieout.plans.accounts import (
    crm_accounts,
    match_by_keys,
    reconcile_accounts,
    usage_accounts,
)
from tieout.plans.contacts import reconcile_contacts
from tieout.plans.offices import reconcile_offices
from tieout.plans.reconciliation import (
    ACCOUNTS_TABLE,
    CONTACTS_TABLE,
    QUARANTINE_TABLE,
    reconcile,
)
from tieout.plans.verdicts import apply_verdicts
from tieout.queries import reconciliation as queries
from tieout.scratch import get_checkpoint_folder, stage
from tieout.sources.layouts import LAYOUTS, MissingColumnsError
from tieout.sources.results import Result
from tieout.sources.xlsx_reader import read_sheet_names

USAGE_ROWS = [
    ("ID1", "ACME", "Ann Lee", "ann@a.example", "K1", "Active"),
    ("ID1", "ACME", "Ann Lee", "ann@a.example", "K1", "Active"),
    ("ID1", "ACME", "Bo Ray", "BO@a.example", "K1", "Active"),
    ("OLD2", "Globex", "Cy Fox", "cy@g.example", "K2", "Active"),
    (None, "Initech, Inc.", "Di Orr", None, "K3", "Trial"),
    ("OLD4", "Hooli", "Ed Poe", "ed@h.example", "K4", "Active"),
    (None, "Zzz", "Flo Kim", "flo@z.example", "K5", "Closed"),
    (None, None, "Gil Roy", "gil@n.example", "K6", "Trial"),
    ("ID1", "ACME", "Hal Yu", "hal@a.example", "K7", "Active"),
    ("ID1", "ACME", "Ivy Ng", "ivy@a.example", "K8", "Active"),
]
ROLE_ROWS = [
    *((f"K{number}", "Admin") for number in range(1, 7)),
    ("K1", "Regular User"),
    ("K2", "Owner"),
    ("K7", "Regular User"),
    ("K8", None),
]
CRM_ROWS = [
    ("ID1", "Acme", "US", "B1", "Sync", "Ann", "Lee", "ann@a.example", "K1"),
    ("ID1", "Acme", "US", "B1", "Sync", "Bo", "Ray", "bo@a.example", "K1"),
    ("ID2", "Globex Corp", "US", "B1", "Sync", "Cy", "Fox", "cy@g.example", "K2"),
    ("ID3", "Initech Inc", "US", "B1", "Sync", "Jo", "Day", None, None),
    ("ID4", "Hooli", "US", "B1", "Sync", "Ed", "Poe", "ed@h.example", None),
    ("ID5", "Hooli", "US", "B1", "Backup", "Ed", "Poe", "ed@h.example", None),
    ("ID6", "Nano", "US", "B1", "Sync", "Kai", "Ito", None, None),
]
EXAMPLE = (USAGE_ROWS, ROLE_ROWS, CRM_ROWS)

EVIDENCE_COLUMNS = [
    "usage_company_name",
    "crm_account_id",
    "match_account_id",
    "match_license_key",
    "match_fuzzy_ratio",
]
EXPECTED_ACCOUNTS = [
    ("ACME", "ID1", True, True, 25),
    ("Globex", "ID2", False, True, 71),
    ("Globex", "ID2", False, True, 71),
    ("Initech, Inc.", "ID3", False, False, 96),
    ("Hooli", "ID4", False, False, 100),
    ("Hooli", "ID5", False, False, 100),
    ("Zzz", None, False, False, None),
    (None, None, False, False, None),
]
EXPECTED_CONTACTS = [
    ("Ann Lee", "ID1"),
    ("Bo Ray", None),
    ("Cy Fox", "ID2"),
    ("Cy Fox", "ID2"),
    ("Di Orr", None),
    ("Ed Poe", "ID4"),
    ("Ed Poe", "ID5"),
    ("Flo Kim", None),
    ("Gil Roy", None),
]


@pytest.fixture(scope="module")
def example(spark):
    return [
        create_string_df(spark, rows, layout.columns)
        for rows, layout in zip(EXAMPLE, LAYOUTS)
    ]


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def assert_example_result(result):
    assert result.names == [ACCOUNTS_TABLE, CONTACTS_TABLE]
    assert_same_rows(
        result.read(ACCOUNTS_TABLE).select(*EVIDENCE_COLUMNS), EXPECTED_ACCOUNTS
    )
    assert_same_rows(
        result.read(CONTACTS_TABLE).select("usage_contact_name", "crm_account_id"),
        EXPECTED_CONTACTS,
    )


def test_rerun_overwrites_result_and_threshold_is_inclusive(spark, example, tmp_path):
    location = str(tmp_path / "not" / "there yet")
    strict_result = reconcile(*example, location, threshold=97)
    assert_same_rows(
        strict_result.read(ACCOUNTS_TABLE)
        .where("usage_license_key = 'K3'")
        .select("crm_account_id"),
        [(None,)],
    )
    staged_entries = get_checkpoint_folder(spark).entries("tieout-stages/*")
    reconcile(*example, location, threshold=96)
    assert_example_result(Result(spark, location))
    assert get_checkpoint_folder(spark).entries("tieout-stages/*") == staged_entries


def test_invalid_input_fails_before_writing_output(example, tmp_path):
    usage, roles, crm = example
    with pytest.raises(ValueError, match="threshold"):
        reconcile(usage, roles, crm, str(tmp_path), threshold=101)
    with pytest.raises(
        MissingColumnsError, match="crm export lacks the columns brand_id"
    ):
        reconcile(usage, roles, crm.drop("brand_id"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_empty_crm_leaves_all_accounts_unmatched(example):
    usage, roles, crm = example
    accounts = reconcile_accounts(usage, roles, crm.limit(0))
    assert_same_rows(
        accounts.select(*EVIDENCE_COLUMNS[1:]), [(None, False, False, None)] * 7
    )


@pytest.mark.parametrize(
    "match",
    [
        reconcile_contacts,
        lambda usage, roles, crm: match_by_keys(
            usage_accounts(usage, roles), crm_accounts(crm)
        ),
    ],
    ids=["e-mail", "license"],
)
def test_skewed_join_key_is_spread_across_partitions(spark, match):
    def create_skewed_export(layout):
        constant_exprs = {
            "contact_email": "'-'",
            "license_key": "'K'",
            "user_role": "'Admin'",
        }
        unique_expr = f"concat('{layout.kind}', id)"
        select_exprs = (
            f"{constant_exprs.get(column, unique_expr)} as {column}"
            for column in layout.columns
        )
        return stage(spark.range(6000).selectExpr(*select_exprs), "export")

    partition_counts = (
        match(*map(create_skewed_export, LAYOUTS))
        .groupBy(F.spark_partition_id())
        .count()
    )
    total_rows, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 6000 * 6000 and max_partition_rows <= total_rows / 3


def test_verdicts_override_name_matches_but_not_key_matches(spark, example):
    reviews = [
        (1, "ACME", "Acme", False, 1),
        (2, "Hooli", "Hooli", True, 1),
        (3, "Hooli", "Hooli", False, 1),
        (4, "Hooli", "Hooli", None, 2),
        (6, "Zzz", "Nano", False, 1),
        (5, "Zzz", "Nano", True, 2),
        (7, "Globex", "Nano", True, 1),
        (8, None, "Nano", True, 1),
    ]
    schema = "review_id long, usage_name string, crm_name string, same_company boolean, reviewed_at int"
    expected = [
        ("ACME", "ID1", True, True, 25, False),
        *[("Globex", "ID2", False, True, 71, None)] * 2,
        ("Initech, Inc.", "ID3", False, False, 96, None),
        ("Hooli", None, False, False, None, None),
        ("Zzz", "ID6", False, False, 0, True),
        (None, None, False, False, None, None),
    ]
    assert_same_rows(
        apply_verdicts(*example, create_df(spark, reviews, schema)).select(
            *EVIDENCE_COLUMNS, "verdict"
        ),
        expected,
    )


def test_writes_one_workbook_per_office_from_latest_valid_uploads(spark, tmp_path):
    def build_upload(file_name, layout, rows, day=2):
        content = (
            b"cut off"
            if rows is None
            else build_workbook(sheet([layout.headers.values(), *rows]))
        )
        return file_name, datetime(2025, 1, day, tzinfo=UTC), layout.kind, content

    usage_layout, roles_layout, crm_layout = LAYOUTS
    files = [
        *(
            build_upload("office 07 week 9.xlsx", layout, rows)
            for layout, rows in zip(LAYOUTS, EXAMPLE)
        ),
        build_upload("07.xlsx", usage_layout, USAGE_ROWS[:1], day=1),
        build_upload("07.xlsx", crm_layout, None, day=3),
        *(
            build_upload("7.xlsx", layout, rows)
            for layout, rows in zip(LAYOUTS, (USAGE_ROWS, ROLE_ROWS[:4], []))
        ),
        build_upload("8.xlsx", roles_layout, ROLE_ROWS),
        build_upload("no office.xlsx", crm_layout, CRM_ROWS),
    ]
    schema = "file_id long, file_name string, uploaded_at timestamp, export_kind string, content binary"
    uploads = create_df(
        spark, [(file_id, *file) for file_id, file in enumerate(files)], schema
    )
    (tmp_path / "07.xlsx").write_text("an earlier run")
    (tmp_path / "9.xlsx").write_text("someone else's")
    result = reconcile_offices(uploads, str(tmp_path))

    accounts = result.tables[ACCOUNTS_TABLE]
    contacts = result.tables[CONTACTS_TABLE]
    assert_same_rows(
        accounts.where("office = '07'").select(*EVIDENCE_COLUMNS), EXPECTED_ACCOUNTS
    )
    assert_same_rows(
        contacts.where("office = '07'").select("usage_contact_name", "crm_account_id"),
        EXPECTED_CONTACTS,
    )
    other_offices_df = accounts.where("office != '07'").select(
        "office", "row_index", "crm_account_id"
    )
    assert_same_rows(other_offices_df, [("7", index, None) for index in range(4)])
    assert_same_rows(result.incomplete, [("8", "usage; crm")])
    assert sorted(path.name for path in tmp_path.rglob("*.xlsx")) == [
        "07.xlsx",
        "7.xlsx",
        "9.xlsx",
    ]
    assert read_sheet_names((tmp_path / "07.xlsx").read_bytes()) == [
        ACCOUNTS_TABLE,
        CONTACTS_TABLE,
    ]


def test_pandas_parity_duplicates_shared_names_and_matches_null_name(example):
    df = parity.accounts_with_copy_counts(*example).where(
        "copies > 1 or usage_company_name is null"
    )
    expected = [("ID4", 100, 2), ("ID5", 100, 2), ("ID6", 86, 1)]
    assert_same_rows(
        df.select("crm_account_id", "match_fuzzy_ratio", "copies"), expected
    )
    assert (
        sum(row.result_rows for row in parity.contact_row_counts(*example).collect())
        == 10
    )


def test_cli_reads_and_writes_xlsx(spark, command, tmp_path):
    input_args = []
    for rows, layout in zip(EXAMPLE, LAYOUTS):
        headers = [
            header.replace("CRM ID", "Customer No")
            for header in layout.headers.values()
        ]
        (tmp_path / layout.kind).mkdir()
        (tmp_path / layout.kind / "export one.xlsx").write_bytes(
            build_workbook(sheet([headers, *rows]))
        )
        input_args += [f"--{layout.kind}", tmp_path / layout.kind]
    (tmp_path / "crm" / "notes.txt").write_text("not a workbook")

    location = tmp_path / "result"
    command(
        "reconcile",
        *input_args,
        "--result",
        location,
        "--output-format=xlsx",
        "--header=usage.account_id=Customer No",
    )
    assert_example_result(Result(spark, location))
    assert_same_rows(
        Result(spark, location / "_intake").read(QUARANTINE_TABLE).select("verdict"),
        [("unreadable",)],
    )


def test_cli_maps_csv_columns_by_header(spark, command, tmp_path):
    input_args = []
    for rows, layout in zip(EXAMPLE, LAYOUTS):
        with open(tmp_path / f"{layout.kind}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [
                    ["No.", *layout.headers.values()],
                    *([n, *row] for n, row in enumerate(rows)),
                ]
            )
        input_args += [f"--{layout.kind}", file.name]
    command(
        "reconcile",
        *input_args,
        "--result",
        tmp_path / "result",
        "--input-format=csv",
        "--output-format=csv",
    )
    assert_example_result(Result(spark, tmp_path / "result"))


def test_cli_lists_and_runs_queries(spark, command, awkward_exports, tmp_path, capsys):
    command("list")
    assert "reconcile_accounts: Each eligible usage account" in capsys.readouterr().out
    command(
        "run",
        "source_quality_profile",
        "--exports",
        awkward_exports,
        "--result",
        tmp_path,
    )
    assert (
        spark.read.parquet(
            capsys.readouterr().out.removeprefix("Result: ").strip()
        ).count()
        == 17
    )


def test_full_reconciliation_matches_sql_on_realistic_exports(spark, exports, tmp_path):
    combined_df = queries.reconcile_all(spark, exports, str(tmp_path))
    for name, sql in (
        (ACCOUNTS_TABLE, queries.RECONCILE_ACCOUNTS_SQL),
        (CONTACTS_TABLE, queries.RECONCILE_CONTACTS_SQL),
    ):
        columns, expected = run_sql(sql, exports)
        table_df = combined_df.where(combined_df.table_name == name)
        assert Result(spark, tmp_path).read(name).columns == ["row_index", *columns]
        assert_same_rows(table_df.select(*columns), expected)
        assert_same_rows(
            table_df.select("row_index"), [(index,) for index in range(len(expected))]
        )
