"""Tests for source layouts, XLSX import and export, and CSV output. The corrupt files are synthetic."""

import csv
import tracemalloc
import zipfile
from collections import defaultdict
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.samples import create_df, read_table, sheet, create_string_df, build_workbook
from tieout.plans.accounts import reconcile_accounts
from tieout.plans.contacts import reconcile_contacts
from tieout.plans.reconciliation import QUARANTINE_TABLE
from tieout.queries import files, reconciliation
from tieout.sources import workbooks, xlsx_reader
from tieout.sources.layouts import CRM, ROLES_LAYOUT, USAGE_LAYOUT
from tieout.sources.results import Result
from tieout.sources.workbook_export import (
    read_workbooks,
    write_group_workbooks,
    write_workbooks,
)
from tieout.sources.workbooks import Intake
from tieout.sources.xlsx_reader import (
    UnreadableWorkbookError,
    read_sheet_names,
    iter_sheet_rows,
)

EDGE_CASE_TEXTS = [
    " a ",
    'a,"b"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "a\n",
    "=1+1",
    "007",
    "N/A",
    "<&>",
    "_x0041_",
    "\\",
    "#𠀝",
]


def to_loaded_row(row, layout):
    return tuple(
        None if row[column] in {"", *layout.missing_marks} else row[column]
        for column in layout.columns
    )


def test_numeric_keys_are_cast_to_display_strings(spark):
    roles_df = create_df(
        spark,
        [(12345678901234.0, 7), (1.5, None), (float("nan"), 1)],
        "`license key` double, user_role int",
    )
    assert_same_rows(
        ROLES_LAYOUT.conform(roles_df),
        [("12345678901234", "7"), ("1.5", None), (None, "1")],
    )


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " 007 "),
        ('<c t="s"><v>1</v></c>', "rich text"),
        ('<c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c>', "a\rb_x0041_"),
        ("<c><v>12.0</v></c>", "12"),
        ("<c><v>1.234567890123E+12</v></c>", "1234567890123"),
        ("<c><v>1.50</v></c>", "1.50"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="str"><f>TRIM("1.0")</f><v>1.0</v></c>', "1.0"),
        ("<c><f>A1</f></c>", None),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
    ],
)
def test_cells_are_parsed_as_strings(cell, text):
    shared_strings = [
        "<t> 007 </t>",
        "<r><rPr><b/></rPr><t>rich </t></r><r><t>text</t></r><rPh><t>guide</t></rPh>",
    ]
    [(row_number, cells)] = iter_sheet_rows(
        build_workbook(f"<row>{cell}</row>", shared=shared_strings)
    )
    assert (row_number, cells.get(0)) == (1, text)


def test_reads_only_first_sheet_and_preserves_sparse_cell_positions():
    sparse_xml = '<row r="3"><c r="B3"><v>1</v></c><c><v>2</v></c><c r="AA3"><v>3</v></c></row><row/>'
    assert list(iter_sheet_rows(build_workbook(sparse_xml, sheet([["other"]])))) == [
        (3, {1: "1", 2: "2", 26: "3"}),
        (4, {}),
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"a,b",
        build_workbook(sheet([["a"]]))[:-30],
        build_workbook(),
        build_workbook("<row>"),
        build_workbook('<row><c t="s"><v>5</v></c></row>'),
    ],
    ids=["empty", "text", "cut off", "no sheet", "broken xml", "dangling string"],
)
def test_corrupt_workbook_raises_unreadable_error(content):
    with pytest.raises(UnreadableWorkbookError):
        list(iter_sheet_rows(content))


def test_headers_determine_valid_files_and_loaded_columns(spark):
    headers = list(ROLES_LAYOUT.headers.values())
    sheets = [
        sheet(
            [
                ["x", "user role", "license key", "user role"],
                ["1", "Admin", "N/A", "Owner"],
                ["2"],
                ["3", "Admin"],
            ]
        ),
        sheet([headers]),
        sheet([["License Key", "user role"], ["K", "Admin"]]),
        sheet([["A title"], headers, ["K", "Admin"]]),
        sheet([headers, ["K", "Admin"]]) + "<row>",
        sheet([headers, ["007", "none"], [None, "Admin"]]),
    ]
    uploads = [
        (file_id, "roles", build_workbook(xml)) for file_id, xml in enumerate(sheets)
    ]
    intake = Intake.of(
        create_df(spark, uploads, "file_id long, export_kind string, content binary")
    )
    validation_results = (
        intake.verdicts()
        .orderBy("file_id")
        .select("verdict", "missing_headers")
        .collect()
    )
    assert validation_results == [
        ("ok", None),
        ("ok", None),
        ("missing_headers", "license key"),
        ("missing_headers", "license key; user role"),
        ("unreadable", None),
        ("ok", None),
    ]
    assert_same_rows(
        intake.distinct_rows(ROLES_LAYOUT),
        [(None, "Admin", 0, 2), ("007", "none", 5, 2)],
    )


def build_large_roles_workbook(num_rows: int, trailing_xml: str = "") -> bytes:
    """Build a shared-string workbook in which each license key appears twice, half a sheet apart."""
    xml_rows = (
        f'<row><c t="s"><v>{1 + i % (num_rows // 2)}</v></c><c t="s"><v>0</v></c></row>'
        for i in range(num_rows)
    )
    shared_strings = [
        "<t>Admin</t>",
        *(f"<t>{i:0200d}</t>" for i in range(num_rows // 2)),
    ]
    return build_workbook(
        sheet([ROLES_LAYOUT.headers.values()]) + "".join(xml_rows) + trailing_xml,
        shared=shared_strings,
    )


def test_large_sheet_is_deduplicated_and_yields_no_rows_if_last_row_is_corrupt(spark):
    corrupt_row = '<row><c t="s"><v>99999</v></c></row>'
    uploads = [
        (0, "roles", build_large_roles_workbook(30_000, corrupt_row)),
        (1, "roles", build_large_roles_workbook(30_000)),
    ]
    intake = Intake.of(
        create_df(spark, uploads, "file_id long, export_kind string, content binary")
    )
    assert_same_rows(
        intake.verdicts().select("file_id", "verdict"), [(0, "unreadable"), (1, "ok")]
    )
    assert_same_rows(
        intake.rows(ROLES_LAYOUT),
        [(f"{i:0200d}", "Admin", 1, i + 2) for i in range(15_000)],
    )


def test_decoding_memory_per_row_is_bounded_for_long_rows(monkeypatch):
    monkeypatch.setattr(workbooks, "PORTION", 100_000)
    monkeypatch.setattr(xlsx_reader, "_OPEN_PAGES", 4)

    def measure_peak_bytes(num_rows: int) -> int:
        content = build_large_roles_workbook(num_rows)
        tracemalloc.start()
        try:
            assert (
                sum(
                    1
                    for _ in workbooks.decode_file(
                        content, list(ROLES_LAYOUT.headers.values()), ()
                    )
                )
                == 1 + num_rows // 2
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(40_000) - measure_peak_bytes(10_000) < 80 * 30_000


def test_invalid_files_are_quarantined_with_raw_content(
    spark, awkward_exports, tmp_path
):
    validation_df = files.validate_workbooks(spark, awkward_exports, str(tmp_path))
    uploads = read_table(awkward_exports, "export_workbooks")
    invalid_files = {6: "unreadable", 7: "unknown_kind", 8: "missing_headers"}
    assert_same_rows(
        validation_df.select("file_id", "verdict"),
        [(n, invalid_files.get(n, "ok")) for n in range(len(uploads))],
    )
    assert_same_rows(
        Result(spark, tmp_path).read(QUARANTINE_TABLE).select("verdict", "content"),
        [
            (status, uploads[file_id]["content"])
            for file_id, status in invalid_files.items()
        ],
    )


@pytest.mark.parametrize(
    ("query", "table", "layout"),
    [
        (files.load_usage_workbooks, "usage_export", USAGE_LAYOUT),
        (files.load_role_workbooks, "role_export", ROLES_LAYOUT),
        (files.load_crm_workbooks, "crm_export", CRM),
    ],
)
def test_loaded_workbooks_match_distinct_source_rows(
    spark, awkward_exports, query, table, layout
):
    distinct_rows = {
        to_loaded_row(row, layout) for row in read_table(awkward_exports, table)
    }
    expected = [
        row
        for row in distinct_rows
        if (
            row[1] not in (None, "Regular User") if layout is ROLES_LAYOUT else any(row)
        )
    ]
    assert_same_rows(query(spark, awkward_exports).select(*layout.columns), expected)


def test_workbook_reconciliation_matches_dataframe_reconciliation(
    spark, awkward_exports
):
    usage_df = files.load_usage_workbooks(spark, awkward_exports)
    roles_df = files.load_role_workbooks(spark, awkward_exports)
    crm_df = files.load_crm_workbooks(spark, awkward_exports).selectExpr(
        "*", "file_id * 1000 + sheet_row as row_id"
    )
    combined_df = reconciliation.reconcile_workbooks(spark, awkward_exports)
    expected = {
        "Accounts": reconcile_accounts(usage_df, roles_df, crm_df, 85),
        "Contacts": reconcile_contacts(usage_df, roles_df, crm_df),
    }
    for name, expected_df in expected.items():
        assert_same_rows(
            combined_df.filter(combined_df.table_name == name).select(
                *expected_df.columns
            ),
            expected_df,
        )


@pytest.mark.parametrize("file_format", ["csv", "xlsx"])
def test_export_round_trip_preserves_text(spark, tmp_path, file_format):
    df = create_df(
        spark, enumerate([*EDGE_CASE_TEXTS, "", None]), "number int, text string"
    )
    stored_df = (
        Result(spark, tmp_path)
        .save({"Texts": df}, file_format=file_format)
        .read("Texts")
    )
    assert_same_rows(
        stored_df.select(*df.columns), enumerate([*EDGE_CASE_TEXTS, None, None])
    )


def test_csv_export_is_readable_by_standard_csv_parser(spark, tmp_path):
    df = create_df(
        spark, enumerate(EDGE_CASE_TEXTS), "number int, text string"
    ).coalesce(1)
    Result(spark, tmp_path).save({"Texts": df}, file_format="csv")
    [path] = tmp_path.rglob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        assert [row["text"] for row in csv.DictReader(file)] == EDGE_CASE_TEXTS


def test_workbooks_are_split_by_row_index_with_grouped_headers(spark, tmp_path):
    texts = ["a\0b\x0b\uffffc", "\x01" + "𠀝" * 40_000, "x", "y", "z"]
    schema = "row_index long, usage_a string, usage_b string, crm_a string"
    df = create_df(
        spark, [(index, text, "u", "c") for index, text in enumerate(texts)], schema
    )
    write_workbooks(df, str(tmp_path), "Contacts", rows_per_file=2)

    stored_rows = (
        read_workbooks(spark.read, str(tmp_path), df.schema)
        .orderBy("row_index")
        .collect()
    )
    assert [row.usage_a for row in stored_rows] == ["abc", "𠀝" * 32_767, "x", "y", "z"]
    assert [row.file_name for row in stored_rows] == [
        f"part-{index // 2:06d}.xlsx" for index in range(5)
    ]
    headers = list(iter_sheet_rows((tmp_path / "part-000002.xlsx").read_bytes()))[:2]
    assert headers == [(1, {1: "Usage", 3: "CRM"}), (2, {1: "A", 2: "B", 3: "A"})]
    with zipfile.ZipFile(tmp_path / "part-000000.xlsx") as archive:
        xml_parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    assert (
        xml_parts["xl/workbook.xml"].find("{*}sheets/{*}sheet").get("name")
        == "Contacts"
    )
    with pytest.raises(ValueError, match="cannot hold"):
        write_workbooks(df, str(tmp_path / "more"), "Contacts", rows_per_file=1_048_575)


def test_empty_table_exports_one_header_only_workbook(spark, tmp_path):
    result = Result(spark, tmp_path).save(
        {"Empty": create_string_df(spark, [], ["a"])}, file_format="xlsx"
    )
    [file] = Path(result.path("Empty").removeprefix("file:")).iterdir()
    assert list(iter_sheet_rows(file.read_bytes())) == [(1, {1: "A"})]


def read_cell_types(directory: Path) -> dict[str, set]:
    """Return the data cell types per (column letter, header), read from the raw XML of a directory's workbooks."""
    cell_types = defaultdict(set)
    for path in directory.glob("*.xlsx"):
        with zipfile.ZipFile(path) as archive:
            _, header_row, *rows = ElementTree.fromstring(
                archive.read("xl/worksheets/sheet1.xml")
            ).find("{*}sheetData")
        header_by_column = {
            cell.get("r")[0]: "".join(cell.itertext()) for cell in header_row
        }
        for cell in (cell for row in rows for cell in row):
            cell_types[cell.get("r")[0], header_by_column.get(cell.get("r")[0])].add(
                cell.get("t", "n")
            )
    return cell_types


def test_exported_accounts_have_readable_headers_boolean_flags_and_numeric_scores(
    spark, awkward_exports, tmp_path
):
    _, accounts = run_sql(reconciliation.RECONCILE_ACCOUNTS_SQL, awkward_exports)
    stored_df = files.export_account_workbooks(
        spark, awkward_exports, str(tmp_path)
    ).drop("row_index", "file_name")
    assert_same_rows(
        stored_df,
        [[None if value == "" else value for value in row] for row in accounts],
    )
    cell_types = read_cell_types(tmp_path / "Accounts")
    assert cell_types["C", "Company Name"] == {"inlineStr"}
    assert [
        cell_types["K", "CRM ID"],
        cell_types["L", "License Key"],
        cell_types["M", "Fuzzy ratio"],
    ] == [{"b"}, {"b"}, {"n"}]


def test_na_placeholder_is_read_as_null_in_every_layout(spark):
    uploads = [
        (
            file_id,
            layout.kind,
            build_workbook(sheet([layout.headers.values(), ["<NA>", "kept"]])),
        )
        for file_id, layout in enumerate((USAGE_LAYOUT, ROLES_LAYOUT, CRM))
    ]
    intake = Intake.of(
        create_df(spark, uploads, "file_id long, export_kind string, content binary")
    )
    assert [
        intake.rows(layout).first()[:2] for layout in (USAGE_LAYOUT, ROLES_LAYOUT, CRM)
    ] == [(None, "kept")] * 3


def test_full_sheet_overflows_to_new_sheet_and_empty_sheet_keeps_headers(
    spark, tmp_path
):
    df = create_df(
        spark,
        [(n, "a", n / 2) for n in range(5)],
        "row_index long, team string, share double",
    )
    teams_df = create_string_df(spark, [("a",), ("b",)], ["team"])
    write_group_workbooks(
        teams_df, {"Big": df, "None": df.limit(0)}, str(tmp_path), rows_per_sheet=2
    )
    assert read_sheet_names((tmp_path / "a.xlsx").read_bytes()) == [
        "Big",
        "Big 2",
        "Big 3",
        "None",
    ]
    assert list(iter_sheet_rows((tmp_path / "b.xlsx").read_bytes(), tab=1)) == [
        (1, {1: "Share"})
    ]
    stored_df = read_workbooks(spark.read, str(tmp_path), df.drop("team").schema, "Big")
    assert_same_rows(stored_df, [(n, n / 2, "a.xlsx") for n in range(5)])


def test_exported_contacts_use_string_cells_and_round_trip(spark, exports, tmp_path):
    contacts_df = reconciliation.reconcile_contacts(spark, exports)
    stored_rows = files.export_result_workbooks(spark, exports, str(tmp_path)).collect()
    assert set.union(*read_cell_types(tmp_path / "Contacts").values()) == {"inlineStr"}
    assert_same_rows(
        [row[: len(contacts_df.columns)] for row in stored_rows],
        contacts_df.replace("", None),
    )
    assert sorted(row.row_index for row in stored_rows) == list(range(len(stored_rows)))
    assert len({row.file_name for row in stored_rows}) > 1
