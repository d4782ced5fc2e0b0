"""Helpers for building test data. All names, addresses and keys are synthetic."""

import io
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.sources.layouts import CRM, ROLES_LAYOUT, USAGE_LAYOUT

TEXT = pa.string()
NUMBER = pa.int64()
TIME = pa.timestamp("us", "UTC")
SCHEMAS = {
    "usage_export": {
        "row_id": NUMBER,
        **dict.fromkeys(USAGE_LAYOUT.columns, TEXT),
        "recorded_at": TIME,
        "storage_gb": pa.float64(),
        "devices": pa.list_(TEXT),
        "settings": pa.list_(pa.struct({"name": TEXT, "value": TEXT})),
        "agent": pa.struct({"channel": TEXT, "build": pa.int32()}),
    },
    "role_export": {**dict.fromkeys(ROLES_LAYOUT.columns, TEXT), "company_id": NUMBER},
    "crm_export": {"row_id": NUMBER, **dict.fromkeys([*CRM.columns, "notes"], TEXT)},
    "crm_changes": {
        "change_id": NUMBER,
        "changed_at": TIME,
        "change_type": TEXT,
        "row_id": NUMBER,
        **dict.fromkeys(CRM.columns, TEXT),
    },
    "crm_merges": {"old_account_id": TEXT, "new_account_id": TEXT, "merged_at": TIME},
    "match_reviews": {
        "review_id": NUMBER,
        "usage_name": TEXT,
        "crm_name": TEXT,
        "same_company": pa.bool_(),
        "reviewed_at": TIME,
    },
    "export_workbooks": {
        "file_id": NUMBER,
        "file_name": TEXT,
        "uploaded_at": TIME,
        "export_kind": TEXT,
        "content": pa.binary(),
    },
}
_OOXML_NAMESPACE = "http://schemas.openxmlformats.org"


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that Spark has size statistics for it."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def create_string_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame with only string columns."""
    return create_df(spark, rows, ", ".join(f"`{column}` string" for column in columns))


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every export table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    """Read an export table as a list of row dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def misspell(
    name: str, num_edits: int, rng: random.Random, alphabet: str = "abcde "
) -> str:
    """Apply random character insertions and deletions to a name."""
    characters = list(name)
    for _ in range(num_edits):
        if characters and rng.random() < 0.5:
            del characters[rng.randrange(len(characters))]
        else:
            characters.insert(rng.randint(0, len(characters)), rng.choice(alphabet))
    return "".join(characters)


def build_workbook(*sheets: str, shared: Sequence[str] = ()) -> bytes:
    """Build an .xlsx file from each sheet's row XML. The first sheet is stored under the highest sheet number."""
    main_ns = f"{_OOXML_NAMESPACE}/spreadsheetml/2006/main"
    rels_ns = f"{_OOXML_NAMESPACE}/officeDocument/2006/relationships"
    sheet_ids = range(len(sheets), 0, -1)
    sheets_xml = "".join(
        f'<sheet name="Tab{sheet_id}" sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        for sheet_id in sheet_ids
    )
    rels_xml = "".join(
        f'<Relationship Id="r{sheet_id}" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet{sheet_id}.xml"/>'
        for sheet_id in sheet_ids
    )
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{"".join(f"<si>{item}</si>" for item in shared)}</sst>',
    }
    for sheet_id, rows_xml in zip(sheet_ids, sheets):
        xml = f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_id}.xml"] = xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def sheet(rows: Iterable[Iterable[str | None]]) -> str:
    """Render rows as worksheet XML with inline strings and no cell references."""

    def render_cell(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text, {chr(13): "&#13;"})}</t></is></c>'
        )

    return "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)
