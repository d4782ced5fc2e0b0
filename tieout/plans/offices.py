"""Reconcile many offices in one run, reading each office's latest spreadsheets and writing one workbook per office.

All offices go through one set of joins, with the office as part of every join key. A thousand small offices therefore
need no more Spark jobs than one, and a large office is distributed like any other skewed key.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.filesystem import Folder
from tieout.functions.similarity import DEFAULT_THRESHOLD, validate_threshold
from tieout.operators.ranking import INDEX_COLUMN, rank_in_group
from tieout.operators.skew import lookup_join
from tieout.plans.reconciliation import quarantine_files, build_reconciled_tables
from tieout.scratch import stage, temporary_stages
from tieout.sources.layouts import LAYOUTS
from tieout.sources.workbook_export import read_workbooks, write_group_workbooks
from tieout.sources.workbooks import Intake

OFFICE_COLUMN = "office"
INCOMPLETE_TABLE = "Incomplete"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OfficeWorkbooks:
    """The output of a run: the ``tables`` read back from the workbooks, and the ``incomplete`` offices."""

    tables: dict[str, DataFrame]
    incomplete: DataFrame


@temporary_stages()
def reconcile_offices(
    uploads: DataFrame, location: str, threshold: int = DEFAULT_THRESHOLD
) -> OfficeWorkbooks:
    """Reconcile each office independently, and write its Accounts and Contacts to ``<location>/<office>.xlsx``.

    The office id is the first sequence of digits in ``file_name``; files without one are ignored. The latest valid
    file of each export kind is used. An office that is missing a kind gets no workbook and is listed, along with the
    invalid files, in ``<location>/_intake``. Workbooks are published only after all have been written, and the
    versions they replace are archived in ``<location>/_superseded``.
    """
    validate_threshold(threshold)
    spark = uploads.sparkSession
    uploads = uploads.select(
        "file_id", "file_name", "uploaded_at", "export_kind", "content"
    )
    intake = Intake.of(
        uploads.withColumn(OFFICE_COLUMN, _extract_office_id("file_name")).dropna(
            subset=OFFICE_COLUMN
        )
    )
    selected_files, incomplete = _latest_files(intake)
    report = quarantine_files(intake.unusable(), f"{location}/_intake").save(
        {INCOMPLETE_TABLE: incomplete}, keep_others=True
    )
    if incomplete_count := report.read(INCOMPLETE_TABLE).count():
        _log.warning(
            "%d offices lack a kind of export; they are listed in %s",
            incomplete_count,
            report.path(INCOMPLETE_TABLE),
        )

    selected_intake = Intake(
        stage(
            lookup_join(intake.decoded, selected_files, "file_id", "semi"),
            "office-rows",
        )
    )
    usage, roles, crm = (
        selected_intake.rows(layout, OFFICE_COLUMN) for layout in LAYOUTS
    )
    crm = crm.withColumn("row_id", F.col("sheet_row"))
    tables = build_reconciled_tables(
        usage, roles, crm, threshold, within=[OFFICE_COLUMN], number=_with_row_index
    )
    paths = _publish_workbooks(
        selected_files.select(OFFICE_COLUMN).distinct(), tables, Folder(spark, location)
    )

    def read_published_table(name: str) -> DataFrame:
        rows = read_workbooks(
            spark.read, paths, tables[name].drop(OFFICE_COLUMN).schema, name
        )
        return rows.withColumn(OFFICE_COLUMN, _extract_office_id("file_name")).drop(
            "file_name"
        )

    return OfficeWorkbooks(
        {name: read_published_table(name) for name in tables},
        report.read(INCOMPLETE_TABLE),
    )


def _extract_office_id(file_name: str) -> Column:
    return F.regexp_substr(file_name, F.lit("[0-9]+"))


def _latest_files(intake: Intake) -> tuple[DataFrame, DataFrame]:
    """Return the office and ``file_id`` of each selected file, and the incomplete offices with ``missing_kinds``."""
    kinds = [layout.kind for layout in LAYOUTS]

    def latest_file_id(kind: str) -> Column:
        is_usable = (F.col("verdict") == "ok") & (F.col("export_kind") == kind)
        return F.max(F.when(is_usable, F.struct("uploaded_at", "file_id")))[
            "file_id"
        ].alias(kind)

    missing_kinds = F.concat_ws("; ", *(F.when(F.isnull(kind), kind) for kind in kinds))
    offices = (
        intake.verdicts()
        .groupBy(OFFICE_COLUMN)
        .agg(*map(latest_file_id, kinds))
        .withColumn("missing_kinds", missing_kinds)
    )
    offices = stage(offices, "offices")
    selected_files = offices.filter("missing_kinds = ''").select(
        OFFICE_COLUMN, F.explode(F.array(*kinds)).alias("file_id")
    )
    return selected_files, offices.filter("missing_kinds != ''").select(
        OFFICE_COLUMN, "missing_kinds"
    )


def _with_row_index(rows: DataFrame) -> DataFrame:
    ranked = rank_in_group(
        stage(rows, "office-result"), [OFFICE_COLUMN], rows.drop(OFFICE_COLUMN).columns
    )
    return ranked.select((F.col("rank") - 1).alias(INDEX_COLUMN), *rows.columns)


def _publish_workbooks(
    offices: DataFrame, tables: dict[str, DataFrame], folder: Folder
) -> list[str]:
    """Write all workbooks to a temporary directory, move them into place and return their final paths."""
    temp_dir = folder.fresh_name("_drafts")
    write_group_workbooks(offices, tables, folder.path(temp_dir))
    file_names = [
        entry.removeprefix(f"{temp_dir}/")
        for entry in folder.entries(f"{temp_dir}/*.xlsx")
    ]
    folder.place_all({f"{temp_dir}/{name}": name for name in file_names})
    folder.discard(temp_dir)
    return [folder.path(name) for name in file_names]
