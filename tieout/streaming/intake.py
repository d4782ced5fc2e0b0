"""Maintain deduplicated usage tables from streams of rows or uploaded spreadsheets.

Both jobs are streaming aggregations: duplicates are partially aggregated before the shuffle, and each micro-batch
writes only the rows it changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.plans.reconciliation import QUARANTINE_TABLE
from tieout.sources.layouts import USAGE_LAYOUT, Layout
from tieout.sources.results import Merge, Result
from tieout.sources.workbooks import decode_workbooks, expand_cells
from tieout.streaming.runner import start_update_query

ROWS_TABLE = "Rows"


def deduplicate_usage(
    usage_df: DataFrame, result: Result, interval: str | None = None
) -> StreamingQuery:
    """Upsert each distinct usage row into the Rows table with its ``sightings``, ``first_seen`` and ``last_seen``."""
    deduped_df = (
        USAGE_LAYOUT.conform(usage_df, "recorded_at")
        .groupBy(*USAGE_LAYOUT.columns)
        .agg(
            F.count("*").alias("sightings"),
            F.min("recorded_at").alias("first_seen"),
            F.max("recorded_at").alias("last_seen"),
        )
    )
    return start_update_query(
        deduped_df,
        result,
        lambda batch_df: {ROWS_TABLE: Merge(batch_df, USAGE_LAYOUT.columns)},
        output_mode="update",
        interval=interval,
    )


def ingest_workbooks(
    uploads_df: DataFrame,
    result: Result,
    layout: Layout = USAGE_LAYOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the distinct rows from uploads of one kind into the Rows table, with ``files`` and ``first_uploaded_at``.

    Invalid files are written to the Quarantine table with the rejection reason and do not fail the stream.
    """
    files_df = uploads_df.select("file_id", "export_kind", "uploaded_at", "content")
    files_df = files_df.filter(F.col("export_kind") == layout.kind)
    # Each invalid file forms its own group, so a single decoding pass feeds both tables.
    rejection = F.when(
        F.col("verdict") != "ok",
        F.struct("file_id", "verdict", "missing_headers", "problem"),
    )
    aggregated_df = (
        decode_workbooks(files_df, [layout])
        .filter("not verdict <=> 'ok'")
        .groupBy("cells", rejection.alias("rejection"))
        .agg(
            F.count("*").alias("files"), F.min("uploaded_at").alias("first_uploaded_at")
        )
    )

    def build_updates(batch_df: DataFrame) -> dict[str, Merge]:
        return {
            ROWS_TABLE: Merge(
                expand_cells(batch_df, layout, "files", "first_uploaded_at"),
                layout.columns,
            ),
            QUARANTINE_TABLE: Merge(
                batch_df.filter("rejection is not null").select("rejection.*"),
                ["file_id"],
            ),
        }

    return start_update_query(
        aggregated_df,
        result,
        build_updates,
        output_mode="update",
        interval=interval,
        staged=True,
    )
