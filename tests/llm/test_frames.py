"""Tests for the DataFrame helpers that operators use to add columns."""

from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tieout.llm.batches import apply_text_udf
from tieout.llm.frames import (
    pack_rows,
    unique_column_name,
    unpack_rows,
    with_column_evaluated_once,
)


def test_output_replaces_existing_column_case_insensitively(spark):
    docs = documents(spark, [(1, "text")])
    for result_df in (
        with_column_evaluated_once(docs, "SCORE", F.lit(7)),
        unpack_rows(pack_rows(docs), "SCORE", F.lit(7)),
    ):
        assert (
            len(result_df.columns) == len(docs.columns) and result_df.first().SCORE == 7
        )
    assert unique_column_name(docs, "spans") == "_spans1"


def test_udf_is_evaluated_once_when_filtered_and_selected(spark):
    docs = documents(spark, [(1, None), (2, "a")])
    result_df = with_column_evaluated_once(
        docs, "same", apply_text_udf(lambda texts: texts, "string", "text")
    )
    filtered_df = result_df.filter("same = ''").select("doc_id", "same")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert filtered_df.collect() == [(1, "")]
