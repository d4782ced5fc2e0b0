"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.samples import read_table
from tieout.llm import decontamination
from tieout.llm.decontamination import (
    MOST_SLOTS,
    find_contamination,
    index_benchmark,
    without_contaminated,
)
from tieout.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination_report(
    rows: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, reference_split_words(text))
        for item_id, text in items
        if reference_split_words(text)
    ):
        for start in range(max(len(words) - window, 0) + 1):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    report = []
    for doc_id, words in (
        (doc_id, reference_split_words(text)) for doc_id, text in rows
    ):
        matched_positions, matched_item_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
        report.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return report


@pytest.mark.parametrize("most_slots", [MOST_SLOTS, 64])
def test_matches_brute_force_on_edge_cases_regardless_of_load_factor(
    spark, request, monkeypatch, most_slots
):
    if most_slots < MOST_SLOTS:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(decontamination, "MOST_SLOTS", most_slots)
    rng = random.Random(0)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "b", "é", "É", "7"]) + rng.choice(" -_\n.")
            for _ in range(num_words)
        )

    items = [(item_id, make_text(rng.randint(3, 12))) for item_id in range(20)]
    items += [
        items[0],
        (100, items[1][1]),
        (2, "One"),
        (None, "no id"),
        (50, None),
        (51, "?!"),
    ]
    rows = with_edge_case_rows(
        [
            *(make_text(rng.randrange(60)) for _ in range(80)),
            f"{generate_text(rng, 400_000)} {items[3][1]}",
        ]
    )
    docs = documents(spark, rows)
    benchmark_df = documents(spark, items, BENCHMARK_SCHEMA)
    expected = reference_contamination_report(rows, items, 5)
    contamination_df = find_contamination(docs, benchmark_df, window=5)
    assert_preserves_columns(contamination_df, docs.drop("text"), "contamination")
    assert_same_rows(contamination_df.select("doc_id", "contamination.*"), expected)
    clean_df = without_contaminated(docs, benchmark_df, window=5)
    assert_preserves_columns(clean_df, docs)
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row, report in zip(rows, expected) if not report[2]],
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, [(1, "a b")])
    benchmark_df = documents(spark, [(1, "a")], BENCHMARK_SCHEMA)
    assert find_contamination(docs, benchmark_df.limit(0)).first().contamination == (
        2,
        [],
        [],
    )
    assert find_contamination(docs.limit(0), benchmark_df).collect() == []


def test_shift_table_skips_most_positions(spark):
    rng = random.Random(0)
    patterns = [[str(rng.randrange(1000)) for _ in range(10)] for _ in range(200)]
    words = [str(rng.randrange(1000)) for _ in range(100_000)]
    words[5000:5010] = patterns[7]
    tables, _ = index_benchmark(
        documents(spark, enumerate(map(" ".join, patterns)), BENCHMARK_SCHEMA), 10
    )
    texts = pa.array([" ".join(words)])
    assert len(tables.stops(decontamination.split_words(texts).hashes()[0], 10)) < 1000
    assert [
        candidate["start"] for candidate in tables.scan(texts)[0].as_py()["stops"]
    ] == [5000]


def test_report_scans_realistic_documents_once_without_shuffling_text(
    spark, exports, monkeypatch
):
    staged_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: (staged_dfs.append(self._df), original_write(self, path)),
    )
    rows, items = (
        [tuple(row.values())[:2] for row in read_table(exports, table)]
        for table in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            num_words,
            len(positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, num_words, positions, item_ids in reference_contamination_report(
            rows, items, 10
        )
    ]
    report_df = benchmark_contamination(spark, exports)
    assert any(row[-1] for row in expected)
    assert_same_rows(report_df, expected)
    assert_matches_sql(report_df, BENCHMARK_CONTAMINATION_SQL, exports)
    [scan_df] = [
        df
        for df in (*staged_dfs, report_df)
        if any("documents.parquet" in path for path in df.inputFiles())
    ]
    assert "Exchange" not in get_physical_plan(scan_df) and scan_df.schema[
        "row"
    ].dataType.names == ["doc_id"]
