"""Tests for repeated passage removal against a reference that counts every sliding window."""

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.samples import read_table
from tieout.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from tieout.llm.repeats import remove_repeats


def reference_repeats_report(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, re.findall(r"[^ \t-\r]+", text or "")) for doc_id, text in rows
    ]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for _, words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    report = []
    for doc_id, words in tokenized_docs:
        removed = [False] * len(words)
        for i in range(len(words) - window + 1):
            if ngram_counts[tuple(words[i : i + window])] > 1:
                removed[i : i + window] = [True] * window
        runs = [
            list(indices)
            for is_removed, indices in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        ]
        cleaned_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        report.append(
            (
                doc_id,
                len(words),
                sum(removed),
                [(run[0], run[-1] + 1) for run in runs],
                cleaned_text,
            )
        )
    return report


@pytest.mark.parametrize("window", [1, 6, 11])
def test_matches_reference_on_random_text_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = with_edge_case_rows(
        " ".join(rng.choices("aAb", k=rng.randrange(40))) for _ in range(60)
    )
    assert_same_rows(
        remove_repeats(documents(spark, rows), window, shard_bytes=300),
        reference_repeats_report(rows, window),
    )


def test_detects_repeats_at_any_offset_unless_shorter_than_window(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, 300_000), "la " * 35, "le " * 36]
    for length in (34, 35, 53):
        for offset in range(19):
            passage = generate_text(rng, length)
            texts += [
                f"{generate_text(rng, prefix_length)}\n{passage}\t{generate_text(rng, 3)}"
                for prefix_length in (offset, 7)
            ]
    rows = with_edge_case_rows(
        [texts[0][-400:], *texts, *[generate_text(rng, 40)] * 500]
    )
    assert_same_rows(
        remove_repeats(documents(spark, rows)), reference_repeats_report(rows, 35)
    )


def test_shuffled_packet_count_is_linear_in_shard_count(spark, monkeypatch):
    original_repartition = type(spark.range(0)).repartitionById
    observations = []

    def observed_repartition(df, num_partitions, partition_col):
        if partition_col == "node":
            observations.append(Observation())
            df = df.observe(observations[-1], F.count("*").alias("packets"))
        return original_repartition(df, num_partitions, partition_col)

    monkeypatch.setattr(type(spark.range(0)), "repartitionById", observed_repartition)
    rng = random.Random(0)
    rows = [(doc_id, " ".join(rng.choices("abcd", k=92))) for doc_id in range(320)]
    cleaned = remove_repeats(documents(spark, rows), 8, shard_bytes=1000, fan_out=4)
    assert_same_rows(cleaned, reference_repeats_report(rows, 8))
    num_shards = 64
    packet_counts = [observation.get["packets"] for observation in observations]
    assert (
        len(packet_counts) == 4 * 3
        and packet_counts[0] <= 2 * 4 * num_shards
        and max(packet_counts[1:]) <= 4 * num_shards
    )


def test_preserves_row_count_for_heavily_duplicated_row(spark):
    rows = [*enumerate(f"word {i} a b" for i in range(200)), *[(None, "a b c")] * 100]
    assert_same_rows(
        remove_repeats(documents(spark, rows), window=3),
        reference_repeats_report(rows, 3),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_report_matches_reference_and_scans_input_once(spark, exports):
    rows = [(row["doc_id"], row["text"]) for row in read_table(exports, "documents")]
    expected = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest())
        for row in reference_repeats_report(rows, 35)
    ]
    report = repeated_passages(spark, exports)
    assert_same_rows(report, expected)
    final_plan = (
        report._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
    assert_matches_sql(report, REPEATED_PASSAGES_SQL, exports)
