"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter
from math import prod

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_preserves_columns, documents, with_edge_case_rows
from tests.samples import create_df, read_table
from tieout.llm.pii import (
    LEARNED_KIND,
    find_personal_data,
    learn_patterns,
    redact_personal_data,
)
from tieout.llm.queries import document_personal_data


def is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", value))]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(re.sub("[^0-9]", "", value)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def learned(spark, texts: list[str], **options) -> set[str]:
    rows = find_personal_data(documents(spark, enumerate(texts)), **options).collect()
    return {
        row.text[start:end]
        for row in rows
        for kind, start, end in row.personal_data
        if kind == LEARNED_KIND
    }


def test_seed_spans_match_reference_on_edge_case_rows(spark):
    rng = random.Random(0)
    parts = [
        *"a_@.+- (😀\n",
        "b@c.d",
        "1.2",
        "0.255.",
        "0000256",
        "4111 1111",
        "11111111",
        "+49 30",
        "99999999999",
    ]
    rows = with_edge_case_rows(
        [
            *("".join(rng.choices(parts, k=30)) for _ in range(1500)),
            "a@b.c_d@e.f",
            "1.2.3.4.5.6.7.8",
        ]
    )
    docs = documents(spark, rows)
    result = find_personal_data(docs, iterations=1)
    assert_preserves_columns(result, docs, "personal_data")
    seeds = [
        (row.doc_id, [span for span in row.personal_data if span.kind != LEARNED_KIND])
        for row in result.collect()
    ]
    assert {span.kind for _, spans in seeds for span in spans} == set(
        REFERENCE_PII_PATTERNS
    )
    assert_same_rows(
        seeds, [(doc_id, reference_pii_spans(text)) for doc_id, text in rows]
    )


def test_bootstraps_new_identifiers_and_patterns_from_seeds(spark, either_size):
    badges = [f"EMP-{i}7731" for i in range(6)]
    texts = [
        *(f"Contact id: user{i}@example.com" for i in range(30)),
        *(f"Her contact ID {badge} is on the badge {badge}" for badge in badges),
        "Show your badge ZX-99-4410 at the door",
        *(
            f"Write to the user{i}@example.org about the weather, the trip or the food"
            for i in range(30)
        ),
        "Quote the INV-2024-77 or order 12345678",
        *["Ticket one@example.com"] * 20,
        "Ticket 55-66-77-88",
    ]
    assert learned(spark, texts) == {*badges, "ZX-99-4410"}


def test_detects_identifier_at_any_distance_after_context_pattern(spark):
    texts = [f"Contact id: user{i}@example.com" for i in range(30)]
    texts += [
        f"Contact id{gap} EMP-{len(gap)}7731" for gap in (":", "." * 90, " " * 10_000)
    ]
    assert learned(spark, texts) == {"EMP-17731", "EMP-907731", "EMP-100007731"}


def test_pattern_confidences_match_reference_graph_propagation(spark):
    rng, patterns = random.Random(0), "abcdefghijkl"
    edges = [
        (pattern, rng.randrange(4 * i, 4 * i + 14))
        for i, pattern in enumerate(patterns)
        for _ in range(12)
    ]
    unmatched_counts = {pattern: rng.randrange(3) for pattern in patterns}
    seeds, pattern_scores, pattern_counts = set(range(12)), {}, []
    for _ in range(3):
        error_probs = {
            instance: prod(
                1 - pattern_scores[pattern]
                for pattern in pattern_scores
                if (pattern, instance) in edges
            )
            for _, instance in edges
        }
        instance_scores = {
            instance: 1 - error_prob
            for instance, error_prob in error_probs.items()
            if error_prob < 1
        } | dict.fromkeys(seeds, 1)
        pattern_scores = {}
        for pattern in patterns:
            instances = {
                instance for edge_pattern, instance in edges if edge_pattern == pattern
            }
            confidence = (
                sum(instance_scores.get(instance, 0) for instance in instances)
                / (len(instances) + 1)
                * 12
                / (12 + unmatched_counts[pattern])
            )
            if confidence >= 0.2 and len(instances & instance_scores.keys()) >= 2:
                pattern_scores[pattern] = confidence
        pattern_counts.append(len(pattern_scores))
    mention_rows = [
        (pattern, instance, instance in seeds) for pattern, instance in edges
    ]
    mentions = create_df(
        spark, mention_rows, "pattern string, instance long, seed boolean"
    )
    texts = create_df(
        spark,
        [(f"{pattern} " * (12 + unmatched_counts[pattern]),) for pattern in patterns],
        "text string",
    )
    assert pattern_counts[0] < pattern_counts[-1]
    assert dict(learn_patterns(texts, mentions, 0.2, 2, 3).collect()) == pytest.approx(
        pattern_scores
    )


def test_redaction_merges_overlapping_spans_and_handles_long_texts(spark):
    long_non_matches = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 300_000 + "1st",
        "+1" + "(" * 300_000,
    ]
    expected = {
        None: None,
        "": "",
        "\ufeff😀 a@b.c\ufeff, 10.0.0.1😀": "\ufeff😀 [EMAIL]\ufeff, [IP]😀",
        "x@1.2.3.4 and +1 (555) 010-9999; 4111-1111-1111-1111": "[EMAIL] and [PHONE]; [CARD]",
        "a@b" + ".c" * 100_000: "[EMAIL]",
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
        **dict(zip(long_non_matches, long_non_matches)),
    }
    docs = documents(spark, list(enumerate(expected)) * 2)
    redacted = redact_personal_data(docs)
    assert_preserves_columns(redacted, docs)
    assert_same_rows(
        redacted.select("doc_id", "text"), list(enumerate(expected.values())) * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_report_matches_reference_without_python_udfs(spark, exports, monkeypatch):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: (written_dfs.append(self._df), original_parquet(self, path)),
    )
    report = document_personal_data(spark, exports)
    plans = " ".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in (*written_dfs, report)
    )
    assert not re.search("Python|Pandas|Arrow|RDD", plans)

    expected = []
    for row in read_table(exports, "documents"):
        spans = reference_pii_spans(row["text"])
        serialized_spans, counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *(counts[kind] for kind in REFERENCE_PII_PATTERNS),
                digest,
                serialized_spans,
            )
        )
    assert_same_rows(report, expected)
