"""Tests for the algebraic properties of multiset fingerprints."""

import hashlib
import random
import struct
from functools import cache, reduce

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.samples import create_string_df
from tieout.llm.batches import mix_hash64
from tieout.llm.fingerprints import (
    IDENTITY_LANES,
    FINGERPRINT_DIM,
    SHINGLE_SIZE,
    checksum,
    fingerprint,
    aggregate_fingerprints,
    estimate_similarity,
    subtract_fingerprints,
    add_fingerprints,
    revision_fingerprints,
)


@cache
def plain_signs(run: tuple[bytes, ...]) -> np.ndarray:
    hashes = [
        np.frombuffer(xxhash.xxh3_128_digest(word + b" "), np.uint64) for word in run
    ]
    padding = [] if len(run) == SHINGLE_SIZE else [np.zeros(2, np.uint64)]
    digest = reduce(
        lambda acc, word_hash: mix_hash64(3 * acc + word_hash), [*padding, *hashes]
    )
    return 2 * np.unpackbits(digest.view(np.uint8), bitorder="little").astype(int) - 1


def reference_fingerprint(paragraph: bytes) -> list[int]:
    identity = struct.unpack(
        f"<{IDENTITY_LANES}I", hashlib.shake_128(paragraph).digest(4 * IDENTITY_LANES)
    )
    words = tuple(paragraph.split())
    projection = sum(
        plain_signs(words[i : i + SHINGLE_SIZE])
        for i in range(max(len(words) - SHINGLE_SIZE + 1, 1))
    )
    return [*identity, *projection.tolist()]


def plain_fingerprint(text: str | None) -> list[int]:
    sums = [0] * FINGERPRINT_DIM
    for paragraph in filter(
        None, (line.strip() for line in (text or "").encode().split(b"\n"))
    ):
        sums = [
            total + lane for total, lane in zip(sums, reference_fingerprint(paragraph))
        ]
    return [(total + 2**31) % 2**32 - 2**31 for total in sums]


def test_fingerprint_matches_reference_on_edge_cases(spark):
    rows = with_edge_case_rows(
        ["a\r\n\n b \n", "\n".join(map(str, range(9000))), "x" * 3_000_000]
    )
    docs = documents(spark, rows)
    assert_same_rows(
        docs.select("doc_id", fingerprint("text")),
        [(doc_id, plain_fingerprint(text)) for doc_id, text in rows],
    )
    assert docs.limit(0).select(fingerprint("text")).collect() == []


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts_df = create_string_df(
        spark, [("a\nb\nc",), ("c\na\n\nb",), ("a\na\nb\nc",), ("a b\nc",)], ["text"]
    )
    original, reordered, *others = (
        row[0] for row in texts_df.select(checksum(fingerprint("text"))).collect()
    )
    assert original == reordered and len({original, *others}) == 3


def test_incremental_update_matches_full_recompute(spark):
    edit_df = create_string_df(
        spark,
        [("a\nb\nb\nc", "d\ne", "b\nc", "e\na\nb\nd")],
        ["before", "added", "gone", "after"],
    )
    fingerprints_df = edit_df.select(
        *(fingerprint(name).alias(name) for name in edit_df.columns)
    )
    updated, recomputed = fingerprints_df.select(
        subtract_fingerprints(add_fingerprints("before", "added"), "gone"), "after"
    ).first()
    assert updated == recomputed


def test_revision_fingerprints_match_reference_for_old_and_new_text(spark):
    long_text = "\n".join(map(str, range(2000)))
    texts = [
        None,
        "",
        " \n",
        "a\nb\nb\nc",
        "c\nb\na",
        "b\nb\nb\né😀 d",
        long_text,
        f"{long_text[:5000]}\n{'x' * 3_000_000}",
    ]
    revisions_df = create_string_df(
        spark, [(old, new) for old in texts for new in texts], ["old", "new"]
    )
    result_df = revisions_df.select(
        revision_fingerprints("old", "new").alias("both")
    ).select("both.*")
    expected = list(map(plain_fingerprint, texts))
    assert_same_rows(result_df, [(old, new) for old in expected for new in expected])
    assert result_df.limit(0).collect() == []


def test_similarity_estimates_jaccard_index_of_paragraphs(spark):
    rng = random.Random(0)
    lines = [generate_text(rng, 8) for _ in range(200)]
    pairs = [
        ("\n".join(lines[:100]), "\n".join(lines[offset : offset + 100]))
        for offset in (0, 10, 50, 100)
    ]
    texts_df = create_string_df(spark, [*pairs, (None, ""), ("a", None)], ["a", "b"])
    identical, *estimates, both_empty, one_empty = (
        row[0]
        for row in texts_df.select(
            estimate_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    )
    assert (identical, both_empty, one_empty) == (1, 1, 0)
    assert estimates == pytest.approx([90 / 110, 50 / 150, 0], abs=0.12)


@pytest.mark.parametrize("kept", [199, 150, 100, 0])
def test_similarity_reflects_edits_within_single_paragraph(spark, kept):
    word_lists = (
        [f"text{text_index}word{word_index}" for word_index in range(400)]
        for text_index in range(200)
    )
    pairs = [
        (" ".join(words[:200]), " ".join(words[:kept] + words[200 + kept :]))
        for words in word_lists
    ]
    fingerprints_df = create_string_df(spark, pairs, ["a", "b"]).select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    estimates, equal_flags = zip(
        *fingerprints_df.select(
            estimate_similarity("a", "b"), F.col("a") == F.col("b")
        ).collect()
    )
    num_shingles = 200 - SHINGLE_SIZE + 1
    num_shared = max(kept - SHINGLE_SIZE + 1, 0)
    assert np.mean(estimates) == pytest.approx(
        num_shared / (2 * num_shingles - num_shared), abs=0.025
    )
    assert np.std(estimates) < 0.07 and not any(equal_flags)


def test_shared_paragraph_prefix_does_not_inflate_similarity(spark):
    pair = [
        "\n".join(f"It is the {side}{i} of all" for i in range(20_000)) for side in "ab"
    ]
    texts_df = create_string_df(spark, [pair], ["a", "b"])
    assert (
        texts_df.select(
            estimate_similarity(fingerprint("a"), fingerprint("b"))
        ).first()[0]
        < 0.12
    )


def test_aggregate_fingerprint_matches_concatenated_texts(spark):
    texts_df = create_string_df(
        spark,
        [("x", "a\nb"), ("x", "c"), ("x", "c"), (None, "d"), (None, None)],
        ["part", "text"],
    )
    fingerprints_df = texts_df.withColumn("fingerprint", fingerprint("text"))
    expected = [("x", plain_fingerprint("c\nb\nc\na")), (None, plain_fingerprint("d"))]
    assert_same_rows(aggregate_fingerprints(fingerprints_df, ["part"]), expected)
    assert (
        aggregate_fingerprints(fingerprints_df.filter(F.lit(False)), [])
        .first()
        .fingerprint
        == [0] * FINGERPRINT_DIM
    )
