"""Tests for SimHash near-duplicate grouping against a bit-by-bit, all-pairs reference implementation."""

import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.samples import create_df, read_table
from tieout.llm.queries import near_duplicate_documents
from tieout.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def partition(nodes: Iterable[int], edges: Iterable[tuple]) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_components(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    )
    return partition(fingerprints, edges)


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = brute_force_components(
        {fingerprint for _, fingerprint in doc_fingerprints}, 2
    )
    canonical_ids = {
        groups[fingerprint]: doc_id
        for doc_id, fingerprint in sorted(
            (p for p in doc_fingerprints if p[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, fingerprint, canonical_ids.get(groups[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    original = generate_text(rng, 400)
    near_duplicates = [f"{original} {generate_text(rng, n % 9)}" for n in range(40)]
    return with_edge_case_rows(
        [
            *near_duplicates,
            original.upper(),
            generate_text(rng, 400_000),
            "two words",
            "TWO\n words",
        ]
    )


def test_groups_match_brute_force_on_edge_case_rows(spark, rows):
    groups = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, canonical_id in groups
                if canonical_id == 0
            }
        )
        > 5
    )
    assert_same_rows(
        [
            (doc_id, fingerprint & UINT64_MASK, canonical_id)
            for doc_id, fingerprint, canonical_id in groups
        ],
        reference_duplicate_groups(rows),
    )


def test_keeps_exactly_one_row_per_group(spark, rows):
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert_preserves_columns(deduplicated, docs)
    canonical_ids = {
        fingerprint: canonical_id
        for _, fingerprint, canonical_id in reference_duplicate_groups(rows)
    }
    groups = brute_force_components(set(canonical_ids), 2)
    expected = {
        (group, canonical_ids[fingerprint]) for fingerprint, group in groups.items()
    }
    assert_same_rows(
        [
            (groups[reference_simhash(row.text)], row.doc_id)
            for row in deduplicated.collect()
        ],
        expected,
    )


@pytest.mark.parametrize(("distance", "longest_list"), [(2, 3), (3, 1000)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, longest_list
):
    rng = random.Random(distance)
    centres = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(300))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(900)
    ]
    fingerprints = {
        (centre ^ mask) - 2**63
        for centre, mask in zip([*centres, *centres, *[centres[5]] * 296], flip_masks)
    }
    edges = find_near_duplicate_edges(
        create_df(spark, zip(fingerprints), "fingerprint long"), distance, longest_list
    )
    assert partition(fingerprints, edges.collect()) == brute_force_components(
        fingerprints, distance
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_reference_on_realistic_documents(spark, exports):
    groups = reference_duplicate_groups(
        [(row["doc_id"], row["text"]) for row in read_table(exports, "documents")]
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in groups
    ]
    assert_same_rows(near_duplicate_documents(spark, exports), expected)
