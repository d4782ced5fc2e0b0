"""Near-duplicate detection with SimHash (Charikar, 2002), using an inverted index of one-byte bands.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bands. The index maps each band
position and value to a posting list of distinct fingerprints. Candidate pairs from the same list are filtered by their
number of matching bands, then verified by exact Hamming distance.

Every near-duplicate pair matches in one of the first ``d + 1`` bands, so only those are indexed initially. Oversized
posting lists are split repeatedly on the next band that a pair must share, which causes no false negatives.
"""

from functools import partial, reduce
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import Words, sum_bit_votes, apply_text_udf, concat_ranges
from tieout.llm.frames import pack_rows
from tieout.operators.components import connected_components, union_find
from tieout.operators.ranking import top_k_per_group
from tieout.operators.skew import lookup_join
from tieout.scratch import stage, stage_with_cleanup
from tieout.sizing import shuffle_partitions

SEED = 42
NUM_BANDS = 8
MAX_POSTING_LIST_SIZE = 512

_POSTINGS_PER_BATCH = 100_000


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """Compute the 64-bit SimHash of a full text. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle`` words joined by single spaces, and
    duplicate shingles count. A shorter text forms one shingle. Null text, or text without words, has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle}")
    return apply_text_udf(partial(_compute_fingerprints, shingle=shingle), "long", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the ``key``, ``fingerprint`` and ``component_id`` of each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, including texts without
    words. The component id is the smallest non-null key in the component, or null if all of its keys are null.
    Duplicate rows are preserved and other columns are ignored. Empty input produces empty output.
    """
    fingerprints = stage(
        docs.select(
            F.col(key).alias("id"), simhash(text, shingle).alias("fingerprint")
        ),
        "simhashes",
    )
    representatives = stage_with_cleanup(
        lambda: _assign_representatives(fingerprints, F.col("id"), max_distance),
        "leaders",
    )
    return lookup_join(fingerprints, representatives, "fingerprint").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per component of :func:`find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest key is kept, with nulls last. Ties are broken by a content hash, so the result does not
    depend on row order.
    """
    doc_hash = F.unhex(
        F.md5(F.to_json(F.struct(F.col(key).alias("id"), F.md5(text).alias("text"))))
    )
    fingerprints = docs.select(F.col(key), doc_hash, simhash(text, shingle)).toDF(
        "id", "identity", "fingerprint"
    )
    sort_key = F.struct(F.isnull("id").alias("last"), "id", "identity")

    def select_representatives() -> DataFrame:
        return (
            _assign_representatives(
                stage(fingerprints, "simhashes"), sort_key, max_distance
            )
            .select("leader.identity")
            .distinct()
        )

    representatives = stage_with_cleanup(select_representatives, "kept-documents")
    # Deduplicate rows with the same key and text within each task, so the join has no hot key.
    packed_df = pack_rows(
        docs, identity=doc_hash, tie=F.xxhash64(F.struct("*").cast("string"))
    )
    return (
        top_k_per_group(packed_df, ["identity"], ["tie"], 1)
        .join(representatives, "identity")
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values that preserve the near-duplicate components.

    Each task emits only a spanning forest of its verified pairs, so a dense group's edge count is linear in its size.
    """
    if not 0 <= max_distance < NUM_BANDS:
        raise ValueError(
            f"the distance must be from 0 to {NUM_BANDS - 1} bits, not {max_distance}"
        )
    postings = _build_posting_lists(fingerprints, max_distance, max_list_size)
    num_batches = max(
        ceil(postings.count() / _POSTINGS_PER_BATCH),
        4 * shuffle_partitions(fingerprints.sparkSession),
    )
    grouped = postings.withColumn(
        "lot", F.pmod(F.xxhash64("mask", "bytes"), F.lit(num_batches))
    ).groupBy("lot")
    return grouped.applyInArrow(
        lambda batch: _find_spanning_edges(batch, max_distance), "a long, b long"
    )


def _assign_representatives(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``leader``, the minimum ``sort_key`` in its component."""
    distinct_df = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own")),
        "fingerprints",
    )
    members = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    representatives = stage(
        members.join(distinct_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("own").alias("best")),
        "leaders",
    )
    assignments = lookup_join(members, representatives, "component")
    return distinct_df.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(best, own) as leader"
    )


def _build_posting_lists(
    fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    """Build postings ``(mask, bytes, fingerprint)``, where the mask selects the bands that a list is keyed on.

    A list either has at most ``max_list_size`` entries or is keyed on all but ``max_distance`` bands, which also
    bounds its size.
    """
    to_split = fingerprints.selectExpr("fingerprint", "0L as mask", "-1 as position")
    completed = []
    for num_key_bands in range(1, NUM_BANDS - max_distance + 1):
        postings = (
            to_split.withColumn(
                "position",
                F.expr(
                    f"explode(sequence(position + 1, {num_key_bands - 1 + max_distance}))"
                ),
            )
            .withColumn("mask", F.expr("mask | shiftleft(255L, 8 * position)"))
            .withColumn("bytes", F.expr("fingerprint & mask"))
        )
        if num_key_bands == NUM_BANDS - max_distance:
            break
        oversized = stage(
            postings.groupBy("mask", "bytes")
            .count()
            .filter(F.col("count") > max_list_size),
            "long-lists",
        )
        if oversized.isEmpty():
            break
        flagged = stage(
            lookup_join(postings, oversized, ["mask", "bytes"], "left"), "postings"
        )
        completed.append(flagged.filter("count is null").drop("count"))
        to_split = flagged.filter("count is not null").drop("count")
    return reduce(DataFrame.unionByName, completed, postings).select(
        "mask", "bytes", "fingerprint"
    )


def _find_spanning_edges(postings: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of near-duplicate pairs, comparing each list's postings at increasing offsets."""
    postings = postings.sort_by([("mask", "ascending"), ("bytes", "ascending")])
    masks, keys, fingerprints = (
        postings[name].to_numpy() for name in ("mask", "bytes", "fingerprint")
    )
    ends = np.append(
        np.flatnonzero((masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])) + 1,
        len(fingerprints),
    )
    list_ends = np.repeat(ends, np.diff(ends, prepend=0))
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    indices = np.arange(len(fingerprints))
    offset = 1
    while len(indices := indices[indices + offset < list_ends[indices]]):
        diff_bits = (fingerprints[indices] ^ fingerprints[indices + offset]).view(
            np.uint64
        )
        matching_bands = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(matching_bands >= NUM_BANDS - max_distance)
        verified = indices[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        roots = union_find(roots, node_ids[verified], node_ids[verified + offset])
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})


def _compute_fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    words = Words.of(texts, lower=True)
    shingle_widths = np.minimum(words.counts, shingle)
    shingle_counts = np.where(shingle_widths > 0, words.counts - shingle_widths + 1, 0)
    first_words = concat_ranges(words.first[:-1], shingle_counts)
    ends = words.starts[first_words + np.repeat(shingle_widths, shingle_counts)] - 1
    hashes = _hash_byte_ranges(words.data.tobytes(), words.starts[first_words], ends)
    majority_bits = np.packbits(
        sum_bit_votes(hashes, shingle_counts) > 0, axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view(np.int64).ravel())


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    chunks = map(data.__getitem__, map(slice, memoryview(starts), memoryview(ends)))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, chunks, repeat(SEED)), np.uint64, len(starts)
    )
