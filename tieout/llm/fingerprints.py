"""Homomorphic multiset fingerprints of documents (Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo 2**32. Paragraph order
therefore does not matter but multiplicity does, and inserting or deleting a paragraph is an addition or a subtraction.

A paragraph's vector has two parts. The leading dimensions are a cryptographic hash, used to test equality. The rest
are a random projection of its word shingles, used to estimate similarity, so a document remains similar to its
previous version when a paragraph is edited, even if it has only one paragraph.
"""

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import (
    Words,
    to_list_array,
    to_struct_array,
    sum_bit_votes,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
    mix_hash64,
    iter_slices,
)
from tieout.llm.frames import null_to_empty

IDENTITY_LANES, LIKENESS_LANES = 32, 128
FINGERPRINT_DIM = IDENTITY_LANES + LIKENESS_LANES
# Number of consecutive words per shingle. A shorter paragraph forms a single shingle.
SHINGLE_SIZE = 5

_PARAGRAPH_BATCH_SIZE = 16_384


def fingerprint(text: Column | str, separator: str = "\n") -> Column:
    """Compute the fingerprint of the full text as an array of ``FINGERPRINT_DIM`` integers.

    The text is split into paragraphs on ``separator``; each is trimmed of ASCII whitespace and blank ones are ignored.
    Null, empty or blank text gives an all-zero fingerprint. The result depends only on the text, so duplicate
    rows get the same fingerprint and no other column is affected.
    """
    return apply_text_udf(
        lambda texts: _to_vector_array(
            _compute_fingerprint_sums(*_split_paragraphs(texts, separator))
        ),
        "array<int>",
        text,
    )


def revision_fingerprints(
    before: Column | str, after: Column | str, separator: str = "\n"
) -> Column:
    """Compute the :func:`fingerprint` of two versions of a text, as a struct of ``before`` and ``after``.

    The versions differ only by the deleted and inserted paragraphs, so an unchanged paragraph is
    hashed once, even if it has moved. A null version is treated as empty.
    """

    def fingerprint_versions(old: pa.Array, new: pa.Array) -> pa.Array:
        paragraphs, text_offsets = _split_paragraphs(
            pa.concat_arrays([old, new]), separator
        )
        dict_encoded = paragraphs.dictionary_encode()
        row_indices = np.repeat(np.tile(np.arange(len(old)), 2), np.diff(text_offsets))
        keys, key_indices = np.unique(
            row_indices << 32 | dict_encoded.indices.to_numpy(), return_inverse=True
        )
        old_counts, new_counts = (
            np.bincount(side, minlength=len(keys))
            for side in np.split(key_indices, [text_offsets[len(old)]])
        )
        key_offsets = np.searchsorted(keys, np.arange(len(old) + 1) << 32)
        common_counts = np.minimum(old_counts, new_counts)
        unchanged, deleted, inserted = (
            _compute_fingerprint_sums(
                dict_encoded.dictionary.take(np.repeat(keys & 0xFFFFFFFF, counts)),
                sizes_to_offsets(counts)[key_offsets],
            )
            for counts in (
                common_counts,
                old_counts - common_counts,
                new_counts - common_counts,
            )
        )
        return to_struct_array(
            before=_to_vector_array(unchanged + deleted),
            after=_to_vector_array(unchanged + inserted),
        )

    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for old_batch, new_batch in batches:
            for old, new in (
                (old_batch[row_slice], new_batch[row_slice])
                for row_slice in iter_slices(old_batch)
            ):
                yield from (
                    fingerprint_versions(old[sub_slice], new[sub_slice])
                    for sub_slice in iter_slices(new)
                )

    return F.arrow_udf(process_batches, "struct<before:array<int>,after:array<int>>")(
        null_to_empty(before), null_to_empty(after)
    )


def add_fingerprints(base: Column | str, inserted: Column | str) -> Column:
    """Return the fingerprint ``base`` after inserting the paragraphs whose fingerprint is ``inserted``."""
    return F.zip_with(base, inserted, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def subtract_fingerprints(base: Column | str, deleted: Column | str) -> Column:
    """Return the fingerprint ``base`` after deleting the paragraphs whose fingerprint is ``deleted``."""
    return F.zip_with(base, deleted, lambda a, b: _wrap_to_int32(a.cast("long") - b))


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of shingles that two documents share, from 0 to 1.

    This is the Tanimoto coefficient of the projections: exactly 1 for equal fingerprints, including empty ones. For
    documents without repeated shingles it estimates the Jaccard similarity, with a standard error of up to 0.06.
    """

    def to_pair(a: Column, b: Column) -> Column:
        return F.struct(a.cast("double").alias("a"), b.cast("double").alias("b"))

    def accumulate(acc: Column, pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.array(acc[0] + a * b, acc[1] + (a - b) * (a - b))

    def compute_tanimoto(acc: Column) -> Column:
        dot_product = F.greatest(acc[0], F.lit(0))
        squared_distance = acc[1]
        return F.when(squared_distance == 0, 1.0).otherwise(
            dot_product / (dot_product + squared_distance)
        )

    projections = (
        F.slice(vector, IDENTITY_LANES + 1, LIKENESS_LANES) for vector in (left, right)
    )
    return F.aggregate(
        F.zip_with(*projections, to_pair),
        F.lit([0.0, 0.0]),
        accumulate,
        compute_tanimoto,
    )


def checksum(vector: Column) -> Column:
    """Hash a fingerprint to 64 hex digits for comparing and grouping. Unlike the vector, it cannot be updated."""
    return F.sha2(F.concat_ws(",", vector.cast("array<string>")), 256)


def aggregate_fingerprints(
    df: DataFrame, keys: Sequence[str], vector_col: str = "fingerprint"
) -> DataFrame:
    """Sum the fingerprints grouped by ``keys``, giving the fingerprint of each group's combined texts.

    Use this to verify that a shard or corpus is intact after reordering or re-splitting. Partial aggregation lets
    groups be of any size. Null keys form their own group, and an empty DataFrame with no keys gives all zeros.
    """
    sums = (
        _wrap_to_int32(F.coalesce(F.sum(F.col(vector_col)[dim]), F.lit(0)))
        for dim in range(FINGERPRINT_DIM)
    )
    return df.groupBy(*keys).agg(F.array(*sums).alias(vector_col))


def _split_paragraphs(texts: pa.Array, separator: str) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank paragraphs of all texts, and the offsets that delimit each text's paragraphs."""
    parts = pc.split_pattern(texts, separator)
    paragraphs = pc.ascii_trim_whitespace(parts.flatten())
    non_empty_indices = np.flatnonzero(pc.binary_length(paragraphs))
    return paragraphs.take(non_empty_indices), np.searchsorted(
        non_empty_indices, parts.offsets
    )


def _compute_fingerprint_sums(
    paragraphs: pa.Array, text_offsets: np.ndarray
) -> np.ndarray:
    return np.hstack(
        [
            _sum_paragraph_hashes(paragraphs, text_offsets),
            _sum_paragraph_projections(paragraphs, text_offsets),
        ]
    )


def _to_vector_array(sums: np.ndarray) -> pa.Array:
    return to_list_array(
        sums.astype(np.int32).ravel(), np.arange(len(sums) + 1) * FINGERPRINT_DIM
    )


def _sum_paragraph_hashes(paragraphs: pa.Array, text_offsets: np.ndarray) -> np.ndarray:
    """Sum the paragraph hashes per text. Text ``t`` spans paragraphs ``text_offsets[t]`` up to ``text_offsets[t + 1]``."""
    sums = np.zeros((len(text_offsets) - 1, IDENTITY_LANES), np.int64)
    text_indices = np.repeat(np.arange(len(sums)), np.diff(text_offsets))
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        batch_slice = slice(start, start + _PARAGRAPH_BATCH_SIZE)
        contents = (
            paragraphs[batch_slice]
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        digests = b"".join(
            [
                hashlib.shake_128(content).digest(4 * IDENTITY_LANES)
                for content in contents
            ]
        )
        unique_text_indices, starts = np.unique(
            text_indices[batch_slice], return_index=True
        )
        sums[unique_text_indices] += np.add.reduceat(
            np.frombuffer(digests, "<i4").reshape(-1, IDENTITY_LANES), starts
        )
    return sums


def _sum_paragraph_projections(
    paragraphs: pa.Array, text_offsets: np.ndarray
) -> np.ndarray:
    """Sum the paragraph projections per text. Each shingle contributes +1 or -1 for each bit of its hash."""
    words = Words.of(paragraphs)
    shingle_hashes = word_hashes = words.hashes()
    for _ in range(SHINGLE_SIZE - 1):
        prefix_hashes = np.roll(shingle_hashes, 1, axis=1)
        prefix_hashes[:, words.first[:-1]] = 0
        shingle_hashes = mix_hash64(3 * prefix_hashes + word_hashes)
    shingle_counts = np.maximum(words.counts - SHINGLE_SIZE + 1, 1)
    shingle_ends = concat_ranges(words.first[1:] - shingle_counts, shingle_counts)
    return np.hstack(
        [
            sum_bit_votes(
                hash_row[shingle_ends],
                np.diff(sizes_to_offsets(shingle_counts)[text_offsets]),
            )
            for hash_row in shingle_hashes
        ]
    )


def _wrap_to_int32(value: Column) -> Column:
    """Return the value modulo 2**32 as a signed 32-bit integer."""
    return F.shiftright(F.shiftleft(value.cast("long"), 32), 32).cast("int")
