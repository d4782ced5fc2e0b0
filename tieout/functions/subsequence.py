"""Vectorized similarity scoring for a batch of name pairs within a task.

Spark has no longest common subsequence (LCS) function. This module implements the bit-vector recurrence of Crochemore,
Iliopoulos, Pinzon and Reid (2001), vectorized across pairs: one name in a pair (the pattern) is encoded as a bit
vector, and each character of the other (the text) costs four array operations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters are encoded as small integers. Each side has its own padding code, which never matches.
_TEXT_PAD, _PATTERN_PAD, _FIRST_CODE = 0, 1, 2
# Arrays are split into chunks of about this many elements so that they fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


def score_pairs(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Score each ``left[i]`` against ``right[i]``. Both must be string arrays without nulls."""
    scores = np.full(len(left), 100, np.int32)
    left_lengths = _char_lengths(left)
    right_lengths = _char_lengths(right)
    # Bucket pairs by length so that one long name does not widen the whole batch.
    buckets = np.where(
        pc.equal(left, right), 0, -(-np.maximum(left_lengths, right_lengths) // 32)
    )
    for bucket in np.unique(buckets[buckets > 0]):
        for rows in iter_chunks(
            np.flatnonzero(buckets == bucket), _CHUNK_SIZE // (16 * bucket)
        ):
            patterns, texts = _encode(left.take(rows), right.take(rows))
            lcs_lengths = _compute_lcs_lengths(
                _pack(patterns == column[:, None]) for column in texts.T
            )
            scores[rows] = _score_from_lcs(
                lcs_lengths, left_lengths[rows] + right_lengths[rows]
            )
    return scores


def advance_lcs_state(state: np.ndarray, match_mask: np.ndarray) -> None:
    """Advance the recurrence by one text character, updating ``state`` in place.

    ``match_mask`` marks where that character occurs in the pattern, and is overwritten. Axis 0 indexes the pattern's
    machine words. After the last step, the number of zeros in the first ``n`` bits of ``state`` is the LCS length of
    the text and the pattern's first ``n`` characters.
    """
    match_mask &= state
    total = state + match_mask
    if len(total) > 1:
        _propagate_carry(total, total < state)
    state ^= match_mask
    state |= total


def iter_chunks(positions: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield consecutive chunks of at most ``size`` items."""
    size = max(size, 1)
    return (positions[start : start + size] for start in range(0, len(positions), size))


def _char_lengths(names: pa.Array) -> np.ndarray:
    """Return the number of code points in each name."""
    return pc.utf8_length(names).to_numpy()


def _to_code_point_matrix(names: pa.Array, width: int) -> np.ndarray:
    """Return a code point matrix with one space-padded row per name. No name may be longer than ``width``."""
    padded = pc.utf8_rpad(names, width)
    text = str(
        padded.buffers()[2][: pc.sum(pc.binary_length(padded), min_count=0).as_py()],
        "utf-8",
    )
    return np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(names), width)


def _score_from_lcs(lcs_lengths: np.ndarray, total_lengths: np.ndarray) -> np.ndarray:
    # Dividing first is part of the definition: an LCS of 23 with a total length of 80 scores 57 this way, not 58.
    return np.where(
        total_lengths == 0,
        100,
        np.rint(100 * (2 * lcs_lengths / np.maximum(total_lengths, 1))),
    )


def _compute_lcs_lengths(match_masks: Iterable[np.ndarray]) -> np.ndarray:
    state = None
    for match_mask in match_masks:
        if state is None:
            state = ~np.zeros_like(match_mask)
        advance_lcs_state(state, match_mask)
    return np.bitwise_count(~state).sum(axis=0, dtype=np.int32)


def _propagate_carry(words: np.ndarray, overflowed: np.ndarray) -> None:
    while (carry := overflowed[:-1]).any():
        words = words[1:]
        words += carry
        overflowed = carry & (words == 0)


def _encode(patterns: pa.Array, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Encode both sides as matrices of character codes. Patterns are padded to a width of 32 or a multiple of 64."""
    max_length = _char_lengths(patterns).max()
    pattern_points = _to_code_point_matrix(
        patterns, 32 if max_length <= 32 else -(-max_length // 64) * 64
    )
    text_points = _to_code_point_matrix(texts, _char_lengths(texts).max(initial=1))
    in_patterns = (
        np.bincount(pattern_points.ravel(), minlength=text_points.max() + 1) > 0
    )
    codes = np.full(
        len(in_patterns), _TEXT_PAD, np.min_scalar_type(_FIRST_CODE + in_patterns.sum())
    )
    codes[in_patterns] = _FIRST_CODE + np.arange(in_patterns.sum())
    return tuple(
        np.where(
            np.arange(points.shape[1], dtype=np.int32) < _char_lengths(names)[:, None],
            codes.take(points),
            pad,
        )
        for names, points, pad in (
            (patterns, pattern_points, _PATTERN_PAD),
            (texts, text_points, _TEXT_PAD),
        )
    )


def _pack(bits: np.ndarray) -> np.ndarray:
    word_dtype = "<u4" if bits.shape[1] == 32 else "<u8"
    return (
        np.packbits(bits, bitorder="little")
        .view(word_dtype)
        .reshape(len(bits), -(-bits.shape[1] // 64))
        .T
    )
