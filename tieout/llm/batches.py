"""Shared executor-side helpers that process batches of texts as flat byte and word arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.llm.frames import null_to_empty

# Tasks process about this many bytes of text at a time to bound memory use. A longer text gets its own slice.
SLICE_BYTES = 2 << 20
SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BIT_VOTES_BY_BYTE = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF, treating null as an empty string."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(batch[row_slice]) for row_slice in iter_slices(batch, size)
            )

    return F.arrow_udf(process_batches, return_type)(null_to_empty(text))


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``size`` bytes. A larger row gets its own slice."""
    _, offsets = to_byte_buffer(texts)
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield slice(start, end)
        start = end


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all texts, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the inverse of :func:`to_byte_buffer`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from fields of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    return values ^ (values >> 32)


def sum_bit_votes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the set-minus-unset count of each bit, lowest first, for consecutive groups of 64-bit hashes."""
    bin_offsets = np.repeat(256 * np.arange(len(sizes)), sizes)
    # A histogram of byte values gives the votes for all eight bits at once.
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(sizes))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    return np.hstack(
        [histogram.reshape(-1, 256) @ _BIT_VOTES_BY_BYTE for histogram in histograms]
    ).astype(np.int64)


@dataclass
class Words:
    """The words of a batch of texts, concatenated in ``data`` with one space after each word.

    Word ``i`` starts at byte ``starts[i]``, and text ``t`` spans the words from ``first[t]`` up to ``first[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> "Words":
        """Split texts on the ASCII ``separators``, which include the space. ``lower`` lowercases A to Z only."""
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        data, offsets = to_byte_buffer(texts)
        delimited = np.insert(data, offsets[1:], SPACE).tobytes()
        data = np.frombuffer(
            delimited.translate(
                translation_table.lower() if lower else translation_table
            ),
            np.uint8,
        )
        keep_mask = data != SPACE
        boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        keep_mask[ends] = True
        text_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        return cls(data[keep_mask], sizes_to_offsets(ends - starts + 1), text_offsets)

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def spellings(self) -> pa.Array:
        """Return each word as a string, including its trailing space."""
        return to_string_array(self.data, self.starts)

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, as an array of shape ``(2, n_words)``."""
        dict_encoded = self.spellings().view(pa.binary()).dictionary_encode()
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                dict_encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        return (
            np.frombuffer(digests, np.uint64)
            .reshape(-1, 2)
            .T.take(dict_encoded.indices.to_numpy(), axis=1)
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words that fall in any ``[start, end)`` range."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )

    def stretches(self, mask: np.ndarray) -> pa.Array:
        """Return each text's maximal runs of words selected by ``mask``, as zero-based ``(start, end)`` word spans."""
        is_boundary = np.zeros(len(self) + 1, bool)
        is_boundary[self.first] = True
        is_boundary[1:-1] |= mask[1:] != mask[:-1]
        starts = np.flatnonzero(mask & is_boundary[:-1])
        ends = np.flatnonzero(mask & is_boundary[1:]) + 1
        text_starts = self.first[self.text_of(starts)]
        return to_list_array(
            to_struct_array(start=starts - text_starts, end=ends - text_starts),
            np.searchsorted(starts, self.first),
        )
