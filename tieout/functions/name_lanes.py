"""Bit-parallel comparison of a batch of queries with all small name groups, 64 groups per machine word.

Few large groups can be pruned when the threshold is low or all names have similar suffixes. When many queries search
the same names, it is cheaper to run the LCS recurrence on the union masks of all small groups, with one bit (a lane)
per group. A cell of the dynamic programming table then costs a few operations for thousands of groups, and many cells
can be skipped: the threshold confines matches to a band along the diagonal, and queries with a common suffix share the
rows for that suffix. Only the groups that reach the threshold are expanded.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tieout.functions.name_groups import (
    NUM_CHAR_CLASSES,
    LEAF_GROUP_SIZE,
    GroupTree,
    Letters,
    NameGroups,
)
from tieout.functions.similarity import min_ratio_for_threshold
from tieout.functions.subsequence import iter_chunks

# These settings affect performance only, never results.
# Queries with the same length and range are batched if they cover at least this many pairs.
_CROWD_PAIRS = 1 << 18
# The group size doubles at each of these thresholds, where most of the larger groups can still be pruned.
_DOUBLING_FLOORS = (66, 74)
# The table grows quadratically with name length, so longer names use the regular tree search.
_WIDEST = 64
# Splitting a run copies all cells. Above this ratio of runs to queries, sharing rows no longer offsets that cost.
_MOST_RUNS = 0.8
_WORDS_AT_ONCE, _VISITS_AT_ONCE = 1 << 14, 1 << 16


class BitParallelNameGroups(NameGroups):
    """:class:`NameGroups` for many queries. Order both names and queries by length and suffix for best performance."""

    def _tree(self, names: Letters, width: int, fan_out: int) -> GroupTree:
        return (
            _BitParallelTree(names, width, fan_out)
            if width <= _WIDEST
            else super()._tree(names, width, fan_out)
        )


class _BitParallelTree(GroupTree):
    """A tree in which batched queries start at the small groups that pass a bit-parallel prefilter."""

    def __init__(self, names: Letters, width: int, fan_out: int):
        super().__init__(names.outlines(width), fan_out)
        self._names, self._layers = names, {}

    def walk(
        self,
        queries: Letters,
        ranges: np.ndarray,
        thresholds: np.ndarray,
        cutoffs: Sequence[int] = (0,),
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Like :meth:`GroupTree.walk`, but iterate over ``cutoffs`` once per chunk of queries."""
        for rows, *subranges in _rebatch_visits(
            self._narrowed(queries, ranges, thresholds)
        ):
            for cutoff, idx, leaves in super().walk(
                queries[rows], np.column_stack(subranges), thresholds[rows], cutoffs
            ):
                yield cutoff, rows[idx], leaves

    def _narrowed(
        self, queries: Letters, ranges: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield ``(query indices, start, end)`` batches of the subranges that may reach each query's threshold."""
        doublings = np.searchsorted(_DOUBLING_FLOORS, thresholds, "right")
        sizes = ranges[:, 1] - ranges[:, 0]
        is_unbatched = sizes > 0
        eligible = np.flatnonzero(sizes * len(sizes) >= _CROWD_PAIRS)
        # Ranges are treated as equivalent if they span the same runs of equal-length names.
        run_ids = np.cumsum(np.diff(self._names.lengths, prepend=-1) != 0)
        key_parts = np.array(
            [
                *run_ids[ranges[eligible] - [0, 1]].T,
                doublings[eligible],
                queries.lengths[eligible],
            ]
        )
        batch_keys = np.ravel_multi_index(
            key_parts, key_parts.max(axis=1, initial=0) + 1
        )
        eligible = eligible[np.argsort(batch_keys, kind="stable")]
        _, counts = np.unique(batch_keys, return_counts=True)
        ends = np.cumsum(counts)
        for batch_idx in np.flatnonzero(
            counts * sizes[eligible[ends - 1]] >= _CROWD_PAIRS
        ):
            batch = eligible[ends[batch_idx] - counts[batch_idx] : ends[batch_idx]]
            is_unbatched[batch] = False
            yield from self._reaching(
                queries,
                ranges,
                thresholds,
                batch,
                LEAF_GROUP_SIZE << doublings[batch[0]],
            )
        yield np.array([np.flatnonzero(is_unbatched), *ranges[is_unbatched].T])

    def _reaching(
        self,
        queries: Letters,
        ranges: np.ndarray,
        thresholds: np.ndarray,
        batch: np.ndarray,
        size: int,
    ) -> Iterator[np.ndarray]:
        """Yield the :meth:`_narrowed` subranges for one batch of queries, using groups of ``size`` names."""
        start = ranges[batch, 0].min()
        end = ranges[batch, 1].max()
        query_len = queries.lengths[batch[0]]
        name_lengths = self._names.lengths[start:end]
        longest = int(name_lengths.max())
        groups = slice(start // size, -(-end // size))
        edges = np.clip(size * np.arange(groups.start, groups.stop + 1), start, end)
        shortest = np.minimum.reduceat(name_lengths, edges[:-1] - start)
        masks = _pack_bits(self._layer(size)[:longest, :, groups])
        for rows in iter_chunks(batch, _WORDS_AT_ONCE // masks.shape[-1]):
            cutoffs, cutoff_idx = np.unique(thresholds[rows], return_inverse=True)
            required_lcs = np.ceil(
                min_ratio_for_threshold(cutoffs)[:, None] * (query_len + shortest) / 2
            ).astype(np.int64)
            if (min_lcs := required_lcs.min()) > min(query_len, longest):
                continue
            hits = _pack_bits(required_lcs <= min(query_len, longest))[cutoff_idx]
            if min_lcs > 0:
                max_unmatched = (longest - required_lcs).astype(np.uint8)
                limit_bits = [
                    _pack_bits(max_unmatched & (1 << bit))[cutoff_idx]
                    for bit in range(longest.bit_length())
                ]
                hits &= _mask_count_at_most(
                    _compute_unmatched_masks(
                        masks, queries[rows], query_len - min_lcs, longest - min_lcs
                    ),
                    limit_bits,
                )
            idx, lanes = _find_set_bits(hits)
            self.compared += len(rows) * len(shortest)
            for chunk in iter_chunks(np.arange(len(idx)), _VISITS_AT_ONCE):
                yield np.array(
                    [
                        rows[idx[chunk]],
                        *np.clip(
                            edges[lanes[chunk] + [[0], [1]]],
                            *ranges[rows[idx[chunk]]].T,
                        ),
                    ]
                )

    def _layer(self, size: int) -> np.ndarray:
        """Return cached union masks for groups of ``size`` names, indexed by position from the end, class and group."""
        if size not in self._layers:
            names = self._names
            positions, rows = np.nonzero(
                np.arange(names.lengths.max())[:, None] < names.lengths
            )
            self._layers[size] = np.zeros(
                (names.lengths.max(), NUM_CHAR_CLASSES, -(-len(names.lengths) // size)),
                bool,
            )
            self._layers[size][
                positions, names.classes[names.starts[rows] + positions], rows // size
            ] = True
        return self._layers[size]


def _compute_unmatched_masks(
    masks: np.ndarray, queries: Letters, max_lag: int, max_lead: int
) -> list[np.ndarray]:
    """Return, for each position in the union ``masks`` and each query, the lanes that gain no match there.

    All queries must have the same length. A character can match at most ``max_lag`` positions before its own and
    ``max_lead`` positions after it.
    """
    unmatched = []
    for step, (parent_runs, classes) in enumerate(_iter_suffix_runs(queries)):
        if parent_runs is not None:
            unmatched = [bits.take(parent_runs, axis=0) for bits in unmatched]
        carry = None
        for position in range(
            max(step - max_lag, 0), min(step + max_lead + 1, len(masks))
        ):
            matched = masks[position].take(classes, axis=0)
            if carry is not None:
                matched |= carry
            if position < len(unmatched):
                matched &= unmatched[position]
                unmatched[position] ^= matched
            else:
                unmatched.append(~matched)
            if carry is not None:
                unmatched[position] |= carry
            carry = matched
    return unmatched


def _iter_suffix_runs(names: Letters) -> Iterator[tuple[np.ndarray | None, np.ndarray]]:
    """Step through equal-length names from the end, yielding the runs of adjacent names that still share a suffix.

    Each step yields the runs' parent indices (``None`` if no run has split) and their character classes. The last step
    has one run per name.
    """
    is_start = np.arange(len(names.lengths)) == 0
    run_ids = np.zeros(len(names.lengths), np.intp)
    for step in range(length := names.lengths[0]):
        classes = names.classes[names.starts + step]
        is_start[1:] |= (classes[1:] != classes[:-1]) | (step == length - 1)
        is_start |= np.count_nonzero(is_start) > _MOST_RUNS * len(is_start)
        yield (
            run_ids[is_start] if np.count_nonzero(is_start) > run_ids[-1] + 1 else None
        ), classes[is_start].astype(np.intp)
        run_ids = np.cumsum(is_start) - 1


def _mask_count_at_most(
    marks: list[np.ndarray], limit_bits: list[np.ndarray]
) -> np.ndarray:
    """Return the lanes whose count of set bits across ``marks`` does not exceed the limit.

    ``limit_bits`` holds the limit's binary digits, least significant first. The masks are summed three at a time with
    full adders, which consumes ``marks``.
    """
    exceeds = np.zeros_like(marks[0])
    for limit_bit in limit_bits:
        sum_bit, carries = marks.pop(), []
        while marks:
            addend = marks.pop()
            carries.append(sum_bit & addend)
            sum_bit ^= addend
            if marks:
                carries[-1] |= np.bitwise_and(sum_bit, marks[-1], out=addend)
                sum_bit ^= marks.pop()
        # The most significant bit in which the sum and the limit differ determines the result.
        exceeds = exceeds & sum_bit | (exceeds | sum_bit) & ~limit_bit
        marks = carries
    return ~exceeds


def _rebatch_visits(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup ``batches`` into batches of about ``_VISITS_AT_ONCE`` columns."""
    buffer, buffer_size = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffer_size := buffer_size + batch.shape[1]) >= _VISITS_AT_ONCE:
            yield from np.array_split(
                np.concatenate(buffer, axis=1), buffer_size // _VISITS_AT_ONCE, axis=1
            )
            buffer, buffer_size = [], 0
    if buffer_size:
        yield np.concatenate(buffer, axis=1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into zero-padded 64-bit words."""
    packed = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 8), np.uint8)
    packed[..., : -(-bits.shape[-1] // 8)] = np.packbits(
        bits, axis=-1, bitorder="little"
    )
    return packed.view("<u8")


def _find_set_bits(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and lane index of each set bit."""
    byte_view = words.view(np.uint8)
    nonzero_bytes = np.flatnonzero(byte_view != 0)
    set_bits = np.flatnonzero(
        np.unpackbits(byte_view.take(nonzero_bytes), bitorder="little").view(bool)
    )
    return np.divmod(
        8 * nonzero_bytes[set_bits >> 3] + (set_bits & 7), 8 * byte_view.shape[1]
    )
