"""Task-local branch-and-bound search that prunes a whole group of names for the cost of scoring one pair.

The longest common subsequence (LCS) recurrence represents a name as bitmasks of the positions of each character. The
union of several names' masks (``Outlines``) matches, at each position, any character that one of them has there. No
member has a longer LCS with another name than the union does, so one run of the recurrence gives an upper bound on all
their scores. Positions are counted from the end, because company names share industry terms and legal suffixes, and
names with similar suffixes give a tight bound.

Groups are nested into a tree, and a search expands only those whose bound reaches the query's threshold. The more names
there are, the more similar adjacent names become, and the larger the groups that can be pruned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import merge
from itertools import starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.functions.subsequence import advance_lcs_state

# The space, each Latin letter and each digit map to distinct classes. Class collisions only loosen a bound.
NUM_CHAR_CLASSES = 64
# Supported mask widths, in characters. Characters beyond the largest width are assumed to match.
WIDTH_BUCKETS = (32, 64, 256, 1024)
LEAF_GROUP_SIZE = 4

# A best-first search runs one pass per cutoff, expanding the groups whose bound reaches it.
_SCORE_CUTOFFS = (90, 80, 74, *range(70, 44, -2), 42, 36, 26, 0)
_BOUNDS_BATCH_SIZE = 1 << 15
# Each visit is one array column: query index, group or leaf index, and the upper bound on their score.
_EMPTY_VISITS = np.zeros((3, 0), np.int32)


@dataclass(frozen=True)
class Letters:
    """Names encoded as character classes in one flat array, with each name stored in reverse."""

    classes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, names: pa.Array) -> "Letters":
        """Encode a string array that contains no nulls."""
        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(names)], names), pa.scalar("", names.type)
        )[0].as_py()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_letter_or_space = (code_points == ord(" ")) | (code_points - ord("a") < 26)
        lengths = pc.utf8_length(names).to_numpy().astype(np.int64)
        classes = (code_points & 31).astype(np.uint8) | (~is_letter_or_space).view(
            np.uint8
        ) << 5
        return cls(classes[::-1].copy(), len(code_points) - np.cumsum(lengths), lengths)

    def __getitem__(self, rows: np.ndarray) -> "Letters":
        return Letters(self.classes, self.starts[rows], self.lengths[rows])

    def outlines(self, width: int) -> "Outlines":
        """Build the position bitmasks, treating each name as a single-member group."""
        bits = min(width, 64)
        counts = np.minimum(self.lengths, width)
        masks = np.zeros(
            (width // bits, len(counts), NUM_CHAR_CLASSES), f"<u{bits // 8}"
        )
        rows = np.repeat(np.arange(len(counts)), counts)
        positions = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        idx = (
            positions // bits * len(counts) + rows
        ) * NUM_CHAR_CLASSES + self.classes[self.starts[rows] + positions]
        np.add.at(masks.reshape(-1), idx, 1 << (positions % bits).astype(masks.dtype))
        return Outlines(masks, self.lengths, self.lengths)


@dataclass(frozen=True)
class Outlines:
    """Union ``masks`` of name groups, indexed by word, group and class, with each group's min and max name length."""

    masks: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray


class GroupTree:
    """A search tree over ``leaves``, which should be ordered so that similar names are adjacent.

    Bottom-level groups have ``LEAF_GROUP_SIZE`` leaves, and higher groups have ``fan_out`` child groups. ``compared``
    counts the comparisons of a query with a group or leaf.
    """

    def __init__(self, leaves: Outlines, fan_out: int = LEAF_GROUP_SIZE):
        self.compared = 0
        self._levels = [_TreeLevel(leaves, LEAF_GROUP_SIZE)]
        while len(self._levels[-1].groups.shortest) > 1:
            self._levels.append(_TreeLevel(self._levels[-1].groups, fan_out))
        self._spans = np.cumprod([1, *(level.fan_out for level in self._levels)])

    def walk(
        self,
        queries: Letters,
        ranges: np.ndarray,
        thresholds: np.ndarray,
        cutoffs: Sequence[int] = (0,),
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(cutoff, query indices, leaf indices)`` batches of every leaf that may reach its query's threshold.

        ``ranges`` has one half-open range of leaves per query. ``cutoffs`` must descend and end in 0; each one expands
        the groups whose bound reaches it. The caller may raise ``thresholds`` in place during iteration.
        """
        ready, deferred = self._entrances(ranges), [_VisitQueue() for _ in self._spans]
        batch_sizes = [
            _BOUNDS_BATCH_SIZE,
            *(_BOUNDS_BATCH_SIZE // level.fan_out for level in self._levels),
        ]
        for cutoff in cutoffs:
            # An empty batch lets a caller merging several trees finish the previous cutoff in all of them first.
            yield cutoff, *_EMPTY_VISITS[:2]
            ready = [
                np.concatenate([visits, *queue.take(cutoff)], axis=1)
                for visits, queue in zip(ready, deferred)
            ]
            while any(sizes := [visits.shape[1] for visits in ready]):
                # Process full batches bottom-up to bound memory, and partial ones top-down to fill the lower levels.
                full_levels = np.flatnonzero(np.greater_equal(sizes, batch_sizes))
                height = (
                    full_levels[0] if len(full_levels) else np.flatnonzero(sizes)[-1]
                )
                visits, ready[height] = np.split(
                    ready[height], [batch_sizes[height]], axis=1
                )
                visits = visits.compress(visits[2] >= thresholds[visits[0]], axis=1)
                if height == 0:
                    yield cutoff, *visits[:2]
                elif visits.size:
                    children = self._open(
                        height - 1, visits, queries, ranges, thresholds
                    )
                    ready[height - 1] = np.concatenate(
                        [
                            ready[height - 1],
                            children.compress(children[2] >= cutoff, axis=1),
                        ],
                        axis=1,
                    )
                    deferred[height - 1].add(
                        children.compress(children[2] < cutoff, axis=1)
                    )

    def _entrances(self, ranges: np.ndarray) -> list[np.ndarray]:
        """Return the initial visits for each height: the one or two lowest groups that cover each range."""
        heights = np.searchsorted([0, *self._spans[1:]], ranges[:, 1] - ranges[:, 0])
        initial_visits = [_EMPTY_VISITS]
        for height, span in enumerate(self._spans[1:], 1):
            rows = np.flatnonzero(heights == height)
            first = ranges[rows, 0] // span
            last = (ranges[rows, 1] - 1) // span
            rows = np.append(rows, rows[last > first])
            groups = np.append(first, last[last > first])
            initial_visits.append(
                np.array([rows, groups, np.full(len(rows), 100)], np.int32)
            )
        return initial_visits

    def _open(
        self,
        height: int,
        visits: np.ndarray,
        queries: Letters,
        ranges: np.ndarray,
        thresholds: np.ndarray,
    ) -> np.ndarray:
        """Expand groups into visits to their children at ``height`` that are in range and may reach the threshold."""
        level = self._levels[height]
        lengths = queries.lengths[visits[0]]
        order = np.argsort(
            lengths.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        rows, groups = visits[:2].take(order, axis=1).astype(np.intp)
        first, last = (ranges.take(rows, axis=0).T - [[0], [1]]) // self._spans[
            height
        ] - groups * level.fan_out
        self.compared += int(
            (np.minimum(last + 1, level.fan_out) - np.maximum(first, 0)).sum()
        )
        bounds = level.bounds(queries[rows], groups)
        hits = np.flatnonzero(bounds >= thresholds[rows].repeat(level.fan_out))
        parents = hits // level.fan_out
        child_offsets = hits - parents * level.fan_out
        visits = np.array(
            [
                rows[parents],
                groups[parents] * level.fan_out + child_offsets,
                bounds[hits],
            ],
            np.int32,
        )
        return visits.compress(
            (first[parents] <= child_offsets) & (child_offsets <= last[parents]), axis=1
        )


class NameGroups:
    """A name index with one tree per width in ``WIDTH_BUCKETS``, so that one long name does not widen every mask."""

    def __init__(self, names: Letters, fan_out: int = LEAF_GROUP_SIZE):
        buckets = np.searchsorted(WIDTH_BUCKETS[:-1], names.lengths)
        rows_by_width = {
            WIDTH_BUCKETS[bucket]: np.flatnonzero(buckets == bucket)
            for bucket in np.unique(buckets)
        }
        self._trees = {
            self._tree(names[rows], width, fan_out): rows
            for width, rows in rows_by_width.items()
        }

    @property
    def compared(self) -> int:
        """The number of comparisons of a query with a group or name so far."""
        return sum(tree.compared for tree in self._trees)

    def candidates(
        self,
        queries: Letters,
        ranges: np.ndarray,
        thresholds: np.ndarray,
        best_first: bool = False,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(query indices, name indices)`` batches as in :meth:`GroupTree.walk`.

        Set ``best_first`` when raising ``thresholds`` during iteration.
        """

        def search_tree(tree: GroupTree, name_rows: np.ndarray) -> Iterator[tuple]:
            hits = tree.walk(
                queries,
                np.searchsorted(name_rows, ranges),
                thresholds,
                _SCORE_CUTOFFS if best_first else (0,),
            )
            return ((cutoff, rows, name_rows[leaves]) for cutoff, rows, leaves in hits)

        batches = merge(
            *starmap(search_tree, self._trees.items()), key=itemgetter(0), reverse=True
        )
        return ((rows, names) for _, rows, names in batches if len(rows))

    def _tree(self, names: Letters, width: int, fan_out: int) -> GroupTree:
        return GroupTree(names.outlines(width), fan_out)


class _TreeLevel:
    """Consecutive ``children`` combined into ``groups`` of ``fan_out``. Siblings are contiguous in memory."""

    def __init__(self, children: Outlines, fan_out: int):
        self.fan_out = fan_out
        num_words = len(children.masks)
        num_children = len(children.shortest)
        # Pad the last group by repeating its last child, which leaves the union unchanged.
        idx = np.minimum(
            np.arange(0, num_children, fan_out) + np.arange(fan_out)[:, None],
            num_children - 1,
        )
        masks = children.masks.take(idx, axis=1)
        shortest = children.shortest[idx]
        longest = children.longest[idx]
        self.groups = Outlines(
            np.bitwise_or.reduce(masks, axis=1),
            shortest.min(axis=0),
            longest.max(axis=0),
        )
        self._masks = np.moveaxis(masks, 1, -1).copy().reshape(num_words, -1, fan_out)
        word_type = masks.dtype.type
        word_bits = 8 * masks.itemsize
        self._shortest = shortest.T.astype(np.float32, order="C")
        self._beyond = np.maximum(longest.T - word_bits * num_words, 0).astype(
            np.float32, order="C"
        )
        required_bits = np.clip(
            self._shortest - word_bits * np.arange(num_words)[:, None, None],
            0,
            word_bits,
        )
        self._optional = ~word_type(0) << required_bits.astype(word_type)

    def bounds(self, queries: Letters, groups: np.ndarray) -> np.ndarray:
        """Return each query's score upper bound for each child of its group. ``queries`` must be sorted by length."""
        state = ~np.zeros(
            (len(self._masks), len(groups), self.fan_out), self._masks.dtype
        )
        offsets = groups * NUM_CHAR_CLASSES
        for step, first in enumerate(
            queries.lengths.searchsorted(
                np.arange(queries.lengths[-1]), "right"
            ).tolist()
        ):
            classes = queries.classes[step:].take(queries.starts[first:])
            advance_lcs_state(
                state[:, first:], self._masks.take(offsets[first:] + classes, axis=1)
            )
        matched = ~state
        query_len = queries.lengths.astype(np.float32).repeat(self.fan_out)
        lcs_len = np.minimum(
            _bits(matched) + self._beyond.take(groups, axis=0).ravel(), query_len
        )
        # Each match beyond the shortest name's length requires a name that is one character longer.
        name_len = self._shortest.take(groups, axis=0).ravel() + _bits(
            matched & self._optional.take(groups, axis=1)
        )
        total_len = query_len + np.maximum(name_len, lcs_len)
        # Add slightly more than 0.5 before truncating, so that floating-point error never lowers a bound.
        return (
            100.501 - 100 * (total_len - 2 * lcs_len) / np.maximum(total_len, 1)
        ).astype(np.int8)


class _VisitQueue:
    """A priority queue of visits, each deferred until the cutoff drops to its bound."""

    def __init__(self):
        self._sorted, self._new = [], []

    def add(self, visits: np.ndarray) -> None:
        self._new.append(visits)

    def take(self, cutoff: int) -> list[np.ndarray]:
        if self._new:
            unsorted, self._new = np.concatenate(self._new, axis=1), []
            self._sorted.append(
                unsorted.take(
                    np.argsort(unsorted[2].astype(np.int8), kind="stable"), axis=1
                )
            )
        runs = [(run, run[2].searchsorted(np.int32(cutoff))) for run in self._sorted]
        self._sorted = [run[:, :split_idx] for run, split_idx in runs if split_idx]
        return [run[:, split_idx:] for run, split_idx in runs]


def _bits(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=0, dtype=np.float32).ravel()
