"""Exact similarity join for names, implemented as an equi-join on short substrings. There are no false negatives.

Two names that reach a threshold differ by a bounded number of edits: deletions from the longer name and
insertions into it. Split the longer name into segments at fixed offsets and scan them in order, counting edits.
Segments eventually outnumber edits, and at the first point where they do (as in Pass-Join; Li et al., 2011):

* segment ``i`` is unedited and has exactly ``i`` edits before it, so it occurs in the shorter name at one of
  a few known offsets;
* the previous segment has at most one edit, so the character preceding that occurrence is one of the last
  two (three, with one-character segments) preceding the segment.

The join key is the segment plus that character. It excludes ``i``, so the shorter name is shuffled once per offset
rather than once per edit combination. Three-character keys quickly become skewed, so a key's entries are never
cross-joined. They are shuffled to one task and searched by a secondary key: ``i``, the longer name's length (which the
edits so far restrict to a narrow range), and then its suffix. In that order, adjacent names form similar groups that
:mod:`~tieout.functions.name_groups` prunes as a unit, and hotter keys produce larger groups. On the hottest keys,
thousands of probes query the same range, and :mod:`~tieout.functions.name_lanes` processes them together.

Below ``LOWEST_THRESHOLD``, or when both names are very long, no substring is selective enough to be worth indexing.
These names are keyed by length alone and rely on the secondary key and group pruning.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.memory import release_unused_memory
from tieout.functions.name_groups import WIDTH_BUCKETS, Letters
from tieout.functions.name_lanes import BitParallelNameGroups
from tieout.functions.packs import PACK, PackedBatches, packed
from tieout.functions.similarity import min_ratio_for_threshold
from tieout.functions.subsequence import iter_chunks, score_pairs
from tieout.sizing import task_count

# Below this threshold most segments are single characters, which are not selective.
LOWEST_THRESHOLD = 70
MOST_ENTRIES_PER_NAME = 700
NAMES_PER_PORTION = 40_000
SHARD = "shard"
IS_PROBE = "start is not null"

# The number of probes per name is quadratic in the allowed edits, which limits the length worth indexing.
_MOST_INSERTED, _LONGEST_PROBE = 16.5, 500
_ANY_LENGTH = 2**31 - 1
# Sentinel ``start`` for probes keyed by name length or suffix rather than by a substring at an offset.
_WHOLE_NAME = -1
# Exclusive upper bound on segment width.
_WIDTHS = 16
# Batch sizes for the search, so that a hot key does not increase a task's working memory. Entries for long
# names are weighted more heavily.
_PROBES_AT_ONCE = 1 << 15
_SEGMENTS_AT_ONCE = 1 << 14
# Each probe has several edit combinations, and enumerating them takes far more memory than the resulting ranges.
_MIXED_AT_ONCE = 1 << 12
# A task copies and sorts the names of at most this many probes, and as many segments, at a time. An entry's
# weight increases by one for every ``_BYTES_PER_ENTRY`` bytes of its name.
_ENTRIES_PER_SLICE, _BYTES_PER_ENTRY = 1 << 17, 64

# Takes the pairs found in one shard and returns those the task should emit.
BatchFilter = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def max_edit_ratio(threshold: int) -> float:
    """Return the maximum edits per character of the shorter name for a pair that reaches ``threshold``."""
    return (
        2
        * (1 - min_ratio_for_threshold(threshold))
        / min_ratio_for_threshold(threshold)
    )


def repartition_for_indexing(names: DataFrame, count: int) -> DataFrame:
    """Repartition ``count`` names across enough tasks to shuffle their entries without spilling.

    Spark sizes tasks by the stored names, which are a few hundred times smaller than their entries.
    """
    if count <= NAMES_PER_PORTION:
        return names
    return names.repartition(
        task_count(names.sparkSession, count / NAMES_PER_PORTION), *names.columns
    )


def with_shard(entries: DataFrame, num_shards: int) -> DataFrame:
    """Add the ``SHARD`` column, derived from each entry's key."""
    return entries.withColumn(SHARD, F.pmod("key", F.lit(num_shards)).cast("int"))


@dataclass(frozen=True)
class SegmentIndex:
    """Builds index entries for one threshold and searches co-located entries for matches.

    Each ``form`` belongs to a ``side`` and is matched against the side given by ``seeks``. A pair must be equal on the
    ``within`` columns and differ on the ``apart`` columns. ``reach`` is a number or SQL expression that limits the edits
    per character when scanning a name. Values below :func:`max_edit_ratio` miss some pairs. Setting ``ending`` recovers
    many of them by also pairing names that share a suffix of that length, treated as having no preceding edits.
    To resume an earlier search, pass its ``reach`` as ``done``.
    """

    threshold: int
    within: Sequence[str] = ()
    apart: Sequence[str] = ()
    reach: float | str = 1.0
    done: float = 0.0
    ending: int = 0

    @property
    def longest_probe(self) -> int:
        """Maximum length of the shorter name in a pair matched by segments, e.g. 64 at threshold 75."""
        if self.threshold < LOWEST_THRESHOLD:
            return -1
        return min(int(_MOST_INSERTED / (1 - self._ratio)), _LONGEST_PROBE)

    def entries(self, names: DataFrame) -> DataFrame:
        """Build each name's segments (used when it is the longer of a pair) and probes (when it is the shorter).

        A segment has exactly ``edits`` edits before it. A probe begins at offset ``start`` after at most that many.
        """
        names = names.withColumn("length", F.length("form"))
        substring_dfs = (
            [self._segments(names), self._probes(names)]
            if self.longest_probe >= 0
            else []
        )
        suffix_dfs = [self._by_ending(names)] if substring_dfs and self.ending else []
        return reduce(
            DataFrame.union, [*substring_dfs, *suffix_dfs, self._by_length(names)]
        )

    def matches(
        self,
        entries: DataFrame,
        compared: Accumulator,
        keep: BatchFilter = iter,
        tasks: int = 0,
    ) -> DataFrame:
        """Find pairs that reach the threshold within each ``SHARD``. Output is in small batches and may have duplicates.

        The result has the ``within`` columns, ``longer``, that name's ``side``, ``shorter``, the ``edits`` before the
        segment and the ``score``. The number of comparisons is added to ``compared``. If the entries are not already
        partitioned by shard, set ``tasks`` to shuffle them as packed batches into that many partitions.
        """
        template_df = entries.selectExpr(
            *self.within,
            "form as longer",
            "side",
            "edits",
            "form as shorter",
            "0 as score",
        )
        batch_size = _ENTRIES_PER_SLICE

        def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = (
                PackedBatches(batches, "form")
                if tasks
                else pa.Table.from_batches(list(batches))
            )
            return keep(self._search(shard, compared, batch_size))

        if tasks:
            pack_batches = partial(
                packed, group=SHARD, name="form", order=["key", "edits", "start"]
            )
            entries = entries.mapInArrow(
                pack_batches, f"{SHARD} int, {PACK} binary"
            ).repartitionById(tasks, SHARD)
        return entries.groupBy(SHARD).applyInArrow(search_shard, template_df.schema)

    def _search(
        self,
        shard: PackedBatches | pa.Table | pa.RecordBatch,
        compared: Accumulator,
        batch_size: int = _ENTRIES_PER_SLICE,
    ) -> Iterator[pa.RecordBatch]:
        for entries in _iter_entry_batches(
            shard if isinstance(shard, PackedBatches) else pa.table(shard), batch_size
        ):
            yield from self._search_slice(entries, compared)
            del entries
            release_unused_memory()

    def _search_slice(
        self, entries: pa.RecordBatch, compared: Accumulator
    ) -> Iterator[pa.RecordBatch]:
        names, name_ids = _sort_by_length_and_suffix(entries["form"])
        prefix_codes = _dictionary_codes(
            pc.utf8_slice_codeunits(names, 0, -(-50 // self._slack))
        )[name_ids]
        edits = entries["edits"].to_numpy()
        within, apart = (
            [_dictionary_codes(entries[name]) for name in columns]
            for columns in (self.within, self.apart)
        )
        release_unused_memory()
        for segments, probes in self._candidates(entries, names, name_ids, compared):
            # Names that share their first segment are already matched on it.
            conditions = [
                (edits[segments] == 0)
                | (prefix_codes[segments] != prefix_codes[probes])
            ]
            conditions += [codes[segments] == codes[probes] for codes in within] + [
                codes[segments] != codes[probes] for codes in apart
            ]
            segments, probes = (
                rows[np.logical_and.reduce(conditions)] for rows in (segments, probes)
            )
            longer = entries.select([*self.within, "form", "side", "edits"]).take(
                segments
            )
            shorter = names.take(name_ids[probes])
            scores = score_pairs(longer["form"], shorter)
            pairs = longer.rename_columns({"form": "longer"}).append_column(
                "shorter", shorter
            )
            yield pairs.append_column("score", pa.array(scores)).filter(
                scores >= self.threshold
            )

    def _candidates(
        self,
        entries: pa.RecordBatch,
        names: pa.Array,
        name_ids: np.ndarray,
        compared: Accumulator,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(segments, probes)`` row indices into ``entries`` for joined pairs that may reach the threshold.

        A probe skips names that sort before its own, so names of equal length are compared in one direction only.
        """
        lengths = pc.utf8_length(names).to_numpy().astype(np.int64)
        edits = entries["edits"].to_numpy()
        keys = _dictionary_codes(entries["key"]).astype(np.int64) * (edits.max() + 1)
        segments, probes = (
            np.flatnonzero(mask)
            for mask in (entries["start"].is_null(), entries["start"].is_valid())
        )
        sort_keys = (keys[segments] + edits[segments]) * len(names) + name_ids[segments]
        segments, sort_keys = segments[np.argsort(sort_keys)], np.sort(sort_keys)
        starts = entries["start"].fill_null(0).to_numpy()
        probes = probes[np.argsort(keys[probes] * len(names) + name_ids[probes])]
        weights = _memory_weights(lengths)

        def iter_segment_ranges(probe_batch: np.ndarray) -> Iterator[np.ndarray]:
            """Yield batches of ``(rows, first, end)``: the segment ranges to search for the rows of ``probe_batch``."""
            for chunk in iter_chunks(np.arange(len(probe_batch)), _MIXED_AT_ONCE):
                probe_rows = probe_batch[chunk]
                idx, num_edits, min_len, max_len = self._mixes(
                    lengths[name_ids[probe_rows]], starts[probe_rows], edits[probe_rows]
                )
                id_bounds = np.maximum(
                    lengths.searchsorted(min_len), name_ids[probe_rows[idx]]
                ), lengths.searchsorted(max_len, "right")
                first, end = (
                    sort_keys.searchsorted(
                        (keys[probe_rows[idx]] + num_edits) * len(names) + bound
                    )
                    for bound in id_bounds
                )
                yield np.array([chunk[idx], first, end], np.int32).compress(
                    end > first, axis=1
                )

        for probe_batch in _chunk_by_weight(
            probes, weights[name_ids[probes]], _PROBES_AT_ONCE
        ):
            letters = Letters.of(names.take(name_ids[probe_batch]))
            rows, first, end = np.concatenate(
                list(iter_segment_ranges(probe_batch)), axis=1
            )
            for block, range_ids, ranges in _blocks(
                first, end, weights[name_ids[segments]]
            ):
                block_segments = segments[block]
                queries = rows[range_ids]
                groups = BitParallelNameGroups(
                    Letters.of(names.take(name_ids[block_segments]))
                )
                min_scores = np.full(len(queries), self.threshold, np.int8)
                for query_idx, segment_idx in groups.candidates(
                    letters[queries], ranges, min_scores
                ):
                    yield block_segments[segment_idx], probe_batch[queries[query_idx]]
                compared.add(groups.compared)
                del groups

    def _mixes(
        self, lengths: np.ndarray, starts: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Enumerate the edit combinations within the edit budget that align a segment with a probe.

        The four output rows are the probe index, the edit count, and the minimum and maximum length of the longer name.
        """
        ratio = self._ratio
        edit_counts = np.arange(max_edits.max() + 1)
        whole_name_rows = np.flatnonzero(starts == _WHOLE_NAME)
        # Offset of each segment if all edits are deletions. Replacing a deletion with an insertion shifts it by two.
        base_offsets = -(-50 * edit_counts // self._slack) - edit_counts
        min_edits = base_offsets.searchsorted(
            starts - 2 * (lengths * (1 - ratio)).astype(np.int64)
        )
        sizes = np.maximum(
            np.minimum(base_offsets.searchsorted(starts, "right"), max_edits + 1)
            - min_edits,
            0,
        )
        rows = np.repeat(np.arange(len(starts)), sizes)
        edits = np.arange(len(rows)) - np.repeat(
            np.cumsum(sizes) - sizes - min_edits, sizes
        )
        shifts = starts[rows] - base_offsets[edits]
        rows, edits, insertions = np.compress(
            (shifts & 1 == 0) & (shifts <= 2 * edits),
            [rows, edits, shifts >> 1],
            axis=1,
        )
        length = lengths[rows]
        min_len = np.ceil(
            (2 * (edits - insertions) + ratio * length) / (2 - ratio)
        ).astype(np.int64)
        max_len = (2 * (length - insertions) / ratio).astype(np.int64) - length
        is_feasible = (edits <= max_len - length + 2 * insertions) & (
            edits >= length * self.done
        )
        whole_name_max_len = (
            lengths[whole_name_rows] * (2 - ratio) / ratio
            if ratio > 0
            else np.full(len(whole_name_rows), _ANY_LENGTH)
        )
        unedited = [
            whole_name_rows,
            np.zeros_like(whole_name_rows),
            lengths[whole_name_rows],
            whole_name_max_len.astype(np.int64),
        ]
        return np.concatenate(
            [
                np.compress(is_feasible, [rows, edits, min_len, max_len], axis=1),
                unedited,
            ],
            axis=1,
        )

    def _segments(self, names: DataFrame) -> DataFrame:
        """Build one entry for each segment of a name and each character that may precede it."""
        ratio = self._ratio
        max_lookback = 2 if self.threshold >= 75 else 3
        return self._keyed(
            names.filter(f"length <= {int(self.longest_probe * (2 - ratio) / ratio)}")
            .selectExpr(
                "*",
                f"explode(sequence(0, int(length * least({2 * (1 - ratio)}D, {self.reach})))) as edits",
            )
            .filter(f"edits >= length * {self.done * ratio / (2 - ratio)}D")
            .selectExpr(
                "*",
                f"{self._offset('edits')} as at",
                f"{self._width('edits')} as width",
                "null as start",
            )
            .selectExpr(
                "*",
                f"explode(array_distinct(array({', '.join(map(_preceding_char_sql, range(max_lookback)))}))) as before",
            )
        )

    def _probes(self, names: DataFrame) -> DataFrame:
        """Build one entry for each substring that a segment can align with, deduplicated across edit combinations."""
        ratio = self._ratio
        insertions = f"sequence(0, least(int(length * {1 - ratio}D), edits))"
        max_edits = f"least(int(2 * (length - inserted) / {ratio}D) - 2 * (length - inserted), edits)"
        edit_counts = f"sequence(inserted, {max_edits})"
        edit_counts = (
            f"filter({edit_counts}, spent -> spent >= length * {self.done}D)"
            if self.done
            else edit_counts
        )
        span = f"({self._offset('spent')} + 2 * inserted - spent) * {_WIDTHS} + {self._width('spent')}"
        spans = f"flatten(transform({insertions}, inserted -> transform({edit_counts}, spent -> {span})))"
        return self._keyed(
            names.filter(f"length <= {self.longest_probe}")
            .selectExpr("*", f"int(length * double({self.reach})) as edits")
            .selectExpr("*", f"explode(array_distinct({spans})) as piece")
            .selectExpr(
                "*", f"int(piece div {_WIDTHS}) as at", f"piece % {_WIDTHS} as width"
            )
            .selectExpr("*", "at as start", f"{_preceding_char_sql(0)} as before")
        )

    def _by_ending(self, names: DataFrame) -> DataFrame:
        """Build a segment entry and a probe entry for each name, keyed by its suffix."""
        entries = names.selectExpr(
            "*", "0 as edits", f"explode(array(null, {_WHOLE_NAME})) as start"
        )
        return self._keyed(entries, f"right(form, {self.ending})")

    def _by_length(self, names: DataFrame) -> DataFrame:
        """Build entries for names over ``longest_probe``, keyed by the shorter name's power-of-two length bucket."""
        min_length_ratio = max(self._ratio / (2 - self._ratio), 0)
        max_band, min_band = (
            f"ceil(log2(greatest(length * {factor}D, {self.longest_probe + 1}, 1)))"
            for factor in (1, min(min_length_ratio, 1))
        )
        return self._keyed(
            names.filter(f"length > {self.longest_probe}")
            .selectExpr(
                "*", f"explode(sequence({min_band}, {max_band})) as band", "0 as edits"
            )
            .selectExpr(
                "*",
                f"explode(if(band = {max_band}, array(null, {_WHOLE_NAME}), array(null))) as start",
            ),
            "band",
        )

    def _keyed(
        self,
        entries: DataFrame,
        key: str = "substring(form, at + 1, width), width, before",
    ) -> DataFrame:
        """Hash the join key and select the columns the search needs. Out-of-bounds substrings are empty strings."""
        return entries.selectExpr(
            f"xxhash64({', '.join([key, f'if({IS_PROBE}, seeks, side)', *self.within])}) as key",
            *(
                "form",
                "side",
                "edits",
                "int(start) as start",
                *self.within,
                *self.apart,
            ),
        )

    def _width(self, segment: str) -> str:
        """Return SQL for the number of characters in a segment."""
        width, remainder = divmod(50, self._slack)
        return (
            f"({self._offset(f'{segment} + 1')} - {self._offset(segment)})"
            if remainder
            else str(width)
        )

    def _offset(self, segment: str) -> str:
        """Return SQL for a segment's start offset. There is about one segment per edit allowed by the threshold."""
        return f"int((({segment}) * 50 + {self._slack - 1}) div {self._slack})"

    @property
    def _slack(self) -> int:
        return max(100 - self.threshold, 5)

    @property
    def _ratio(self) -> float:
        return min_ratio_for_threshold(self.threshold)


def _preceding_char_sql(skipped: int) -> str:
    """Return SQL for the character preceding offset ``at``, after skipping back ``skipped`` characters."""
    return f"if(at > {skipped}, substring(form, at - {skipped}, 1), '')"


def _sort_by_length_and_suffix(forms: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct names in secondary key order, and each entry's index into them."""
    encoded = forms.dictionary_encode()
    keys = pa.table(
        {
            "length": pc.utf8_length(encoded.dictionary),
            "ending": pc.utf8_reverse(encoded.dictionary),
        }
    )
    order = pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    return (
        encoded.dictionary.take(order),
        np.argsort(order.to_numpy())[encoded.indices.to_numpy()],
    )


def _iter_entry_batches(
    entries: PackedBatches | pa.Table, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of up to ``size`` probes and ``size`` segments. Each same-key pair appears in exactly one batch."""
    for probe_rows, segment_rows in _batch_row_indices(entries, size):
        rows = np.sort(np.concatenate([probe_rows, segment_rows]))
        parts = []
        offset = 0
        for batch in entries.to_batches():
            first, end = rows.searchsorted(
                np.array([offset, offset + len(batch)], rows.dtype)
            )
            parts.append(batch.take(rows[first:end] - offset))
            offset += len(batch)
        parts = [pa.concat_batches(parts)]
        yield parts.pop()


def _batch_row_indices(
    entries: PackedBatches | pa.Table, size: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return probe and segment row indices per batch of :func:`_iter_entry_batches`. No other sort data is retained."""
    columns = [
        (
            np.array(batch["key"]),
            np.array(batch["edits"]).astype(np.uint16),
            np.array(batch["start"].is_valid()),
            (1 + np.array(pc.binary_length(batch["form"])) // _BYTES_PER_ENTRY).astype(
                np.int32
            ),
        )
        for batch in entries.to_batches()
    ]
    if not columns:
        return []
    keys, edits, is_probe, weights = map(np.concatenate, zip(*columns))
    columns.clear()
    # Keep segments with the same edit count contiguous, so that splitting into batches does not weaken group pruning.
    order = np.lexsort((edits * ~is_probe, keys, is_probe)).astype(
        np.min_scalar_type(len(keys))
    )
    segments, probes = np.split(order, [np.count_nonzero(~is_probe)])
    segment_keys = keys[segments]
    batch_indices = []
    for probe_rows in _chunk_by_weight(probes, weights[probes], size):
        in_range = segments[
            segment_keys.searchsorted(keys[probe_rows[0]]) : segment_keys.searchsorted(
                keys[probe_rows[-1]], "right"
            )
        ]
        batch_indices += [
            (probe_rows, segment_rows)
            for segment_rows in _chunk_by_weight(in_range, weights[in_range], size)
        ]
    return batch_indices


def _memory_weights(lengths: np.ndarray) -> np.ndarray:
    """Estimate each name's memory use relative to a short name, padding its length up to ``WIDTH_BUCKETS``."""
    widths = np.take(WIDTH_BUCKETS, np.searchsorted(WIDTH_BUCKETS[:-1], lengths))
    return (np.maximum(widths, lengths) // WIDTH_BUCKETS[0]).astype(np.int32)


def _chunk_by_weight(
    rows: np.ndarray, weights: np.ndarray, max_weight: int
) -> Iterator[np.ndarray]:
    """Split ``rows`` into consecutive chunks of at most ``max_weight``. A heavier row gets its own chunk."""
    cumulative_weights, start = np.cumsum(weights), 0
    while start < len(rows):
        end = max(
            cumulative_weights.searchsorted(
                cumulative_weights[start] - weights[start] + max_weight, "right"
            ),
            start + 1,
        )
        yield rows[start:end]
        start = end


def _blocks(
    first: np.ndarray, end: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split the segments covered by the ranges ``[first, end)`` into blocks.

    Yield each block, the indices of the ranges that overlap it, and their bounds relative to the block.
    """
    range_ids = np.flatnonzero(end > first)
    if not len(range_ids):
        return
    offset = first[range_ids].min()
    first = first[range_ids] - offset
    end = end[range_ids] - offset
    covered = (
        np.cumsum(np.bincount(first, minlength=end.max() + 1) - np.bincount(end)) > 0
    )
    ranges = (np.cumsum(covered) - covered)[np.column_stack([first, end])]
    covered_segments = offset + np.flatnonzero(covered)
    for block in _chunk_by_weight(
        covered_segments, weights[covered_segments], _SEGMENTS_AT_ONCE
    ):
        block_ranges = np.clip(
            ranges - covered_segments.searchsorted(block[0]), 0, len(block)
        )
        overlaps = block_ranges[:, 1] > block_ranges[:, 0]
        yield block, range_ids[overlaps], block_ranges[overlaps]


def _dictionary_codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()
