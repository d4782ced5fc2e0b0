"""Exact similarity joins between sets of names.

The inputs have a column ``form`` with the text to compare. Names are deduplicated first, so the cost of a name
does not depend on how many rows contain it. Null names never match.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.leading import leading
from tieout.functions.similarity import validate_threshold
from tieout.operators.name_index import NAMES_PER_SHARD, NameIndex, StoredEntries
from tieout.operators.segment_index import (
    IS_PROBE,
    MOST_ENTRIES_PER_NAME,
    SHARD,
    BatchFilter,
    SegmentIndex,
    repartition_for_indexing,
    with_shard,
)
from tieout.operators.skew import (
    CELL,
    ROWS_PER_CELL,
    assign_cells,
    filter_by_hot_keys,
    cell_count,
    hot_key_grids,
    lookup_join,
    rows_per_cell,
    sample_fraction,
)
from tieout.operators.tallies import stage_with_key_stats
from tieout.scratch import stage, stage_with_metrics
from tieout.sizing import total_cores, task_count, repartition_if_small

LEFT, RIGHT = 0, 1
# Broadcast the smaller side's index keys if its maximum possible entry count is below this limit.
BROADCAST_ENTRIES_SETTING = "spark.tieout.names.broadcastEntries"
BROADCAST_ENTRIES = 4_000_000
# Thresholds to try in descending order when the data has large clusters of near-duplicates.
STRICTER_THRESHOLDS = (97, 93, 89, 85, 80)

# A broadcast semi join prefilter is slower than a shuffle until the larger side has this many times as many names.
_BROADCAST_PAYS_FROM = 8
# Near-duplicate clusters count as large above both this number of pairs and this fraction of all pairs.
_FAMILY_PAIRS, _FAMILY_SHARE = 5_000_000, 0.005
# Average cost of one pair of entries under a hot key, relative to writing one joined row.
_MEETING_COST = 0.01
# Grid cells are small enough to balance the load when all name pairs would fill this many cells per core.
_CELLS_PER_CORE = 16


class NameSearch:
    """A similarity join or self-join over deduplicated, staged names.

    Names are paired only if they are equal on the ``within`` columns. Pairs that are equal on any ``apart``
    column are not needed and may be skipped. An ``index`` persists the right side's entries for later
    searches. The ``compared`` accumulator counts comparisons of a name with another name or with a group.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame | None = None,
        *,
        within: Sequence[str] = (),
        apart: Sequence[str] = (),
        index: NameIndex | None = None,
    ):
        if index and (right is None or within or apart):
            raise ValueError(
                "an index holds the right side of a search that is not split into groups"
            )
        self._within = within
        self._apart = apart
        self._index = index
        self._right_side = LEFT if right is None else RIGHT
        sides = {LEFT: left} if right is None else {LEFT: left, RIGHT: right}
        tagged_sides = (
            names.selectExpr(
                *within,
                *apart,
                "form",
                f"{side} as side",
                f"{self._right_side - side} as seeks",
            )
            for side, names in sides.items()
        )
        distinct_names = repartition_if_small(
            reduce(DataFrame.union, tagged_sides).dropna(), "form"
        ).distinct()
        counts = (
            F.count_if(F.col("side") == side) for side in (LEFT, self._right_side)
        )
        self.names, self._counts = stage_with_metrics(distinct_names, "names", *counts)
        self._name_pairs = self.count(LEFT) * self.count(RIGHT)
        self.compared = left.sparkSession.sparkContext.accumulator(0)

    def side(self, side: int) -> DataFrame:
        """Return the names on the given side."""
        return self.names.filter(F.col("side") == side)

    def count(self, side: int) -> int:
        """Return the number of distinct names on the given side."""
        return self._counts[side]

    def pairs(self, threshold: int, k: int | None = None) -> DataFrame:
        """Return the distinct ``(*within, left_form, right_form, score)`` rows that score at least ``threshold``.

        A self-join returns each pair of different names once, with ``left_form < right_form``. The result is staged.
        With ``k``, a two-sided join may omit a pair if its left name has at least ``k`` higher-scoring pairs.
        """
        pairs = self.scored_pairs(threshold, k=k).drop("edits")
        return stage_with_key_stats(
            pairs, "similar-pairs", ["left_form"], ["right_form"]
        )

    def scored_pairs(
        self,
        threshold: int,
        reach: float | str = 1.0,
        done: float = 0.0,
        ending: int = 0,
        k: int | None = None,
    ) -> DataFrame:
        """Build the plan for :meth:`pairs`, including the ``edits`` at which each pair is found.

        See ``SegmentIndex`` for the remaining parameters.
        """
        validate_threshold(threshold)
        stored = self._index and self._index.covering(
            self.side(RIGHT), self.count(RIGHT), threshold
        )
        longer_is_left = (
            "longer < shorter" if self._right_side == LEFT else f"side = {LEFT}"
        )
        # An index may contain stale names, which must not displace current ones from the top k.
        use_top_k = k and not stored and self._right_side == RIGHT
        keep = (
            partial(leading, ends=partial(_match_columns, self._within), k=k)
            if use_top_k
            else iter
        )
        segment_index = SegmentIndex(
            threshold, self._within, self._apart, reach, done, ending
        )
        matches = self._matches(segment_index, stored, keep).selectExpr(
            *self._within,
            f"if({longer_is_left}, longer, shorter) as left_form",
            f"if({longer_is_left}, shorter, longer) as right_form",
            "score",
            "edits",
        )
        if use_top_k:
            return _keep_top_k_pairs(matches, [*self._within, "left_form"], k)
        pairs = _deduplicate_pairs(matches)
        if stored and stored.names > self.count(RIGHT):
            return lookup_join(
                stage(pairs, "indexed-pairs"),
                self.side(RIGHT),
                {"right_form": "form"},
                "semi",
            )
        return (
            pairs.filter("left_form < right_form")
            if self._right_side == LEFT
            else pairs
        )

    def next_threshold(self, target: int, previous: int | None = None) -> int:
        """Return the threshold to try after ``previous``, usually ``target``, for callers that do not need every pair.

        In a large cluster of near-duplicates, such as the numbered branches of a chain, every pair meets a typical
        threshold. A stricter one finds only the nearest neighbours, which is enough to resolve most of the cluster.
        """
        stricter = [
            step
            for step in STRICTER_THRESHOLDS
            if step > target and (previous is None or step < previous)
        ]
        return stricter[0] if stricter and self._has_large_families else target

    @cached_property
    def _has_large_families(self) -> bool:
        """Whether many pairs share a prefix or suffix, or differ only in digits. Affects performance, never results."""
        if self._name_pairs < 20 * _FAMILY_PAIRS:
            return False
        cluster_keys_expr = "posexplode(array(left(form, 12), right(form, 18), translate(form, '0123456789', '')))"
        cluster_columns = ["pos", "col", *self._within]
        excluded_pairs_expr = "sum(lefts * rights)" if self._apart else "0"
        pair_count = (
            self.names.selectExpr(
                "side", cluster_keys_expr, *self._within, *self._apart
            )
            .groupBy(*cluster_columns, *self._apart)
            .agg(
                F.expr(f"count_if(side = {LEFT}) as lefts"),
                F.expr(f"count_if(side = {self._right_side}) as rights"),
            )
            .groupBy(*cluster_columns)
            .agg(
                F.expr(
                    f"double(sum(lefts)) * sum(rights) - {excluded_pairs_expr} as pairs"
                )
            )
            .agg(F.sum("pairs"))
            .first()[0]
        )
        return pair_count > max(_FAMILY_PAIRS, _FAMILY_SHARE * self._name_pairs)

    def _matches(
        self,
        segment_index: SegmentIndex,
        stored: StoredEntries | None,
        keep: BatchFilter,
    ) -> DataFrame:
        """Co-locate entries by key and match them. Stored entries stay in their buckets unless their key is hot."""
        to_shuffle, bucketed = self._entries(segment_index, stored)
        entries = (
            to_shuffle if bucketed is None else to_shuffle.union(bucketed.drop(SHARD))
        )
        results = []
        num_shards = sum(self._counts) // NAMES_PER_SHARD
        search = partial(segment_index.matches, compared=self.compared, keep=keep)
        if self._name_pairs * _MEETING_COST > (max_rows := rows_per_cell(entries)):
            grids = self._hot_keys(segment_index, stored)
            if num_cells := cell_count(grids):
                num_hot_shards = num_cells * max_rows // ROWS_PER_CELL
                if bucketed is None:
                    return _repartition_entries(
                        search,
                        _assign_grid_cells(entries, grids),
                        num_shards + num_hot_shards,
                        CELL,
                    )
                hot_entries = filter_by_hot_keys(entries, "key", grids, "semi")
                results.append(
                    _repartition_entries(
                        search,
                        _assign_grid_cells(hot_entries, grids),
                        num_hot_shards,
                        CELL,
                    )
                )
                to_shuffle, bucketed = (
                    filter_by_hot_keys(side, "key", grids, "anti")
                    for side in (to_shuffle, bucketed)
                )
        if bucketed is None:
            results.append(_repartition_entries(search, to_shuffle, num_shards))
        else:
            results.append(
                search(
                    bucketed.union(
                        with_shard(to_shuffle, stored.shards).repartition(
                            stored.buckets, SHARD
                        )
                    )
                )
            )
        return reduce(DataFrame.union, results)

    def _hot_keys(
        self, segment_index: SegmentIndex, stored: StoredEntries | None
    ) -> DataFrame:
        """Return the salting grids for hot keys. Names are sampled first, so few have their entries built twice.

        A grid replicates its entries, so with a fixed cell size the shuffle would grow quadratically with the number
        of names. Instead, the cell size grows with the number of names, up to the per-task row limit.
        """
        target_cells = _CELLS_PER_CORE * total_cores(self.names.sparkSession)
        pair_cost = min(_MEETING_COST, target_cells * ROWS_PER_CELL / self._name_pairs)
        fraction = sample_fraction(self.names, pair_cost)
        entries = segment_index.entries(
            (self.side(LEFT) if stored else self.names).sample(
                fraction=fraction, seed=0
            )
        )
        if stored:
            entries = entries.union(
                stored.entries.drop(SHARD).sample(fraction=fraction, seed=0)
            )
        return hot_key_grids(
            *_split_probes_and_segments(entries), "key", pair_cost, sampled=True
        )

    def _entries(
        self, segment_index: SegmentIndex, stored: StoredEntries | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the entries to shuffle and the already bucketed entries, if any.

        If one side is much smaller, its keys are broadcast to prefilter the larger side's entries.
        """
        small_side, large_side = sorted((LEFT, RIGHT), key=self.count)
        broadcast_limit = int(
            self.names.sparkSession.conf.get(
                BROADCAST_ENTRIES_SETTING, str(BROADCAST_ENTRIES)
            )
        )

        def get_entries(side: int) -> DataFrame:
            if stored and side == RIGHT:
                return stored.entries.drop(SHARD)
            return segment_index.entries(
                repartition_for_indexing(self.side(side), self.count(side))
            )

        if self.count(small_side) < min(
            self.count(large_side) / _BROADCAST_PAYS_FROM,
            broadcast_limit / MOST_ENTRIES_PER_NAME,
        ):
            return (
                get_entries(small_side).union(
                    get_entries(large_side).join(
                        F.broadcast(get_entries(small_side).select("key")),
                        "key",
                        "semi",
                    )
                ),
                None,
            )
        name_count = sum(map(self.count, {LEFT, self._right_side}))
        return (
            (get_entries(LEFT), stored.entries)
            if stored
            else (
                segment_index.entries(repartition_for_indexing(self.names, name_count)),
                None,
            )
        )


def similar_pairs(left: DataFrame, right: DataFrame, threshold: int) -> DataFrame:
    """Return every distinct ``(left_form, right_form, score)`` with a score of at least ``threshold``."""
    return NameSearch(left, right).pairs(threshold)


def _match_columns(within: Sequence[str], matches: pa.RecordBatch) -> list[pa.Array]:
    """Return the grouping columns, left name and right name of each match."""
    is_left = pc.equal(matches["side"], LEFT)
    names = (matches["longer"], matches["shorter"])
    return [
        *matches.select(list(within)).columns,
        pc.if_else(is_left, *names),
        pc.if_else(is_left, *names[::-1]),
    ]


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*pairs.columns[:-1]).agg(F.min("edits").alias("edits"))


def _keep_top_k_pairs(
    pairs: DataFrame, partition_by: Sequence[str], k: int
) -> DataFrame:
    """Deduplicate pairs and keep the top ``k`` per ``partition_by`` group, including ties, in a single shuffle.

    Each upstream task sees only the pairs for its own keys, so most pairs it emits are outranked by other tasks' pairs.
    """
    rank = F.rank().over(Window.partitionBy(*partition_by).orderBy(F.desc("score")))
    return (
        _deduplicate_pairs(pairs.repartition(*partition_by))
        .withColumn("_place", rank)
        .filter(f"_place <= {k}")
        .drop("_place")
    )


def _split_probes_and_segments(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    return entries.filter(IS_PROBE), entries.filter(f"not {IS_PROBE}")


def _assign_grid_cells(entries: DataFrame, grids: DataFrame) -> DataFrame:
    sides = assign_cells(*_split_probes_and_segments(entries), "key", grids)
    return reduce(
        DataFrame.union, (side.select(*entries.columns, CELL) for side in sides)
    )


def _repartition_entries(
    search: Callable[..., DataFrame],
    entries: DataFrame,
    num_shards: int,
    *salt_columns: str,
) -> DataFrame:
    """Shard the entries and run ``search`` on them.

    The task count is explicit because AQE would coalesce these small but compute-heavy partitions.
    """
    num_tasks = task_count(entries.sparkSession, num_shards)
    entries = (
        entries.withColumn("key", F.xxhash64("key", *salt_columns)).drop(*salt_columns)
        if salt_columns
        else entries
    )
    return search(with_shard(entries, max(num_shards, num_tasks)), tasks=num_tasks)
