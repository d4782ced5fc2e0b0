"""Exact k-nearest-neighbour search for names, with no score threshold, using best-first search over name groups.

Without a threshold, a match need not share any substring, so there is no join key. Target names are sorted by length
and suffix and range-partitioned into tiles, each with a summary that gives an upper bound on its names' scores. A
query first searches its home tile, the one it would sort into. Groups there are expanded in order of their bounds,
and the ``k``-th best score so far becomes the query's minimum score (``floor``). The query is then routed only to
tiles whose bound reaches that minimum: nearby tiles first, which raise it further, and then the rest. Queries that
already have a minimum score are compared against a tile using :mod:`~tieout.functions.name_lanes`.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.name_groups import (
    NUM_CHAR_CLASSES,
    GroupTree,
    Letters,
    NameGroups,
    Outlines,
)
from tieout.functions.name_lanes import BitParallelNameGroups
from tieout.functions.subsequence import iter_chunks, score_pairs
from tieout.operators.ranking import top_k_per_group
from tieout.scratch import restage, stage
from tieout.sizing import total_cores, task_count

NAMES_PER_TILE = 16_384
# Past this limit, tiles grow in size rather than number, which caps the broadcast summaries at about 20 MB.
MAX_TILES = 32_768

_OUTLINE_WIDTH = 64
_SEEKERS_PER_TASK = 65_536
_VISITS_PER_TASK = 2_000_000
# Fraction of all tiles, on each side of a query's home tile, that count as nearby.
_NEAR_SHARE = 0.1
# Low minimum scores prune few large groups, and bounding many small sibling groups together costs half as much.
_FAN_OUT = 16
# Queries are batched so that at most this many candidate pairs can be deferred until the score cutoff drops.
_MAX_PENDING = 1 << 22


class NameTiles:
    """``count`` distinct names (column ``form``), partitioned into staged tiles. The lower ``order`` breaks score ties.

    ``visits`` counts query-tile pairs searched, and ``compared`` counts their comparisons against a name or a group.
    """

    def __init__(
        self, names: DataFrame, count: int, names_per_tile: int = NAMES_PER_TILE
    ):
        spark = names.sparkSession
        keyed_df = names.select(
            F.col("form").alias("right_form"), "order", _place("form").alias("place")
        )
        keyed_df = keyed_df.repartitionByRange(
            min(max(ceil(count / names_per_tile), 1), MAX_TILES), "place"
        )
        self._names = stage(
            keyed_df.withColumn("tile", F.spark_partition_id()), "name-tiles"
        )
        schema = "tile int, first string, masks binary, shortest long, longest long"
        summaries = (
            self._names.drop("order")
            .groupBy("tile")
            .applyInArrow(_summarize_tile, schema)
            .toArrow()
            .sort_by("tile")
        )
        self._outlines = spark.sparkContext.broadcast(summaries)
        self.tiles = len(summaries)
        self.visits = 0
        self.compared = spark.sparkContext.accumulator(0)

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` matches per query as ``(left_form, right_form, score)``.

        ``queries`` must be materialized and contain distinct ``left_form`` values.
        """

        def keep_top_k(matches: DataFrame) -> DataFrame:
            return top_k_per_group(
                matches, ["left_form"], [F.desc("score"), "order"], k
            ).drop("rank")

        home_tile = self._home(_place("left_form"))
        initial_visits = self.visits
        home_visits = queries.select(
            "left_form", F.lit(0).alias("floor"), home_tile.alias("tile")
        )
        top_matches = stage(keep_top_k(self._search(home_visits, k)), "nearest")
        # Spark sizes tasks by the query rows, but each query explodes into a row for most tiles.
        num_tasks = task_count(
            queries.sparkSession,
            (self.visits - initial_visits) * self.tiles / _VISITS_PER_TASK,
        )
        radius = int(self.tiles * _NEAR_SHARE)
        distance_filters = (
            [f"between 1 and {radius}", f"> {radius}"] if radius else ["> 0"]
        )
        for distance_filter in distance_filters if self.tiles > 1 else []:
            visits = (
                top_matches.groupBy("left_form")
                .agg(F.expr(f"if(count(*) = {k}, min(score), 0) as floor"))
                .repartition(num_tasks, "left_form")
                .withColumn("home", home_tile)
                .withColumn("tile", F.explode(self._within_reach("left_form", "floor")))
                .filter(f"abs(tile - home) {distance_filter}")
            )
            top_matches = restage(
                top_matches,
                keep_top_k(top_matches.union(self._search(visits.drop("home"), k))),
                "nearest",
            )
        return top_matches.drop("order")

    def _home(self, sort_key: Column) -> Column:
        summaries = self._outlines

        def find_home_tiles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tile_ids = summaries.value["tile"].to_pylist() or [0]
            boundaries = summaries.value["first"].to_pylist()[1:]
            for sort_keys in batches:
                yield pa.array(
                    [
                        tile_ids[bisect_right(boundaries, key)]
                        for key in sort_keys.to_pylist()
                    ],
                    pa.int32(),
                )

        return F.arrow_udf(find_home_tiles, "int")(sort_key)

    def _within_reach(self, form_col: str, min_score_col: str) -> Column:
        """Return the IDs of the tiles that may contain a name reaching the minimum score."""
        summaries = self._outlines

        def find_candidate_tiles(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            tiles = summaries.value
            masks = np.frombuffer(b"".join(tiles["masks"].to_pylist()), "<u8").reshape(
                1, -1, NUM_CHAR_CLASSES
            )
            tree = GroupTree(
                Outlines(
                    masks, tiles["shortest"].to_numpy(), tiles["longest"].to_numpy()
                )
            )
            for forms, min_scores in batches:
                for chunk in iter_chunks(
                    np.arange(len(forms)), _MAX_PENDING // len(tiles)
                ):
                    is_candidate = np.zeros((len(chunk), len(tiles)), bool)
                    queries = Letters.of(forms.take(chunk))
                    ranges = _full_leaf_ranges(len(chunk), len(tiles))
                    for _, rows, leaves in tree.walk(
                        queries, ranges, min_scores.to_numpy()[chunk]
                    ):
                        is_candidate[rows, leaves] = True
                    offsets = pa.array(
                        np.append(0, is_candidate.sum(axis=1).cumsum()), pa.int32()
                    )
                    yield pa.ListArray.from_arrays(
                        offsets, tiles["tile"].to_numpy()[np.nonzero(is_candidate)[1]]
                    )

        return F.arrow_udf(find_candidate_tiles, "array<int>")(form_col, min_score_col)

    def _search(self, visits: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` matches per visited tile. Tiles are replicated according to their query count."""
        spark = visits.sparkSession
        compared = self.compared
        query_counts = np.zeros(MAX_TILES, np.int64)
        for tile, count in visits.groupBy("tile").count().collect():
            query_counts[tile] = count
        self.visits += int(query_counts.sum())
        replicas = -(
            -np.trim_zeros(query_counts, "b")
            // min(query_counts.sum() // total_cores(spark) + 1, _SEEKERS_PER_TASK)
        )
        start, end = (
            F.get(F.lit(np.append(0, np.cumsum(replicas))), F.col("tile") + offset)
            for offset in (0, 1)
        )
        queries = visits.withColumn(
            "cell", start + F.pmod(F.xxhash64("left_form"), end - start)
        )
        names = self._names.filter(end > start).withColumn(
            "cell", F.explode(F.sequence(start, end - 1))
        )

        def search_tile(query_rows: pa.Table, target_rows: pa.Table) -> pa.Table:
            tile = _Tile(target_rows)
            unbounded, bounded = (
                query_rows.filter(compare(query_rows["floor"], 0))
                for compare in (pc.equal, pc.greater)
            )
            chunks = iter_chunks(
                np.argsort(pc.utf8_length(unbounded["left_form"])),
                _MAX_PENDING // max(len(target_rows), 1),
            )
            matches = [tile.best(unbounded.take(chunk), k) for chunk in chunks]
            matches.append(
                tile.best(
                    bounded.take(
                        pc.sort_indices(pc.utf8_reverse(bounded["left_form"]))
                    ),
                    k,
                )
            )
            compared.add(tile.compared)
            return pa.concat_tables(matches)

        num_tasks = task_count(spark, int(replicas.sum()))
        task_id = F.pmod("cell", F.lit(num_tasks)).cast("int")
        left_df, right_df = (
            df.withColumn("task", task_id).repartitionById(num_tasks, "task")
            for df in (queries, names)
        )
        schema = names.selectExpr(
            "right_form as left_form", "right_form", "order", "0 as score"
        ).schema
        return (
            left_df.groupBy("task", "cell")
            .cogroup(right_df.groupBy("task", "cell"))
            .applyInArrow(search_tile, schema)
        )


class _Tile:
    """In-memory search over the names of one tile within a task."""

    def __init__(self, rows: pa.Table):
        self._rows = rows.sort_by("place").select(["right_form", "order"])
        self._forms, self._ranks = self._rows[
            "right_form"
        ].combine_chunks(), np.argsort(_argsort_by_order(self._rows))
        self._letters = Letters.of(self._forms)
        self.compared = 0

    def best(self, queries: pa.Table, k: int) -> pa.Table:
        """Return the top ``k`` names scoring at least ``floor`` for each ``left_form``.

        Each batch of matches raises the minimum scores used for the rest of the search.
        """
        forms = queries["left_form"].combine_chunks()
        min_scores = queries["floor"].to_numpy().astype(np.int8)
        top_k = np.zeros((3, 0), np.int64)
        search = self._in_lanes if min_scores.any() else self._best_first
        for rows, targets in search(Letters.of(forms), min_scores):
            scores = score_pairs(forms.take(rows), self._forms.take(targets))
            top_k = np.concatenate(
                [
                    top_k,
                    np.compress(
                        scores >= min_scores[rows], [rows, targets, scores], axis=1
                    ),
                ],
                axis=1,
            )
            rows, _, scores = top_k = top_k[
                :, np.lexsort((self._ranks[top_k[1]], -top_k[2], top_k[0]))
            ]
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            min_scores[rows[ranks == k - 1]], top_k = (
                scores[ranks == k - 1],
                top_k[:, ranks < k],
            )
        rows, targets, scores = top_k
        matches = self._rows.take(targets).append_column(
            "score", pa.array(scores, pa.int32())
        )
        return matches.add_column(0, "left_form", forms.take(rows))

    @cached_property
    def _groups(self) -> NameGroups:
        return NameGroups(self._letters, _FAN_OUT)

    def _best_first(
        self, queries: Letters, min_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        initial_comparisons = self._groups.compared
        yield from self._groups.candidates(
            queries,
            _full_leaf_ranges(len(min_scores), len(self._forms)),
            min_scores,
            best_first=True,
        )
        self.compared += self._groups.compared - initial_comparisons

    def _in_lanes(
        self, queries: Letters, min_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        order = np.argsort(self._letters.lengths, kind="stable")
        groups = BitParallelNameGroups(self._letters[order])
        for rows, targets in groups.candidates(
            queries, _full_leaf_ranges(len(min_scores), len(order)), min_scores
        ):
            yield rows, order[targets]
        self.compared += groups.compared


def _argsort_by_order(names: pa.Table) -> np.ndarray:
    """Return row indices sorted by ``order``, which may be a nested struct. Nulls sort first, as in Spark."""
    keys = names.select(["order"])
    while any(map(pa.types.is_struct, keys.schema.types)):
        keys = keys.flatten()
    keys = keys.rename_columns(list(map(str, range(keys.num_columns))))
    sort_keys = [(name, "ascending") for name in keys.column_names]
    return pc.sort_indices(keys, sort_keys, null_placement="at_start").to_numpy()


def _summarize_tile(tile: pa.Table) -> pa.Table:
    letters = Letters.of(tile["right_form"].combine_chunks())
    chunk_masks = (
        letters[chunk].outlines(_OUTLINE_WIDTH).masks[0]
        for chunk in iter_chunks(np.arange(len(tile)), NAMES_PER_TILE)
    )
    summary = {
        "first": [pc.min(tile["place"]).as_py()[:_OUTLINE_WIDTH]],
        "masks": [
            np.bitwise_or.reduce(
                [np.bitwise_or.reduce(masks) for masks in chunk_masks]
            ).tobytes()
        ],
        "shortest": [letters.lengths.min()],
        "longest": [letters.lengths.max()],
    }
    return pa.table({"tile": tile["tile"][:1], **summary})


def _place(form_col: str) -> Column:
    """Build a sort key that orders names by length bucket (about 12% wide), then by suffix."""
    return F.expr(
        f"lpad(int(log2(length({form_col}) + 1) * 6), 3, '0') || reverse({form_col})"
    )


def _full_leaf_ranges(num_queries: int, num_leaves: int) -> np.ndarray:
    return np.tile([0, num_leaves], (num_queries, 1))
