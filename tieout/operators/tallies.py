"""Join key statistics, collected while a table is staged so that joins need no extra job to detect hot keys.

A count-min sketch hashes keys into a few thousand slots and counts the rows in each. A slot's count is an upper bound
for every key in it, so the sketch can prove that a join has no hot key. Otherwise the join falls back to sampling.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.scratch import stage_with_metrics
from tieout.sizing import count_input_splits

SKETCH_WIDTH = 4096
# With more input splits than this, every slot count is too high to rule out skew, so skip collecting sketches.
_MAX_SPLITS = 64


@dataclass(frozen=True)
class KeyStats:
    """Upper bounds on a table's total ``rows`` and, for selected keys, its rows per sketch slot (excluding null keys)."""

    rows: int
    slots: dict[tuple[str, ...], np.ndarray]

    def heaviest(self, key: Sequence[str]) -> int:
        """Return an upper bound on the row count of any single value of ``key``, including null."""
        slots = self.slots.get(tuple(key))
        return (
            self.rows
            if slots is None
            else int(max(slots.max(), self.rows - slots.sum()))
        )


_stats_cache: WeakKeyDictionary[DataFrame, KeyStats] = WeakKeyDictionary()


def stage_with_key_stats(df: DataFrame, label: str, *keys: Sequence[str]) -> DataFrame:
    """Stage ``df`` and collect statistics for its ``keys``, each a list of string columns, in the same job."""
    return stage_with_key_stats_and_metrics(df, label, keys)[0]


def stage_with_key_stats_and_metrics(
    df: DataFrame, label: str, keys: Sequence[Sequence[str]], *metrics: Column
) -> tuple[DataFrame, list]:
    """Like :func:`stage_with_key_stats`, but also return the values of the aggregate ``metrics``."""
    keys = keys if count_input_splits(df) <= _MAX_SPLITS else ()
    staged, (row_count, *values) = stage_with_metrics(
        df, label, F.count("*"), *map(_count_min_sketch, keys), *metrics
    )
    slots = (
        np.frombuffer(bytes(sketch)[-8 * SKETCH_WIDTH :], ">i8").astype(float)
        for sketch in values[: len(keys)]
    )
    _stats_cache[staged] = KeyStats(row_count, dict(zip(map(tuple, keys), slots)))
    return staged, values[len(keys) :]


def get_key_stats(df: DataFrame) -> KeyStats | None:
    """Return the cached statistics for a DataFrame returned by this module, or ``None`` if there are none."""
    return _stats_cache.get(df)


def propagate_key_stats(
    source: DataFrame, derived: DataFrame, fan_out: int = 1
) -> DataFrame:
    """Scale the statistics of ``source`` for ``derived``, which has at most ``fan_out`` times as many rows per key."""
    if stats := _stats_cache.get(source):
        _stats_cache[derived] = KeyStats(
            stats.rows * fan_out,
            {key: slots * fan_out for key, slots in stats.slots.items()},
        )
    return derived


def counted(df: DataFrame, row_count: int) -> DataFrame:
    """Record the row count of ``df``, which is also an upper bound on its rows per key."""
    _stats_cache[df] = KeyStats(row_count, {})
    return df


def estimate_join_rows(
    left: KeyStats, right: KeyStats, left_key: Sequence[str], right_key: Sequence[str]
) -> tuple[float, ...]:
    """Return an upper bound on the output rows of any single key, and an estimate of the total output rows."""
    left_slots = left.slots.get(tuple(left_key))
    right_slots = right.slots.get(tuple(right_key))
    if left_slots is None or right_slots is None:
        max_key_rows = left.heaviest(left_key), right.heaviest(right_key)
        return max_key_rows[0] * max_key_rows[1], min(
            left.rows * max_key_rows[1], max_key_rows[0] * right.rows
        )
    # Correct for hash collisions by subtracting the pairs expected from uniformly distributed rows.
    return (
        left_slots * right_slots
    ).max(), left_slots @ right_slots - left_slots.sum() * right_slots.sum() / SKETCH_WIDTH


def _count_min_sketch(key: Sequence[str]) -> Column:
    """Build a count-min sketch of depth 1. The counters are the trailing bytes of its serialized form."""
    key_hash = F.when(reduce(and_, map(F.isnotnull, key)), F.xxhash64(*key))
    return F.count_min_sketch(key_hash, 2 / SKETCH_WIDTH, 0.4, 0)
