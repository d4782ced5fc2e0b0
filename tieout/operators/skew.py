"""Skew-resistant equi-joins for data in which a few hot keys hold many of the rows.

Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle, and it
uses input size, so it cannot detect many-to-many fan-out. These joins first estimate the row count per key, from the
inputs' key statistics or else from a sample. Each hot key is salted over a grid of cells: every left row is assigned
to one grid row and every right row to one grid column, so each pair is joined in exactly one cell. The cells are then
distributed over a number of tasks based on the estimated output size.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from math import isqrt
from operator import and_, eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.tallies import (
    estimate_join_rows,
    propagate_key_stats,
    get_key_stats,
)
from tieout.scratch import stage
from tieout.sizing import (
    broadcast_if_small,
    fits_broadcast,
    shuffle_partitions,
    task_count,
)

JoinKeys = str | Sequence[str] | Mapping[str, str]

CELL = "_cell"
ROWS_PER_CELL_SETTING = "spark.tieout.join.rowsPerCell"
ROWS_PER_CELL = 1_000_000
# Approximate number of rows to sample from one side of a full square cell.
_SAMPLED_PER_SIDE = 50
# Above this ratio of output rows to input rows, a join needs more tasks than its input size suggests.
_FAN_OUT = 4
_HOT = "_height > 1 or _width > 1"


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    nulls_match: bool = False,
    tasks: int = 0,
) -> DataFrame:
    """Join on equal keys. A key column with the same name on both sides appears once.

    ``on`` lists shared column names, or maps left names to right names. ``tasks`` forces a sort-merge join with that
    many partitions, for inputs that Spark would broadcast or coalesce because they are small before the join.
    """
    keys = join_key_mapping(on)
    right_aliases = {
        left_name: f"_right_{left_name}"
        for left_name, right_name in keys.items()
        if left_name == right_name
    }
    right = right.withColumnsRenamed(right_aliases)
    left_keys, right_keys = [F.col(name) for name in keys], [
        F.col(right_aliases.get(name, name)) for name in keys.values()
    ]
    equal = F.equal_null if nulls_match and not tasks else eq
    if tasks:
        if nulls_match:
            # A null-safe join would add a shuffle. Array equality treats nulls as equal and preserves the partitioning.
            left_keys, right_keys = [F.array(key) for key in left_keys], [
                F.array(key) for key in right_keys
            ]
        left = left.repartition(tasks, *left_keys)
        right = right.repartition(tasks, *right_keys).hint("merge")
    return left.join(right, reduce(and_, map(equal, left_keys, right_keys)), how).drop(
        *right_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run an inner or left :func:`equi_join`, salting keys that are hot on either or both sides.

    Sampling the keys takes an extra scan of both sides, unless their key statistics rule out skew.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    if not nulls_match and _is_balanced(left, right, on):
        fan_out = max(get_key_stats(right).heaviest(join_key_mapping(on).values()), 1)
        return propagate_key_stats(left, equi_join(left, right, on, how), fan_out)
    spark = left.sparkSession
    right = _drop_unmatchable_keys(right, on, nulls_match)
    key_loads = _key_loads(left, right, on)
    num_hot_keys, input_rows, output_rows = _sum_key_loads(key_loads)
    if not num_hot_keys and output_rows <= max(
        rows_per_cell(left), _FAN_OUT * input_rows
    ):
        return equi_join(left, right, on, how, nulls_match=nulls_match)
    tasks = task_count(
        spark, max(shuffle_partitions(spark), output_rows / ROWS_PER_CELL)
    )
    return _salted_join(
        left,
        right,
        on,
        how,
        _stage_hot_key_grids(key_loads),
        partial(equi_join, nulls_match=nulls_match, tasks=tasks),
    )


def lookup_join(
    left: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    nulls_match: bool = False,
    hashed: bool = False,
) -> DataFrame:
    """Run a :func:`salted_join` against a lookup ``table`` with at most a few rows per key, sampling only ``left``.

    ``how`` may also be semi or anti, which allow any number of rows per key. A table within the session's broadcast
    threshold is broadcast, so ``left`` is not shuffled, replicated or sampled. ``hashed`` requests a shuffle hash
    join for tables above that threshold.
    """
    if how in ("semi", "anti"):
        table = table.select(*join_key_mapping(on).values()).distinct()
    elif how not in ("inner", "left"):
        raise ValueError(f"a lookup is inner, left, semi or anti, not {how}")
    if fits_broadcast(table):
        return equi_join(left, F.broadcast(table), on, how, nulls_match=nulls_match)

    def join_table(
        left: DataFrame, table: DataFrame, on: JoinKeys, how: str
    ) -> DataFrame:
        return equi_join(
            left,
            table.hint("shuffle_hash") if hashed else table,
            on,
            how,
            nulls_match=nulls_match,
        )

    # A lookup does not fan out, so a left side that fits in a single task has no key worth salting.
    if (
        fits_broadcast(left)
        or not _sum_key_loads(key_loads := _key_loads(left, table.limit(0), on))[0]
    ):
        return join_table(left, table, on, how)
    return _salted_join(
        left,
        _drop_unmatchable_keys(table, on, nulls_match),
        on,
        how,
        _stage_hot_key_grids(key_loads),
        join_table,
    )


def with_exists_flag(
    df: DataFrame, other: DataFrame, on: JoinKeys, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's key exists in ``other``. Null keys yield false."""
    keys = join_key_mapping(on)
    existing_keys = (
        other.select(*keys.values())
        .distinct()
        .toDF(*keys)
        .withColumn(flag_column, F.lit(True))
    )
    return lookup_join(df, existing_keys, list(keys), "left").withColumn(
        flag_column, F.isnotnull(flag_column)
    )


def hot_key_grids(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    pair_cost: float = 1.0,
    *,
    sampled: bool = False,
) -> DataFrame:
    """Return the keys that are too large for one task, each with the number of salt buckets for either side.

    ``pair_cost`` is the cost of one pair of rows, relative to writing one joined row. Sampled counts are sufficient
    because grid sizes never affect the join result. Inputs that are expensive to compute can be sampled in advance
    at :func:`sample_fraction` and passed with ``sampled=True``.
    """
    return _stage_hot_key_grids(_key_loads(left, right, on, pair_cost, sampled))


def sample_fraction(df: DataFrame, pair_cost: float = 1.0) -> float:
    """Return the sampling fraction needed to detect a join's hot keys, given the session config of ``df``."""
    return min(_SAMPLED_PER_SIDE / isqrt(_max_pairs_per_cell(df, pair_cost)), 1.0)


def assign_cells(
    left: DataFrame, right: DataFrame, on: JoinKeys, grids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``CELL`` to both sides; it is 0 for keys without a grid.

    The salt is a deterministic hash of the row, so a retried task assigns it to the same cells. Exact
    duplicates therefore get the same salt: deduplicate or aggregate them before the join.
    """
    keys = join_key_mapping(on)
    grids = broadcast_if_small(grids)
    height = F.coalesce("_height", F.lit(1))
    width = F.coalesce("_width", F.lit(1))

    def with_grid(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        return equi_join(
            df,
            grids,
            dict(zip(key_columns, _grid_key_columns(keys))),
            "left",
            nulls_match=True,
        )

    row_start = F.pmod(_row_hash(left), height) * width
    column_start = F.pmod(_row_hash(right), width)
    left_cells = F.explode(F.sequence(row_start, row_start + width - 1)).alias(CELL)
    right_cells = F.explode(F.sequence(column_start, height * width - 1, width)).alias(
        CELL
    )
    return (
        with_grid(left, list(keys)).select(
            *left.columns, left_cells, (width > 1).alias("_copied")
        ),
        with_grid(right, list(keys.values())).select(*right.columns, right_cells),
    )


def cell_count(grids: DataFrame) -> int:
    """Return the total number of cells in the output of :func:`hot_key_grids`."""
    return grids.selectExpr("sum(_height * _width)").first()[0] or 0


def filter_by_hot_keys(
    df: DataFrame, key: str, grids: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join ``df`` with the keys in ``grids``. Partitioning is preserved as long as those are broadcast."""
    return equi_join(df, broadcast_if_small(grids), {key: grids.columns[0]}, how)


def rows_per_cell(df: DataFrame) -> int:
    """Return the per-task limit on joined rows for a single key, from the session config of ``df``."""
    return int(df.sparkSession.conf.get(ROWS_PER_CELL_SETTING, str(ROWS_PER_CELL)))


def _is_balanced(left: DataFrame, right: DataFrame, on: JoinKeys) -> bool:
    """Return whether both sides' key statistics show that the join needs neither salting nor extra tasks."""
    keys = join_key_mapping(on)
    max_rows = rows_per_cell(left)
    left_stats = get_key_stats(left)
    right_stats = get_key_stats(right)
    if (
        not left_stats
        or not right_stats
        or max(left_stats.heaviest(keys), right_stats.heaviest(keys.values()))
        > max_rows
    ):
        return False
    per_key_bound, total_rows = estimate_join_rows(
        left_stats, right_stats, keys, keys.values()
    )
    return per_key_bound <= max_rows and total_rows <= max(
        max_rows, _FAN_OUT * (left_stats.rows + right_stats.rows)
    )


def _max_pairs_per_cell(df: DataFrame, pair_cost: float) -> int:
    return max(1, int(rows_per_cell(df) / pair_cost))


def _key_loads(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    pair_cost: float = 1.0,
    sampled: bool = False,
) -> DataFrame:
    """Estimate the row counts (``lefts`` and ``rights``) and the required grid size for each sampled key."""
    keys = join_key_mapping(on)
    max_rows = rows_per_cell(left)
    max_pairs = _max_pairs_per_cell(left, pair_cost)
    fraction = sample_fraction(left, pair_cost)
    square_side = isqrt(max_pairs)

    def bucket_count_expr(count_column: str, other_count_column: str) -> str:
        # Cells are square if both sides are large, and elongated if the other side is small.
        rows_per_bucket = f"least(greatest({max_pairs} / greatest({other_count_column}, 1), {square_side}), {max_rows})"
        return f"greatest(ceil({count_column} / {rows_per_bucket}), 1)"

    key_columns = _grid_key_columns(keys)
    tagged_keys = left.select(*keys, F.lit(True)).union(
        right.select(*keys.values(), F.lit(False))
    )
    return (
        tagged_keys.toDF(*key_columns, "is_left")
        .sample(fraction=1.0 if sampled else fraction, seed=0)
        .groupBy(*key_columns)
        .agg(
            F.expr(f"count_if(is_left) / {fraction}D as lefts"),
            F.expr(f"count_if(not is_left) / {fraction}D as rights"),
        )
        .selectExpr(
            "*",
            f"{bucket_count_expr('lefts', 'rights')} as _height",
            f"{bucket_count_expr('rights', 'lefts')} as _width",
        )
    )


def _sum_key_loads(key_loads: DataFrame) -> list[float]:
    """Return the number of hot keys and the estimated input and output row counts."""
    totals = key_loads.selectExpr(
        f"count_if({_HOT})", "sum(lefts + rights)", "sum(lefts * rights)"
    ).first()
    return [total or 0 for total in totals]


def _stage_hot_key_grids(key_loads: DataFrame) -> DataFrame:
    return stage(key_loads.filter(_HOT).drop("lefts", "rights"), "hot-keys")


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str,
    grids: DataFrame,
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    left, right = assign_cells(left, right, on, grids)
    joined = join_fn(
        left,
        right.withColumnRenamed(CELL, "_met"),
        {**join_key_mapping(on), CELL: "_met"},
        how,
    )
    if how == "left":
        # A replicated left row always has a match in some cell, so drop its unmatched copies from empty cells.
        joined = joined.filter("_met is not null or not _copied")
    return joined.drop(CELL, "_met", "_copied")


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps, which Spark cannot hash."""
    return F.xxhash64(
        *(name for name, data_type in df.dtypes if "map<" not in data_type)
    )


def _drop_unmatchable_keys(
    right: DataFrame, on: JoinKeys, nulls_match: bool
) -> DataFrame:
    return (
        right
        if nulls_match
        else right.filter(reduce(and_, map(F.isnotnull, join_key_mapping(on).values())))
    )


def join_key_mapping(on: JoinKeys) -> dict[str, str]:
    """Normalize join keys to a mapping from left column names to right column names."""
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def _grid_key_columns(keys: Mapping[str, str]) -> list[str]:
    return [f"_key{position}" for position in range(len(keys))]
