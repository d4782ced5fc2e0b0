"""Differences between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.ranking import with_row_index
from tieout.operators.skew import equi_join
from tieout.scratch import stage

DELETED = "_deleted"


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The last row of each key by ``order``, which must tell all its different rows apart.

    It is an aggregate, so a hot key is reduced before the shuffle.
    """
    rest = F.struct(*(column for column in df.columns if column not in key))
    last = df.groupBy(*key).agg(F.max_by(rest, F.struct(*order)).alias("_last"))
    return last.select(*key, "_last.*").select(*df.columns)


def table_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """What turns ``before`` into ``after``: new and changed rows, and rows to remove with ``DELETED`` set.

    Both tables have at most one row per ``key``, in which nulls are equal.
    """
    columns = after.columns
    old, new = (
        table.select(F.struct(*key).alias("key"), F.struct(*columns).alias(name))
        for table, name in ((before, "old"), (after, "new"))
    )
    return (
        old.join(new, "key", "full")
        .filter("not old <=> new")
        .selectExpr("coalesce(new, old) as row", f"new is null as {DELETED}")
        .select("row.*", DELETED)
    )


def with_gapless_numbers(
    stored: DataFrame, changes: DataFrame, key: Sequence[str], index: str
) -> DataFrame:
    """Add the row number ``index`` to :func:`table_changes`, so that ``stored`` still counts from 0 without gaps.

    Rows keep their numbers where they can. New rows, and rows beyond the new end, take the numbers that are free.
    """
    changes = stage(
        equi_join(changes, stored.select(*key, index), key, "left", nulls_match=True),
        "changes",
    )
    number = F.col(index)
    deleted = F.col(DELETED)
    size = stored.count()
    added, removed = changes.agg(
        F.count_if(F.isnull(number)), F.count_if(deleted)
    ).first()
    new_size = size + added - removed

    stranded = (
        stored.filter(number >= new_size)
        .join(changes, index, "anti")
        .withColumn(DELETED, F.lit(False))
    )
    must_move = ~deleted & (F.isnull(number) | (number >= new_size))
    movers = changes.filter(must_move).unionByName(stranded).drop(index)
    vacated = changes.filter(deleted & (number < new_size)).select(index)
    free = vacated.union(stored.sparkSession.range(size, max(size, new_size)))
    moved = (
        with_row_index(movers, name="_turn")
        .join(with_row_index(free, name="_turn"), "_turn")
        .drop("_turn")
    )
    return changes.filter(~must_move).unionByName(moved)
