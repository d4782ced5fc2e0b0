"""Resolve successor chains by pointer doubling, using ``log n`` joins for chains of ``n`` links."""

from pyspark.sql import DataFrame

from tieout.operators.skew import lookup_join
from tieout.scratch import restage, stage


def resolve_chains(links: DataFrame) -> DataFrame:
    """Return ``(node, final, hops)`` for ``links``, a DataFrame of distinct nodes and their non-null successors.

    ``final`` is the terminal node, which has no successor. ``final`` and ``hops`` are null if the path enters a cycle.
    """
    paths = stage(
        links.toDF("node", "reached").selectExpr("*", "1L as hops", "false as ended"),
        "paths",
    )
    unresolved_count = paths.count()
    while unresolved_count:
        next_paths = paths.toDF("reached", "next_reached", "next_hops", "next_ended")
        extended_paths = lookup_join(
            paths.filter("not ended"), next_paths, "reached", "left"
        ).selectExpr(
            "node",
            "coalesce(next_reached, reached) as reached",
            "hops + coalesce(next_hops, 0) as hops",
            "coalesce(next_ended, true) as ended",
        )
        paths = restage(paths, paths.filter("ended").union(extended_paths), "paths")
        # Each iteration resolves at least the shortest remaining acyclic path, so no progress means only cycles remain.
        previous_count = unresolved_count
        unresolved_count = paths.filter("not ended").count()
        if unresolved_count == previous_count:
            break
    return paths.selectExpr(
        "node", "if(ended, reached, null) as final", "if(ended, hops, null) as hops"
    )
