"""Waterfall matching on multiple join keys in priority order."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.skew import JoinKeys, salted_join
from tieout.operators.tallies import propagate_key_stats
from tieout.scratch import stage_if_large

RULE_COLUMN = "match_rule"
NO_RULE = "none"


@dataclass(frozen=True)
class MatchRule:
    """A named equi-join against ``right`` using the join keys in ``on``."""

    name: str
    right: DataFrame
    on: JoinKeys


def cascade_join(left: DataFrame, rules: Sequence[MatchRule]) -> DataFrame:
    """Join each left row using the first rule that matches it, and record the rule's name in ``match_rule``.

    All matches from that rule are returned. Unmatched rows are kept once, with nulls and the rule ``none``.
    Each rule joins only the left rows still unmatched, but against all of its right rows. Null keys never match.
    """
    results = []
    unmatched = left
    for rule in rules:
        right = propagate_key_stats(
            rule.right, rule.right.withColumn(RULE_COLUMN, F.lit(rule.name))
        )
        joined = salted_join(unmatched, right, rule.on, "left")
        if rule is not rules[-1]:
            joined = stage_if_large(joined, "cascade-step")
            unmatched = propagate_key_stats(
                left, joined.filter(F.isnull(RULE_COLUMN)).select(*left.columns)
            )
            joined = joined.filter(F.isnotnull(RULE_COLUMN))
        results.append(joined)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    ).fillna({RULE_COLUMN: NO_RULE})
