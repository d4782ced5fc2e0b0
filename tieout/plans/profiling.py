"""Exact data profiles of the exports, for assessing how well they will match before a run."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import lower_trim, has_words, normalize_name
from tieout.operators.linked_pairs import linked_pairs
from tieout.plans import accounts, contacts
from tieout.plans.eligibility import eligible_usage, is_eligible_role
from tieout.scratch import stage
from tieout.sources.layouts import CRM, ROLES_LAYOUT, USAGE_LAYOUT

# Simple blocking keys, as SQL expression templates over a normalized name.
BLOCKING_KEYS = {
    "first_character": "substring({}, 1, 1)",
    "first_three": "substring({}, 1, 3)",
    "first_word": "substring_index({}, ' ', 1)",
    "last_word": "substring_index({}, ' ', -1)",
}


def profile_data_quality(
    usage: DataFrame, roles: DataFrame, crm: DataFrame
) -> DataFrame:
    """Count the issues that break exact matching in each required column: nulls, blanks, padding and case variants."""
    tables = {
        "usage_export": USAGE_LAYOUT.conform(usage),
        "role_export": ROLES_LAYOUT.conform(roles),
        "crm_export": CRM.conform(crm),
    }
    # Add one zero-count placeholder row per column so that empty tables still appear in the profile.
    unpivoted_dfs = [
        usage.sparkSession.sql(
            f"select '{name}', explode(array{tuple(table.columns)}), null, 0"
        )
        for name, table in tables.items()
    ]
    unpivoted_dfs += [
        table.unpivot([], table.columns, "column_name", "value").select(
            F.lit(name), "*", F.lit(1)
        )
        for name, table in tables.items()
    ]
    group_keys = ["table_name", "column_name"]
    stacked = reduce(DataFrame.union, unpivoted_dfs).toDF(*group_keys, "value", "n")
    value_counts = stacked.groupBy(*group_keys, "value").agg(F.sum("n").alias("n"))
    metrics = {
        "total_rows": "sum(n)",
        "null_rows": "sum(if(value is null, n, 0))",
        "blank_rows": "sum(if(trim(value) = '', n, 0))",
        "padded_rows": "sum(if(trim(value) not in ('', value), n, 0))",
        "distinct_values": "count(value)",
    }
    return (
        value_counts.groupBy(*group_keys, lower_trim("value").alias("folded"))
        .agg(*(F.expr(expr).alias(name) for name, expr in metrics.items()))
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.count("folded").alias("distinct_folded"),
        )
    )


def license_coverage(usage: DataFrame, roles: DataFrame, crm: DataFrame) -> DataFrame:
    """Return each license key's row count per source system, distinct CRM account count and eligibility."""
    license_rows = (
        USAGE_LAYOUT.conform(usage)
        .selectExpr(
            "license_key", "'usage' as system", "null as account_id", "false as kept"
        )
        .union(
            ROLES_LAYOUT.conform(roles).select(
                "license_key", F.lit("role"), F.lit(None), is_eligible_role()
            )
        )
        .union(
            CRM.conform(crm).select(
                "license_key", F.lit("crm"), "account_id", F.lit(False)
            )
        )
    )
    return (
        license_rows.filter("license_key is not null")
        .groupBy("license_key")
        .agg(
            *(
                F.count_if(F.col("system") == system).alias(f"{system}_rows")
                for system in ("usage", "role", "crm")
            ),
            F.count_distinct("account_id").alias("crm_accounts"),
            F.bool_or("kept").alias("has_kept_role"),
        )
    )


def profile_join_fanout(
    usage: DataFrame, roles: DataFrame, crm: DataFrame
) -> DataFrame:
    """Return the key values that cause many-to-many joins. Null is treated as a value to show its potential fan-out."""
    join_specs = (
        (accounts.USAGE_GRAIN, accounts.CRM_GRAIN, ["account_id", "license_key"]),
        (contacts.USAGE_GRAIN, contacts.CRM_GRAIN, ["contact_email"]),
    )
    key_dfs = []
    for usage_grain, crm_grain, keys in join_specs:
        left = eligible_usage(usage, roles, usage_grain)
        right = CRM.conform(crm).select(*crm_grain).distinct()
        key_dfs += [
            side.unpivot([], keys, "join_column", "key_value").withColumn(
                "is_left", F.lit(side is left)
            )
            for side in (left, right)
        ]
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("join_column", "key_value")
        .agg(
            F.expr("count_if(is_left) as left_rows"),
            F.expr("count_if(not is_left) as right_rows"),
        )
        .filter("left_rows > 1 and right_rows > 1")
        .withColumn("pairs", F.col("left_rows") * F.col("right_rows"))
    )


def evaluate_blocking_keys(usage: DataFrame, crm: DataFrame) -> DataFrame:
    """Compute the candidate pair count and the recall of known pairs for each of ``BLOCKING_KEYS``.

    A pair is known if its names share an account id. Candidate pairs are counted from group sizes, not materialized.
    """
    left, right = (
        export.filter(has_words("company_name")).select(
            "account_id", "company_name", F.lit(is_left).alias("is_left")
        )
        for export, is_left in (
            (USAGE_LAYOUT.conform(usage), True),
            (CRM.conform(crm), False),
        )
    )
    names = stage(
        left.union(right).distinct().withColumn("name", normalize_name("company_name")),
        "named-ids",
    )
    known_pairs = linked_pairs(
        *(
            names.filter(side_filter).select("account_id", "name")
            for side_filter in ("is_left", "not is_left")
        )
    )

    all_names = names.selectExpr("0 as block", "is_left", "name").distinct()
    listed_counts = known_pairs.listed.agg(
        F.array(*map(_listed_pair_counts, BLOCKING_KEYS)).alias("counts")
    ).select(F.inline("counts"))
    known_counts = (
        listed_counts
        if known_pairs.blocks is None
        else listed_counts.union(_block_pair_counts(known_pairs.blocks))
    )
    return (
        known_counts.groupBy("blocking_key")
        .agg(F.sum("pairs").alias("known_pairs"), F.sum("agreeing").alias("known_kept"))
        .join(_block_pair_counts(all_names), "blocking_key", "left")
        .selectExpr(
            "blocking_key",
            "coalesce(agreeing, 0) as candidate_pairs",
            "known_pairs",
            "known_kept",
            "try_divide(known_kept, known_pairs) as recall",
            "try_divide(agreeing, pairs) as candidate_share",
        )
    )


def _listed_pair_counts(blocking_key: str) -> Column:
    left_expr, right_expr = map(
        BLOCKING_KEYS[blocking_key].format, ("`left`", "`right`")
    )
    return F.struct(
        F.lit(blocking_key).alias("blocking_key"),
        F.count("*").alias("pairs"),
        F.expr(f"count_if({left_expr} = {right_expr}) as agreeing"),
    )


def _block_pair_counts(block_members: DataFrame) -> DataFrame:
    """Per block and blocking key, count all left-right name ``pairs`` and those with equal keys (``agreeing``)."""
    keyed = block_members.withColumns(
        {
            key: F.expr(template.format("name"))
            for key, template in BLOCKING_KEYS.items()
        }
    )
    return (
        keyed.unpivot(
            ["block", "is_left"], list(BLOCKING_KEYS), "blocking_key", "value"
        )
        .groupBy("block", "blocking_key", "value")
        .agg(
            F.expr("count_if(is_left) as lefts"),
            F.expr("count_if(not is_left) as rights"),
        )
        .groupBy("block", "blocking_key")
        .agg(
            F.expr("sum(lefts) * sum(rights) as pairs"),
            F.expr("sum(lefts * rights) as agreeing"),
        )
        .drop("block")
    )
