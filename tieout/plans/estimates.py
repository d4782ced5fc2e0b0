"""Compute cheap approximate statistics for the exports using mergeable sketches and weighted samples."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.similarity import name_similarity
from tieout.operators.linked_pairs import linked_pairs
from tieout.plans.accounts import KEY_RULES
from tieout.sources.layouts import CRM, USAGE_LAYOUT

OVERLAP_KEYS = ("account_id", "license_key", "contact_email")
HOT_KEYS = ("account_id", "license_key", "company_name", "contact_email")
PERCENTS = (5, 10, 25, 50, 75, 90)

# 2**15 registers give a standard error of about 0.6%.
_HLL_PRECISION = 15
# A sample of this size puts a percentile within about 0.1 points of its true rank.
_SAMPLED_PAIRS = 250_000


def estimate_key_overlap(usage: DataFrame, crm: DataFrame) -> DataFrame:
    """Estimate how many distinct ids, keys and emails each export has, and how many they share.

    Each export is scanned once, and only fixed-size HyperLogLog sketches are shuffled.
    """
    usage_values, crm_values = (
        export.unpivot([], list(OVERLAP_KEYS), "key_column", "value").withColumn(
            "in_usage", F.lit(in_usage)
        )
        for export, in_usage in (
            (USAGE_LAYOUT.conform(usage), True),
            (CRM.conform(crm), False),
        )
    )
    # Hash the values because the sketch would skip empty strings.
    sketches = (
        usage_values.union(crm_values)
        .filter("value is not null")
        .groupBy("key_column", "in_usage")
        .agg(F.hll_sketch_agg(F.xxhash64("value"), _HLL_PRECISION).alias("sketch"))
    )
    # Placeholder rows with a null sketch keep all-null columns in the report.
    placeholders = usage.sparkSession.sql(
        f"select explode(array{OVERLAP_KEYS}), null, null"
    )
    estimate_template = (
        "hll_sketch_estimate(hll_union_agg(sketch, true) filter (where {}))"
    )
    filters = {
        "usage_distinct": "in_usage",
        "crm_distinct": "not in_usage",
        "union_distinct": "true",
    }
    intersection_expr = "least(greatest(usage_distinct + crm_distinct - union_distinct, 0), usage_distinct, crm_distinct)"
    return (
        sketches.union(placeholders)
        .groupBy("key_column")
        .agg(
            *(
                F.expr(estimate_template.format(condition)).alias(name)
                for name, condition in filters.items()
            )
        )
        .withColumn("shared_distinct", F.expr(intersection_expr))
    )


def hot_keys(
    usage: DataFrame, min_share: float = 0.01, columns: Sequence[str] = HOT_KEYS
) -> DataFrame:
    """Find values in about ``min_share`` or more of the usage rows, in one scan using frequent-item sketches.

    Every value with at least ``min_share`` of the rows is returned, and none with less than half of that.
    """
    # The sketch's error is below 3 / max_tracked of the rows, a small part of the gap between the two bounds.
    top_k = int(2 / min_share)
    max_tracked = int(50 / min_share)
    top_values = USAGE_LAYOUT.conform(usage).selectExpr(
        "count(*) as total",
        *(f"approx_top_k({key}, {top_k}, {max_tracked}) as {key}" for key in columns),
    )
    return (
        top_values.unpivot("total", list(columns), "key_column", "top")
        .selectExpr("key_column", "total", "inline(top) as (key_value, estimated_rows)")
        .filter(
            F.isnotnull("key_value")
            & (F.col("estimated_rows") >= 0.75 * min_share * F.col("total"))
        )
        .drop("total")
    )


def estimate_score_quantiles(
    usage: DataFrame, crm: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of the name similarity score over the distinct name pairs linked by each join key.

    They show which matches a threshold would miss. ``pairs`` is exact; keys that link very many pairs are sampled.
    """
    usage, crm = USAGE_LAYOUT.conform(usage), CRM.conform(crm)
    samples = (
        linked_pairs(usage.select(key, "company_name"), crm.select(key, "company_name"))
        .weighted_sample(_SAMPLED_PAIRS)
        .withColumn("link_column", F.lit(key))
        for key in KEY_RULES
    )
    histogram = (
        reduce(DataFrame.union, samples)
        .withColumn("score", name_similarity("left", "right"))
        .groupBy("link_column", "score")
        .agg(F.sum("weight").alias("weight"))
    )
    # Each window partition has at most 101 rows, one per possible score.
    key_window = Window.partitionBy("link_column")
    return (
        histogram.withColumn("pairs", F.sum("weight").over(key_window))
        .withColumn("so_far", F.sum("weight").over(key_window.orderBy("score")))
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter("so_far * 100.0D >= pairs * double(percent)")
        .groupBy("link_column", "percent", "pairs")
        .agg(F.min("score").alias("score"))
    )
