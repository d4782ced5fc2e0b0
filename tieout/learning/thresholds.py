"""Evaluate and calibrate the name similarity score against manual review labels.

Reviews are first aggregated by score, so all later steps work on at most 101 rows.
"""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.similarity import name_similarity
from tieout.scratch import stage


def count_reviews_by_score(reviews: DataFrame) -> DataFrame:
    """Count the labelled ``reviews`` and ``confirmed`` matches for each similarity score of the normalised names."""
    return (
        reviews.dropna(subset=["usage_name", "crm_name", "same_company"])
        .select(
            name_similarity("usage_name", "crm_name").alias("score"), "same_company"
        )
        .groupBy("score")
        .agg(
            F.count("*").alias("reviews"), F.count_if("same_company").alias("confirmed")
        )
    )


def precision_recall(reviews: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 at thresholds 0 to 100. ``best`` flags the highest threshold with maximum F1."""
    # A zero-count placeholder row keeps every threshold in the report even if there are no labelled reviews.
    placeholder = reviews.sparkSession.sql("select 0, 0L, 0L")
    curve = (
        count_reviews_by_score(reviews)
        .union(placeholder)
        .withColumn("threshold", F.expr("explode(sequence(0, 100))"))
        .groupBy("threshold")
        .agg(
            F.expr("sum(if(score >= threshold, confirmed, 0)) as true_accepts"),
            F.expr(
                "sum(if(score >= threshold, reviews - confirmed, 0)) as false_accepts"
            ),
            F.expr("sum(if(score < threshold, confirmed, 0)) as misses"),
        )
        .selectExpr(
            "*",
            "try_divide(true_accepts, true_accepts + false_accepts) as match_precision",
            "try_divide(true_accepts, true_accepts + misses) as match_recall",
            "try_divide(2 * true_accepts, 2 * true_accepts + false_accepts + misses) as f1",
        )
    )
    return (
        curve.selectExpr(
            "collect_list(struct(*)) as points", "max(struct(f1, threshold)) as top"
        )
        .selectExpr("inline(points)", "top")
        .selectExpr(
            *curve.columns, "f1 is not null and threshold = top.threshold as best"
        )
    )


def calibrate_score(reviews: DataFrame) -> DataFrame:
    """Estimate the ``probability`` of a true match for each score using isotonic (non-decreasing) regression."""
    counts = stage(count_reviews_by_score(reviews), "verdicts")
    training_df = counts.selectExpr(
        "*", "double(score) as features", "confirmed / reviews as label"
    ).coalesce(1)
    if counts.isEmpty():
        return training_df.select(*counts.columns, F.col("label").alias("probability"))
    model = IsotonicRegression(weightCol="reviews", predictionCol="probability").fit(
        training_df
    )
    return model.transform(training_df).select(*counts.columns, "probability")
