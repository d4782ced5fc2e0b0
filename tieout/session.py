"""SparkSession builder with recommended settings for these jobs. Using it is optional."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single reconciliation overflows the default codegen cache, and streaming reruns it on every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Micro-batches with up to this many keys push down an IN filter and read only the matching Parquet pages.
    "spark.sql.parquet.pushdown.inFilterThreshold": "200",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tieout").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
