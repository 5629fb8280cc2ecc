"""SparkSession setup with the configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One run compiles more classes than the default codegen cache holds, and streaming jobs reuse all of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings affect only performance, not results.

    If ``master`` is omitted, the one passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("skyledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
