"""SparkSession builder with defaults tuned for tillroll jobs."""

from pyspark.sql import SparkSession

# These affect performance only. Results do not depend on any session setting.
_DEFAULTS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates more classes than the default codegen cache holds, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Invoice lines compress well and are expensive to parse, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("tillroll").config(
        map=_DEFAULTS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
