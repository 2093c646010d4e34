"""SparkSession setup with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Text processing is expensive per shuffled byte, so keep small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording call sites makes every column expression ten times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs reuse more small plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding ``DEFAULTS``.

    If ``master`` is omitted, the master set by ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("aidsift").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
