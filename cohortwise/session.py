"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from cohortwise.runtime import WIDE_ROW_SETTINGS

# These must be set before the session starts.
STARTUP_SETTINGS = {
    # Most jobs share their first stages, and reusing the compiled code also keeps it warm in the JVM.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the call site of every expression costs more than planning a wide table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply only if the cluster configuration does not already set them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Click logs compress to a few bytes per record, so even small files benefit from multiple partitions.
    "spark.sql.files.openCostInBytes": "512k",
    **WIDE_ROW_SETTINGS,
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of enrolments, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. ``settings`` take precedence over all other configuration."""
    spark = (
        SparkSession.builder.appName("cohortwise")
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
