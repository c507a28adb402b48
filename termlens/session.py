"""SparkSession setup for the CLI. Library functions use the session provided by the caller."""

from __future__ import annotations

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Default settings, applied unless overridden by the cluster or the caller.
DEFAULTS = {
    # Capturing the Python call site of every column operation triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Training repeats a few dozen plans many times, and each should be compiled only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# In local mode most tasks are tiny, so memory allocation and socket setup dominate runtime.
LOCAL_DEFAULTS = {
    "spark.buffer.pageSize": "2m",
    "spark.python.unix.domain.socket.enabled": "true",
}


def get_or_create_session(app_name: str = "termlens") -> SparkSession:
    """Return the active session or create one. Master and resources come from ``spark-submit``."""
    # A new SparkConf only picks up the cluster's settings once the JVM is running.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    local_defaults = (
        LOCAL_DEFAULTS if conf.get("spark.master", "local").startswith("local") else {}
    )
    for key, value in {
        "spark.app.name": app_name,
        **DEFAULTS,
        **local_defaults,
    }.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
