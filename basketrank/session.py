"""Spark session setup for running the library in local mode.

On a cluster, use the session that ``spark-submit`` provides. The only setting the library needs
there is ``spark.checkpoint.dir``.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Batch jobs need GC throughput rather than low latency; large hash tables benefit from huge pages.
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def local_session(
    cores: int | str = "*",
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local session. ``settings`` override the defaults."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        # Interactions are highly compressible, so even 1 MB is worth splitting across cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.session.timeZone": "UTC",
        # Jobs fit several models with the same query plans, so keep their generated code cached.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every column expression slows down building plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("basketrank")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()
