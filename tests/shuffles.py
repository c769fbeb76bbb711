"""Helpers for measuring Spark shuffle writes."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by a local-mode session while ``action`` runs."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
