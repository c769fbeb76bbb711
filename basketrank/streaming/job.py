"""Write streams to stored tables with exactly-once semantics.

A job stores its checkpoint and tables in one directory and resumes from there on restart. Spark
replays an unfinished micro-batch with the same batch id, and the tables commit each id only once.

No job uses a watermark: arbitrarily late purchases must still be counted, so state never expires.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketrank.plans.scratch import materialize, scratch_scope
from basketrank.sources.stored_table import StoredTable

SEEN, IS_NEW = "seen", "is_new"

# State grows with the data, so store it on disk in RocksDB.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """Updates ``result`` by calling ``apply(rows, label)`` with each micro-batch's changed rows."""

    stream: DataFrame
    folder: str
    apply: Callable[[DataFrame, str], None]
    result: StoredTable

    def start(
        self, state_partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the streaming query, with a trigger such as ``processingTime="1 minute"``.

        :param state_partitions: defaults to the session's number of shuffle partitions. It cannot
            be changed after the first start, so choose it for the eventual size of the state.
        """
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self._handle)
        writer = writer.trigger(**trigger) if trigger else writer
        spark = self.stream.sparkSession
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _override_settings(spark, settings):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.start(state_partitions, availableNow=True).awaitTermination()
        return self.result.read()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.stream.sparkSession
        # Materialize so stateful operators run once, even if the batch is reread or not fully read.
        with scratch_scope(spark):
            self.apply(materialize(batch_df, spark), f"batch-{batch_id}")


def running_counts(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key in a micro-batch with its running count ``seen`` and an ``is_new`` flag."""
    timestamped_df = stream.select(*keys, F.current_timestamp().alias("batch_time"))
    is_new = F.min("batch_time") == F.max("batch_time")
    return timestamped_df.groupBy(*keys).agg(
        F.count("*").alias(SEEN), is_new.alias(IS_NEW)
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, this aggregates duplicates before the shuffle, so a hot key does
    not overload a single task.
    """
    return running_counts(stream, keys).filter(IS_NEW).select(*keys)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
