"""Size thresholds for choosing execution plans. They affect speed and memory use, never results.

Each is a session setting, for example ``--conf spark.basketrank.blockEntries=1000000``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A positive integer session setting and its default."""

    key: str
    default: int

    def of(self, frame: DataFrame) -> int:
        """Read the limit from the Spark session of ``frame``."""
        value = int(frame.sparkSession.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Number of matrix entries that one block multiplication task holds in memory.
BLOCK_ENTRIES = Limit("spark.basketrank.blockEntries", 4_000_000)

# Maximum output rows per join key before the key is split into tiles.
TILE_ROWS = Limit("spark.basketrank.tileRows", 100_000)

# Number of top-ranked products that are broadcast to backfill lists.
RANKING_HEAD = Limit("spark.basketrank.rankingHead", 1_000)

# Maximum products in one history for which all product pairs are generated.
LONG_HISTORY = Limit("spark.basketrank.longHistory", 5_000)

# Input file size in bytes above which lines are repartitioned before parsing.
FILE_BYTES = Limit("spark.basketrank.fileBytes", 16 << 20)

# Co-buyers per purchase above which customers are compared in tiles instead of per product.
MAX_CO_BUYERS = Limit("spark.basketrank.fellowBuyers", 50)

# Maximum combined size in bytes of the stored inputs of concurrent jobs.
CONCURRENT_BYTES = Limit("spark.basketrank.concurrentBytes", 64 << 20)

# Target and maximum stored bytes per partition for a high-fan-out stage.
_MULTIPLYING_PARTITION_BYTES = 1 << 20
_MAX_MULTIPLYING_PARTITION_BYTES = 128 << 20


def get_parallelism(frame: DataFrame) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return frame.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return a stage's default partition count, which is at least the cluster's parallelism."""
    return max(
        int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        get_parallelism(frame),
    )


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``, based on file sizes for stored tables."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def partitions_to_multiply(*frames: DataFrame) -> int:
    """Return the partition count for a high-fan-out stage that reads ``frames``.

    An explicit count stops AQE from coalescing partitions that are small on input. Join estimates
    can be far too high, so only stored bytes can raise the count above the shuffle partition count.
    """
    target_partitions = (
        sum(map(estimated_bytes, frames)) // _MULTIPLYING_PARTITION_BYTES
    )
    max_partitions = get_shuffle_partitions(frames[0])
    if target_partitions > max_partitions:
        max_partitions = max(
            max_partitions,
            sum(map(stored_bytes, frames)) // _MAX_MULTIPLYING_PARTITION_BYTES,
        )
    return min(max(target_partitions, get_parallelism(frames[0])), max_partitions)


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether ``frame`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = frame.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(frame) <= sql_conf.autoBroadcastJoinThreshold()


def stored_bytes(frame: DataFrame) -> int:
    """Return the total size of the tables that ``frame`` reads, skipping those of unknown size."""
    unknown_size = (
        frame.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < unknown_size)
