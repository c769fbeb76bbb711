"""Ranking utilities that avoid processing a whole table or group in a single task.

Every ``order`` must be a total ordering, so that row numbers are deterministic across task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrank.columns import RANK
from basketrank.plans.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() uses this many low bits for the row index, the rest for partition ID.
_ROW_BITS = 33


def top_per_group(
    frame: DataFrame, group_cols: Sequence[str], order: Order, k: int, rank: str = RANK
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so a skewed group shuffles at most ``k`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return frame.withColumn(rank, row_number).filter(F.col(rank) <= k)


def top_n_rows(frame: DataFrame, order: Order, n: int, rank: str = RANK) -> DataFrame:
    """Return the global top ``n`` rows, ranked from 1. Each partition emits at most ``n`` rows."""
    # The optimizer removes redundant limits, so coalesce to a single partition explicitly.
    top_rows = frame.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_rows.withColumn(rank, (F.monotonically_increasing_id() + 1).cast("int"))


def number_rows(
    frame: DataFrame, order: Order, output_col: str = RANK, start: int = 1
) -> DataFrame:
    """Assign consecutive global row numbers according to ``order``.

    Rows are range-partitioned, sorted and numbered within each partition. Only the per-partition
    row counts are collected to the driver, to compute each partition's starting offset.
    """
    sorted_rows = materialize(
        frame.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[partition_id]
    return sorted_rows.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )
