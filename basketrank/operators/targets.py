"""The three training targets: purchase count, purchase flag, and count min-max scaled per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import BUYERS, COUNT, DUMMY, PAIR_KEYS, PRODUCT, SCALED
from basketrank.plans.joins import lookup_join
from basketrank.plans.scratch import materialize

MIN_COUNT, MAX_COUNT = "min_count", "max_count"


def with_purchase_dummy(counts: DataFrame) -> DataFrame:
    """Add a ``purchase_dummy`` column set to 1. Pairs without a purchase have no rows."""
    return counts.withColumn(DUMMY, F.lit(1).cast("long"))


def compute_count_ranges(counts: DataFrame) -> DataFrame:
    """Compute purchase count statistics per product. The result is the fitted min-max scaler."""
    return (
        counts.groupBy(PRODUCT)
        .agg(
            F.count("*").alias(BUYERS),
            F.min(COUNT).alias(MIN_COUNT),
            F.max(COUNT).alias(MAX_COUNT),
            F.avg(COUNT).alias("mean_count"),
        )
        .withColumn("is_constant", F.col(MIN_COUNT) == F.col(MAX_COUNT))
    )


def with_scaled_frequency(
    counts: DataFrame,
    ranges: DataFrame | None = None,
    constant_value: float | None = None,
) -> DataFrame:
    """Add ``scaled_purchase_freq``: 0 at a product's smallest count and 1 at its largest.

    :param ranges: a table from :func:`count_ranges`; by default that of ``counts``. Counts outside
        a range are not clipped, and products without one get null.
    :param constant_value: the value for products whose range is a single count; by default null.
    """
    ranges = compute_count_ranges(counts) if ranges is None else ranges
    bounds = materialize(ranges.select(PRODUCT, MIN_COUNT, MAX_COUNT))
    count_range = F.col(MAX_COUNT) - F.col(MIN_COUNT)
    scaled = F.when(count_range == 0, constant_value).otherwise(
        (F.col(COUNT) - F.col(MIN_COUNT)) / count_range
    )
    counts_with_bounds = lookup_join(counts, bounds, PRODUCT, "left")
    return counts_with_bounds.select(*counts.columns, scaled.alias(SCALED))


def scale_counts(counts: DataFrame) -> DataFrame:
    """Return only the keys and the scaled target, dropping products with a constant count."""
    return (
        with_scaled_frequency(counts).select(*PAIR_KEYS, SCALED).dropna(subset=SCALED)
    )
