"""A skew-resistant as-of join for data where one key accounts for a large share of the rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrank.plans.joins import lookup_join
from basketrank.plans.scratch import materialize

LATEST = "latest"


def as_of_join(
    facts: DataFrame, events: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Add a ``latest`` struct: the latest event with the same key at or before each fact, or null.

    Timestamp ties are broken by taking the greatest event by its remaining columns. Rows are first
    deduplicated by key and timestamp, then partitioned by key and minute to spread out hot keys.
    ``facts`` is scanned twice.
    """
    event_struct = F.struct(time_column, *events.drop(key, time_column).columns).alias(
        "_mark"
    )
    combined = events.select(key, time_column, event_struct).unionByName(
        facts[key, time_column], allowMissingColumns=True
    )
    epoch = F.lit("1970-01-01").cast(events.schema[time_column].dataType)
    timeline = materialize(
        combined.dropna(subset=[key, time_column])
        .groupBy(key, time_column)
        .agg(F.max("_mark").alias("_mark"))
        .withColumn("_minute", F.timestamp_diff("MINUTE", epoch, time_column))
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_minute = timeline.groupBy(key, "_minute").agg(
        F.max("_mark").alias("_mark")
    )
    forward_filled = latest_per_minute.select(
        key, "_minute", F.max("_mark").over(preceding_window).alias("_carried")
    )
    running_latest = F.max("_mark").over(
        Window.partitionBy(key, "_minute").orderBy(time_column)
    )
    latest = timeline.join(forward_filled, [key, "_minute"]).select(
        key, time_column, F.coalesce(running_latest, "_carried").alias(LATEST)
    )
    return lookup_join(facts, materialize(latest), [key, time_column], "left")
