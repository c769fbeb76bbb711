"""Input loaders shared by the queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from basketrank.columns import RECEIVED_AT
from basketrank.operators.baskets import count_purchases
from basketrank.operators.holdout import (
    Split,
    mark_holdout,
    split_train_test,
    split_by_time,
)
from basketrank.operators.targets import with_purchase_dummy
from basketrank.plans.scratch import materialize
from basketrank.sources.shop import Shop

# Incremental queries treat records received before this cutoff as stored state, and the rest as new.
DELIVERY_START = datetime(2025, 12, 1)
STORED_ROWS_SQL = f"received_at < '{DELIVERY_START}'"

# Queries that simulate a long-deployed model fit it on records received before this cutoff.
SERVICE_START = datetime(2025, 10, 1)
EARLY_ROWS_SQL = f"received_at < '{SERVICE_START}'"


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop's transactions."""
    return Shop(spark, data_dir).table("purchases")


def target_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer listings to generate recommendations for."""
    return Shop(spark, data_dir).table("target_customers")


def counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmaterialized interaction table, for queries that read it once."""
    return count_purchases(purchases(spark, data_dir))


def materialized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized interaction table, for queries that read it several times."""
    return materialize(counts(spark, data_dir))


def load_holdout_split(spark: SparkSession, data_dir: str) -> Split:
    """Return the default 80/20 train/test split of interactions, with counts and a purchase flag."""
    return split_train_test(
        with_purchase_dummy(materialize(mark_holdout(counts(spark, data_dir))))
    )


def split_by_arrival_time(
    spark: SparkSession, data_dir: str, since: datetime = DELIVERY_START
) -> tuple[DataFrame, DataFrame]:
    """Split the transactions into those received before ``since`` and the rest."""
    return split_by_time(purchases(spark, data_dir), RECEIVED_AT, since)
