"""Streaming jobs that maintain popularity rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import CUSTOMER, PAIR_KEYS, PRODUCT, PURCHASED_AT, RANK, SCORE
from basketrank.models.base import DEFAULT_TOP_K
from basketrank.operators.baskets import explode_baskets
from basketrank.operators.sketches import TOTAL_PURCHASES
from basketrank.plans.ranking import top_per_group
from basketrank.sources.stored_table import STORED, StoredTable
from basketrank.streaming.job import IS_NEW, SEEN, StreamJob, running_counts

_WEEK = "week_start"


def keep_popularity(purchases: DataFrame, folder: str) -> StreamJob:
    """Maintain each product's ``total_purchases``, exact ``n_users`` and mean ``score``.

    Distinct buyers are counted by their first purchases, so state is keyed by customer-product
    pair and no per-product set of customers is needed.
    """
    schema = "product_id string, total_purchases long, n_users long, score double"
    table = StoredTable(
        purchases.sparkSession, f"{folder}/popularity", schema, [PRODUCT]
    )

    def process_batch(counts: DataFrame, label: str) -> None:
        updates = counts.groupBy(PRODUCT).agg(
            F.max(F.when(F.col(CUSTOMER).isNull(), F.col(SEEN))).alias(TOTAL_PURCHASES),
            F.count_if(F.col(CUSTOMER).isNotNull() & F.col(IS_NEW)).alias("new_users"),
        )
        n_users = F.col("new_users") + F.zeroifnull(F.col(STORED)["n_users"])
        metrics = {"n_users": n_users, SCORE: F.col(TOTAL_PURCHASES) / n_users}
        table.upsert(table.beside(updates).withColumns(metrics), label)

    # Count each purchase under its customer, and under a null customer for the product total.
    customer_or_null = F.explode(F.array(CUSTOMER, F.lit(None)))
    expanded_df = explode_baskets(purchases).withColumn(CUSTOMER, customer_or_null)
    return StreamJob(
        running_counts(expanded_df, PAIR_KEYS), folder, process_batch, table
    )


def keep_weekly_best_sellers(
    purchases: DataFrame, folder: str, k: int = DEFAULT_TOP_K
) -> StreamJob:
    """Maintain the top ``k`` products for each Monday-to-Sunday week, including past weeks.

    Totals only increase, so only a week's previous top ``k`` and its updated totals need reranking.
    """
    schema = "week_start date, rank int, product_id string, total_purchases long"
    table = StoredTable(
        purchases.sparkSession, f"{folder}/best_sellers", schema, [_WEEK, RANK]
    )

    def process_batch(updates: DataFrame, label: str) -> None:
        previous_top_k = (
            table.read().join(updates.select(_WEEK).distinct(), _WEEK).drop(RANK)
        )
        by_product = updates.unionByName(previous_top_k).groupBy(_WEEK, PRODUCT)
        candidates = by_product.agg(F.max(TOTAL_PURCHASES).alias(TOTAL_PURCHASES))
        order = [F.desc(TOTAL_PURCHASES), PRODUCT]
        table.upsert(top_per_group(candidates, [_WEEK], order, k), label)

    week = F.trunc(F.to_date(PURCHASED_AT), "week").alias(_WEEK)
    dated_purchases = explode_baskets(purchases.dropna(subset=PURCHASED_AT))
    totals = dated_purchases.groupBy(week, PRODUCT).agg(
        F.count("*").alias(TOTAL_PURCHASES)
    )
    return StreamJob(totals, folder, process_batch, table)
