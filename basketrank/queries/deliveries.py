"""Incremental updates of stored results from a new batch (delivery) of purchases.

Each query builds its initial state from records received before ``since``, applies the rest as one
batch, and reports the changes. To apply further batches, use ``jobs.incremental`` directly.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from basketrank.jobs.incremental import (
    IncrementalCosine,
    merge_counts,
    publish_recommendations,
    refresh_scaled,
)
from basketrank.models import ItemSimilarity, ItemSimilarityModel
from basketrank.operators.baskets import count_purchases
from basketrank.operators.holdout import split_by_time
from basketrank.operators.lists import join_lists
from basketrank.plans.concurrency import run_concurrently
from basketrank.plans.scratch import resolve_output_folder
from basketrank.queries import inputs, sql
from basketrank.queries.inputs import DELIVERY_START
from basketrank.sources.outputs import OutputWriter

_STORED, _DELIVERY = "stored", "delivery"
_STORED_COUNTS_SQL = sql.counts(where=inputs.STORED_ROWS_SQL)


def merge_purchase_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = DELIVERY_START,
) -> DataFrame:
    """Merge the new batch into the stored interaction table without a full recompute."""
    folder = resolve_output_folder(spark, output_dir)
    history, new_batch = inputs.split_by_arrival_time(spark, data_dir, since)
    merge_counts(history, folder, _STORED)
    return merge_counts(new_batch, folder, _DELIVERY)


MERGE_PURCHASE_COUNTS_SQL = f"""
    SELECT u AS customer_id, i AS product_id, was.r AS previous_count, now.r AS purchase_count,
           CASE WHEN was.r IS NULL THEN 'inserted' WHEN was.r < now.r THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM ({sql.COUNTS}) now LEFT JOIN ({_STORED_COUNTS_SQL}) was USING (u, i)"""


def refresh_scaled_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = DELIVERY_START,
) -> DataFrame:
    """Update the stored scaled target and return the rows changed by the new batch."""
    folder = resolve_output_folder(spark, output_dir)
    history, new_batch = inputs.split_by_arrival_time(spark, data_dir, since)
    refresh_scaled(history, folder, _STORED)
    return refresh_scaled(new_batch, folder, _DELIVERY)


REFRESH_SCALED_TARGET_SQL = f"""
    SELECT u AS customer_id, i AS product_id, was.r AS old_value, now.r AS new_value,
           CASE WHEN was.r IS NULL THEN 'inserted' WHEN now.r IS NULL THEN 'deleted'
                ELSE 'updated' END AS change
    FROM ({sql.SCALED}) now FULL JOIN ({sql.scaled(_STORED_COUNTS_SQL)}) was USING (u, i)
    WHERE coalesce(was.above * now.span <> now.above * was.span, true)"""


def refresh_cosine_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = DELIVERY_START,
) -> DataFrame:
    """Incrementally update a saved cosine model, producing the same neighbours as a full refit."""
    model = IncrementalCosine(spark, resolve_output_folder(spark, output_dir))
    history, new_batch = inputs.split_by_arrival_time(spark, data_dir, since)
    model.apply(history, _STORED)
    return model.apply(new_batch, _DELIVERY)


REFRESH_COSINE_NEIGHBOURS_SQL = sql.statement(
    """
    SELECT i AS product_id, j AS similar_id, s AS similarity, rank, previous_rank
    FROM now LEFT JOIN (SELECT i, j, rank AS previous_rank FROM was) USING (i, j)""",
    now=sql.statement(sql.neighbours(), ratings=sql.COUNTS),
    was=sql.statement(sql.neighbours(), ratings=_STORED_COUNTS_SQL),
)


def upsert_recommendation_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = DELIVERY_START,
) -> DataFrame:
    """Upsert the retrained lists into the serving table and return each customer's change type."""
    folder = resolve_output_folder(spark, output_dir)
    customers = inputs.target_customers(spark, data_dir)
    history, _ = inputs.split_by_arrival_time(spark, data_dir, since)
    existing_customers, _ = split_by_time(customers, "listed_at", since)

    def fit_and_recommend(tables: tuple[DataFrame, DataFrame]) -> DataFrame:
        transactions, target_customers = tables
        model = ItemSimilarity().fit(count_purchases(transactions))
        return join_lists(model.recommend(target_customers), everyone=target_customers)

    run_inputs = [
        (history, existing_customers),
        (inputs.purchases(spark, data_dir), customers),
    ]
    previous_lists, updated_lists = run_concurrently(
        spark, fit_and_recommend, run_inputs
    )
    publish_recommendations(previous_lists, folder, _STORED)
    return publish_recommendations(updated_lists, folder, _DELIVERY)


UPSERT_RECOMMENDATION_LISTS_SQL = sql.statement(
    """
    SELECT *, CASE WHEN previous_products IS NULL THEN 'inserted'
                   WHEN previous_products = recommended_products THEN 'unchanged'
                   ELSE 'updated' END AS change
    FROM served""",
    listed=f"""
    SELECT customer_id, min(listed_at) < '{DELIVERY_START}' AS earlier
    FROM target_customers WHERE customer_id IS NOT NULL GROUP BY customer_id""",
    served=f"""
    SELECT customer_id,
           CASE WHEN earlier THEN coalesce(was.recommended_products, '') END AS previous_products,
           coalesce(now.recommended_products, '') AS recommended_products
    FROM listed LEFT JOIN ({sql.concat_lists(sql.similarity_lists())}) now USING (customer_id)
    LEFT JOIN ({sql.concat_lists(sql.similarity_lists(_STORED_COUNTS_SQL))}) was USING (customer_id)""",
)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = DELIVERY_START,
) -> DataFrame:
    """Save and reload a cosine model fitted on data before ``since``, then score current history."""
    model_path = OutputWriter(resolve_output_folder(spark, output_dir)).location(
        "model"
    )
    training_purchases, _ = inputs.split_by_arrival_time(spark, data_dir, since)
    ItemSimilarity().fit(count_purchases(training_purchases)).write().overwrite().save(
        model_path
    )

    model = ItemSimilarityModel.load(model_path).with_history(
        inputs.materialized_counts(spark, data_dir)
    )
    return model.recommend(inputs.target_customers(spark, data_dir))


SCORE_WITH_SAVED_MODEL_SQL = sql.similarity_lists(
    _STORED_COUNTS_SQL, history=sql.COUNTS
)
