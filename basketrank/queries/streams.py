"""Streaming jobs that process all available input and then stop.

Each job returns its persisted result. Rerunning with the same ``output_dir`` processes only the
files that have arrived since the previous run.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from basketrank.columns import COUNT, CUSTOMER, DUMMY, RECOMMENDED_PRODUCTS, RECEIVED_AT
from basketrank.models import ItemSimilarity
from basketrank.operators.baskets import count_purchases
from basketrank.operators.holdout import split_by_time
from basketrank.operators.lists import join_lists
from basketrank.operators.targets import with_purchase_dummy
from basketrank.plans.scratch import resolve_output_folder
from basketrank.queries import inputs, sql
from basketrank.queries.ingestion import INGEST_PURCHASE_FILES_SQL
from basketrank.queries.patterns import COPURCHASE_PAIRS_SQL
from basketrank.queries.recommendations import final_recommendations
from basketrank.sources.outputs import OutputWriter
from basketrank.sources.shop import Shop
from basketrank.streaming import interactions, popularity, serving


def stream_distinct_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate baskets that the point of sale sent more than once."""
    baskets_df = Shop(spark, data_dir).stream("purchases")
    return interactions.deduplicate_baskets(
        baskets_df, resolve_output_folder(spark, output_dir)
    ).catch_up()


STREAM_DISTINCT_PURCHASES_SQL = (
    "SELECT DISTINCT invoice_id, customer_id, products FROM purchases"
)


def stream_purchase_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the purchase count and last purchase date per customer and product."""
    baskets_df = Shop(spark, data_dir).stream("purchases")
    return interactions.keep_counts(
        baskets_df, resolve_output_folder(spark, output_dir)
    ).catch_up()


STREAM_PURCHASE_COUNTS_SQL = f"""
    SELECT customer_id, i AS product_id, count(*) AS purchase_count,
           max(purchased_at)::DATE AS last_purchased_on
    FROM ({sql.pieces()}) GROUP BY ALL"""


def stream_purchase_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the interaction table from incoming CSV files."""
    files_df = Shop(spark, data_dir).stream("purchase_files")
    return interactions.keep_counts_from_files(
        files_df, resolve_output_folder(spark, output_dir)
    ).catch_up()


STREAM_PURCHASE_FILES_SQL = f"""
    SELECT customer_id, i AS product_id, count(*) AS purchase_count,
           count(DISTINCT file_name) AS n_files
    FROM ({sql.pieces(f"({INGEST_PURCHASE_FILES_SQL})")}) GROUP BY ALL"""


def stream_copurchase_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the support (number of common buyers) of every product pair."""
    baskets_df = Shop(spark, data_dir).stream("purchases")
    return interactions.keep_pair_support(
        baskets_df, resolve_output_folder(spark, output_dir)
    ).catch_up()


STREAM_COPURCHASE_PAIRS_SQL = (
    f"SELECT product_a, product_b, support FROM ({COPURCHASE_PAIRS_SQL})"
)


def stream_item_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the popularity model."""
    baskets_df = Shop(spark, data_dir).stream("purchases")
    return popularity.keep_popularity(
        baskets_df, resolve_output_folder(spark, output_dir)
    ).catch_up()


STREAM_ITEM_POPULARITY_SQL = sql.statement(
    f"""SELECT i AS product_id, total::BIGINT AS total_purchases, buyers AS n_users, mean AS score
        FROM ({sql.PRODUCT_STATS})""",
    ratings=sql.COUNTS,
)


def stream_weekly_best_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each week's ten best sellers, updating them for late-arriving baskets."""
    baskets_df = Shop(spark, data_dir).stream("purchases")
    return popularity.keep_weekly_best_sellers(
        baskets_df, resolve_output_folder(spark, output_dir)
    ).catch_up()


STREAM_WEEKLY_BEST_SELLERS_SQL = f"""
    SELECT date_trunc('week', purchased_at)::DATE AS week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, i)::INT AS rank,
           i AS product_id, count(*) AS total_purchases
    FROM ({sql.pieces(where="purchased_at IS NOT NULL")}) GROUP BY week_start, i
    QUALIFY rank <= 10"""


def stream_recommendation_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh a buyer's recommendations on each purchase, using a pretrained cosine model."""
    historical_df, _ = inputs.split_by_arrival_time(spark, data_dir)
    model = ItemSimilarity().fit(count_purchases(historical_df))
    baskets_df = Shop(spark, data_dir).stream("purchases")
    return serving.keep_lists(
        baskets_df, model, resolve_output_folder(spark, output_dir)
    ).catch_up()


def _served_lists_sql(ratings: str, history: str) -> str:
    buyers = sql.customers_of(history)
    return sql.concat_lists_for(
        buyers, sql.similarity_lists(ratings, buyers, history=history)
    )


STREAM_RECOMMENDATION_LISTS_SQL = _served_lists_sql(
    sql.counts(where=inputs.STORED_ROWS_SQL), sql.COUNTS
)


def stream_model_switch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each buyer's recommendations before and after switching to a binary-target model."""
    folder = resolve_output_folder(spark, output_dir)
    service = serving.RecommendationService(spark, folder)
    feeds = split_by_time(
        Shop(spark, data_dir).stream("purchases"), RECEIVED_AT, inputs.DELIVERY_START
    )
    training_cutoffs = {COUNT: inputs.SERVICE_START, DUMMY: inputs.DELIVERY_START}
    for (target, cutoff), baskets_df in zip(training_cutoffs.items(), feeds):
        if not service.is_published(target):
            historical_df, _ = inputs.split_by_arrival_time(spark, data_dir, cutoff)
            model = ItemSimilarity(targetCol=target).fit(
                with_purchase_dummy(count_purchases(historical_df))
            )
            path = f"{folder}/models/{target}-{uuid.uuid4().hex}"
            model.save(path)
            service.publish(target, path)
        service.follow(baskets_df, feed=target).catch_up()
    previous_df = service.lists_before(DUMMY).withColumnRenamed(
        RECOMMENDED_PRODUCTS, "previous_products"
    )
    return previous_df.join(service.lists.read(), CUSTOMER, "right")


_STORED_SQL = sql.counts(where=inputs.STORED_ROWS_SQL)
STREAM_MODEL_SWITCH_SQL = f"""
    SELECT customer_id, old.recommended_products AS previous_products, new.recommended_products
    FROM ({_served_lists_sql(f"SELECT u, i, 1 AS r FROM ({_STORED_SQL})", sql.PURCHASE_DUMMY)}) new
    LEFT JOIN ({_served_lists_sql(sql.counts(where=inputs.EARLY_ROWS_SQL), _STORED_SQL)}) old
    USING (customer_id)"""


def stream_customer_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve one response per lookup request from the final cosine model's saved recommendations."""
    folder = resolve_output_folder(spark, output_dir)
    recommendations_df = OutputWriter(folder).table(
        "lists", join_lists(final_recommendations(spark, data_dir))
    )
    requests_df = Shop(spark, data_dir).stream("lookup_requests")
    return serving.serve_lookups(requests_df, recommendations_df, folder).catch_up()


STREAM_CUSTOMER_LOOKUP_SQL = sql.lookup_responses(sql.similarity_lists())


def stream_basket_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend products from each guest basket's contents, as guests have no purchase history."""
    model = ItemSimilarity().fit(inputs.counts(spark, data_dir))
    baskets_df = Shop(spark, data_dir).stream("purchases")
    return serving.suggest_for_guests(
        baskets_df, model, resolve_output_folder(spark, output_dir)
    ).catch_up()


STREAM_BASKET_RECOMMENDATIONS_SQL = sql.statement(
    "SELECT invoice_id, products, recommended_products FROM guests LEFT JOIN lists ON u = products",
    ratings=sql.COUNTS,
    guests="FROM purchases WHERE customer_id IS NULL AND products IS NOT NULL",
    baskets=sql.counts(
        "(SELECT DISTINCT products AS customer_id, products FROM guests)"
    ),
    lists=f"""
    SELECT u, array_to_string(list(j ORDER BY total DESC, j)[:10], '|') AS recommended_products
    FROM ({sql.candidates(sql.neighbours(), "baskets")})
    ANTI JOIN (SELECT u, i AS j FROM baskets) USING (u, j) GROUP BY u""",
)
