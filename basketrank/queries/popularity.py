"""Popularity baseline queries: product rankings and the recommendations based on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.columns import (
    BUYERS,
    COUNT,
    CUSTOMER,
    PRODUCT,
    RANK,
    SCORE,
    TARGETS,
    VALUE,
)
from basketrank.jobs.training_tables import all_targets
from basketrank.models import Popularity
from basketrank.operators.baskets import (
    count_purchases_with_null_baskets,
    distinct_customers,
)
from basketrank.operators.fallback import ranking_order
from basketrank.operators.holdout import mark_holdout, split_train_test
from basketrank.operators.ratings import MEAN, TOTAL, compute_product_statistics
from basketrank.plans.ranking import top_n_rows, number_rows
from basketrank.plans.scratch import materialize
from basketrank.queries import inputs, sql


def popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean training value and buyer count for all three targets."""
    train_df = split_train_test(all_targets(inputs.counts(spark, data_dir))).train
    unpivoted_df = train_df.unpivot(PRODUCT, list(TARGETS), "target", VALUE).dropna()
    return unpivoted_df.groupBy("target", PRODUCT).agg(
        F.avg(VALUE).alias(SCORE), F.count("*").alias("n_users")
    )


POPULARITY_MODEL_SQL = sql.union(
    f"""SELECT '{target}' AS target, i AS product_id, avg(r) AS score, count(*) AS n_users
        FROM ({sql.train(ratings)}) GROUP BY i"""
    for target, ratings in sql.RATINGS_BY_TARGET.items()
)


def top_items_by_mean(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` products by mean training count to sanity-check the popularity model."""
    train_df = split_train_test(mark_holdout(inputs.counts(spark, data_dir))).train
    top_products_df = top_n_rows(
        compute_product_statistics(train_df, COUNT), ranking_order(MEAN), n
    )
    return top_products_df.select(
        RANK, PRODUCT, F.col(MEAN).alias("mean_count"), BUYERS
    )


TOP_ITEMS_BY_MEAN_SQL = sql.statement(
    f"""
    SELECT row_number() OVER (ORDER BY {sql.fixed_point("mean")} DESC, i)::INT AS rank,
           i AS product_id, mean AS mean_count, buyers
    FROM ({sql.PRODUCT_STATS}) QUALIFY rank <= 20""",
    ratings=sql.train(sql.COUNTS),
)


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by total purchases."""
    stats_df = compute_product_statistics(inputs.counts(spark, data_dir), COUNT)
    ranked_df = number_rows(
        stats_df.select(PRODUCT, TOTAL, BUYERS), [F.desc(TOTAL), PRODUCT]
    )
    return ranked_df.withColumnRenamed(TOTAL, "total_purchases")


BEST_SELLERS_SQL = sql.statement(
    f"""
    SELECT i AS product_id, total::BIGINT AS total_purchases, buyers,
           row_number() OVER (ORDER BY total DESC, i) AS rank
    FROM ({sql.PRODUCT_STATS})""",
    ratings=sql.COUNTS,
)


def recommend_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unpurchased products by mean training count to every customer in ``purchases``."""
    counts_df = materialize(
        count_purchases_with_null_baskets(inputs.purchases(spark, data_dir))
    )
    return (
        Popularity()
        .fit(split_train_test(mark_holdout(counts_df)).train)
        .recommend(counts_df)
    )


RECOMMEND_POPULARITY_SQL = sql.popularity_lists(
    sql.train(sql.COUNTS),
    "SELECT DISTINCT customer_id AS u FROM purchases WHERE u IS NOT NULL",
)


def recommend_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend best sellers to each target customer, excluding products they already bought."""
    model = Popularity(statistic="sum").fit(inputs.counts(spark, data_dir))
    recommendations_df = model.recommend(inputs.target_customers(spark, data_dir))
    return recommendations_df.withColumn(SCORE, F.col(SCORE).cast("long"))


RECOMMEND_BEST_SELLERS_SQL = sql.popularity_lists(score="total::BIGINT")


def recommend_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the products with the most buyers to target customers with no purchase history."""
    model = Popularity(statistic="buyers").fit(inputs.counts(spark, data_dir))
    customers_df = distinct_customers(inputs.target_customers(spark, data_dir))
    cold_start_df = customers_df.join(
        distinct_customers(model.history), CUSTOMER, "left_anti"
    )
    recommendations_df = model.recommend(cold_start_df, exclude_known=False)
    return recommendations_df.select(
        CUSTOMER, PRODUCT, F.col(SCORE).cast("long").alias(BUYERS), RANK
    )


_COLD_START_CUSTOMERS = f"{sql.TARGET_CUSTOMERS} EXCEPT {sql.customers_of(sql.COUNTS)}"
RECOMMEND_COLD_START_SQL = f"""
    SELECT customer_id, product_id, score AS buyers, rank
    FROM ({sql.popularity_lists(audience=_COLD_START_CUSTOMERS, score="buyers")})"""
