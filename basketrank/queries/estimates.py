"""Approximate queries for cases where exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from basketrank.operators import sketches
from basketrank.operators.baskets import explode_baskets
from basketrank.operators.close_pairs import close_customers, close_products
from basketrank.plans.scratch import resolve_output_folder
from basketrank.queries import inputs
from basketrank.sources.outputs import OutputWriter


def approx_interaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the interaction matrix's dimensions and typical history lengths for job sizing."""
    return sketches.estimate_profile(explode_baskets(inputs.purchases(spark, data_dir)))


def approx_item_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each product's buyer count and mean purchase count from stored monthly summaries."""
    summaries = sketches.monthly_summaries(
        explode_baskets(inputs.purchases(spark, data_dir))
    )
    stored_summaries = OutputWriter(resolve_output_folder(spark, output_dir)).table(
        "monthly_summaries", summaries
    )
    return sketches.popularity_from_summaries(stored_summaries)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.2% of all purchases, without counting every product code."""
    return sketches.frequent_products(
        explode_baskets(inputs.purchases(spark, data_dir))
    )


def approx_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with binary cosine similarity >= 0.3, without comparing all pairs."""
    return close_products(inputs.materialized_counts(spark, data_dir))


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs whose purchase histories overlap by at least 50%."""
    return close_customers(inputs.materialized_counts(spark, data_dir))
