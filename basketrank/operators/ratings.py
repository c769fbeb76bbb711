"""Training data in the common schema used by all models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import BUYERS, COUNT, CUSTOMER, PRODUCT, RANK, VALUE
from basketrank.plans.ranking import top_per_group
from basketrank.plans.scratch import materialize

TOTAL = "total"
MEAN = "mean"
SQUARES = "squares"
LOWEST = "lowest"
HIGHEST = "highest"


def as_ratings(
    interactions: DataFrame,
    target_col: str = COUNT,
    customer_col: str = CUSTOMER,
    product_col: str = PRODUCT,
) -> DataFrame:
    """Select ``customer_id, product_id, value`` from a DataFrame with one row per pair.

    Rows with a null or NaN are dropped. A value of 0 still counts as a purchase.
    """
    return interactions.select(
        F.col(customer_col).alias(CUSTOMER),
        F.col(product_col).alias(PRODUCT),
        F.col(target_col).cast("double").alias(VALUE),
    ).dropna()


def materialize_sorted_by_product(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame sorted by product within each partition, without a shuffle.

    Adjacent rows then differ mainly by customer, so the table and any downstream shuffle compress
    well regardless of the number of product attributes.
    """
    return materialize(df.sortWithinPartitions(PRODUCT, VALUE, CUSTOMER))


def compute_product_statistics(
    interactions: DataFrame, value_col: str = VALUE
) -> DataFrame:
    """Compute each product's buyer count and its values' sum, mean, sum of squares, min and max."""
    value = F.col(value_col)
    return interactions.groupBy(PRODUCT).agg(
        F.count("*").alias(BUYERS),
        F.sum(value).alias(TOTAL),
        F.avg(value).alias(MEAN),
        F.sum(value.cast("double") * value).alias(SQUARES),
        F.min(value).alias(LOWEST),
        F.max(value).alias(HIGHEST),
    )


@dataclass(frozen=True)
class Ratings:
    """Materialized ratings and their product statistics, reusable across models."""

    rows: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, interactions: DataFrame, target_col: str = COUNT) -> "Ratings":
        """Compute and materialize the ratings and product statistics."""
        return cls.over(materialize(as_ratings(interactions, target_col)), VALUE)

    @classmethod
    def over(cls, interactions: DataFrame, target_col: str = COUNT) -> "Ratings":
        """Like :meth:`of`, but reuse already materialized interactions without copying them."""
        ratings = as_ratings(interactions, target_col)
        return cls(ratings, materialize(compute_product_statistics(ratings)))

    def strongest(self, products_per_customer: int) -> "Ratings":
        """Keep each customer's top products by value, breaking ties by ascending product code."""
        order = [F.desc(VALUE), PRODUCT]
        top_ratings = top_per_group(self.rows, [CUSTOMER], order, products_per_customer)
        return Ratings.of(top_ratings.drop(RANK), VALUE)
