"""Data profiling reports for sizing a run and assessing what a model can learn from the input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrank.columns import BASKET, COUNT, CUSTOMER, PAIR_KEYS, PRODUCT
from basketrank.functions.text import split_codes
from basketrank.operators.baskets import POSITION, distinct_customers
from basketrank.operators.holdout import Split
from basketrank.plans.joins import lookup_join
from basketrank.plans.scratch import materialize


def profile_transactions(transactions: DataFrame) -> DataFrame:
    """Return a one-row summary of skipped rows, matrix dimensions, density and longest history.

    The input is scanned once. Skipped rows are counted under a null customer and product.
    """
    customer = F.when(F.col(BASKET).isNotNull(), F.col(CUSTOMER))
    codes = F.when(F.col(CUSTOMER).isNotNull(), split_codes(BASKET))
    pairs = (
        transactions.select(
            customer.alias(CUSTOMER), F.posexplode_outer(codes).alias(POSITION, PRODUCT)
        )
        .groupBy(PAIR_KEYS)
        .agg(
            F.count(PRODUCT).alias(COUNT),
            F.count_if(F.zeroifnull(POSITION) == 0).alias("rows"),
        )
    )
    subtotals = pairs.groupingSets([[CUSTOMER], [PRODUCT]], *PAIR_KEYS).agg(
        (F.grouping(PRODUCT) == 1).alias("by_customer"),
        F.count("*").alias("cells"),
        F.sum(COUNT).alias(COUNT),
        F.sum("rows").alias("rows"),
    )
    by_customer = F.col("by_customer")
    has_customer = F.col(CUSTOMER).isNotNull()

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(col_name))))

    summary = subtotals.agg(
        sum_if("rows", by_customer).alias("n_rows"),
        sum_if("rows", by_customer & ~has_customer).alias("skipped_rows"),
        sum_if(COUNT, has_customer).alias("n_purchases"),
        F.count(CUSTOMER).alias("n_customers"),
        F.count(PRODUCT).alias("n_products"),
        sum_if("cells", has_customer).alias("n_interactions"),
        F.zeroifnull(F.max(F.when(has_customer, F.col("cells")))).alias(
            "longest_history"
        ),
    )
    n_cells = F.col("n_customers").cast("double") * F.col("n_products")
    return summary.withColumn("density", F.try_divide("n_interactions", n_cells))


def compute_history_sizes(customers: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``n_products``, ``n_purchases`` and ``has_history`` for each distinct customer."""
    purchase_totals = counts.groupBy(CUSTOMER).agg(
        F.count("*").alias("n_products"), F.sum(COUNT).alias("n_purchases")
    )
    sizes = distinct_customers(customers).join(purchase_totals, CUSTOMER, "left")
    return sizes.fillna(0).withColumn("has_history", F.col("n_purchases") > 0)


def profile_cold_start(split: Split) -> DataFrame:
    """Count test pairs by whether their customer and product appear in the training set."""
    flag_cols = {CUSTOMER: "customer_seen", PRODUCT: "product_seen"}
    pairs = split.test.select(PAIR_KEYS)
    for id_col, flag_col in flag_cols.items():
        train_ids = materialize(split.train.select(id_col).distinct()).withColumn(
            flag_col, F.lit(True)
        )
        pairs = lookup_join(pairs, train_ids, id_col, "left").fillna({flag_col: False})
    groups = materialize(
        pairs.groupBy(*flag_cols.values()).agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct(CUSTOMER).alias("n_customers"),
            F.count_distinct(PRODUCT).alias("n_products"),
        )
    )
    total_pairs = groups.agg(F.sum("n_pairs")).first()[0]
    return groups.withColumn("share", F.col("n_pairs") / total_pairs)
