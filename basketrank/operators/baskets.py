"""Convert transactions to customer-product interactions.

A *transaction* is a customer and a basket, stored as a delimited string of product codes. An
*interaction* is a customer, a product and a purchase count. Codes are strings and are compared
byte for byte, so ``007`` and ``7`` are different products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import BASKET, COUNT, CUSTOMER, PAIR_KEYS, PRODUCT
from basketrank.functions.text import SEPARATOR, join_codes, split_codes
from basketrank.plans.joins import lookup_join

POSITION = "position"


def explode_baskets(transactions: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Explode baskets into one row per purchase, with a 0-based ``position`` and ``product_id``.

    The basket column is dropped, as are transactions with a null customer or basket.
    """
    valid_transactions = transactions.filter(
        F.col(CUSTOMER).isNotNull() & F.col(BASKET).isNotNull()
    )
    purchases = F.posexplode(split_codes(BASKET, separator)).alias(POSITION, PRODUCT)
    return valid_transactions.select(
        *valid_transactions.drop(BASKET).columns, purchases
    )


def count_purchases(transactions: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Return ``customer_id, product_id, purchase_count``. Repeated codes in a basket all count."""
    return count_pairs(explode_baskets(transactions, separator))


def count_purchases_with_null_baskets(
    transactions: DataFrame, separator: str = SEPARATOR
) -> DataFrame:
    """Like :func:`count_purchases`, but count a customer's null baskets under a null product."""
    code = F.explode_outer(split_codes(BASKET, separator)).alias(PRODUCT)
    return count_pairs(
        transactions.filter(F.col(CUSTOMER).isNotNull()).select(CUSTOMER, code)
    )


def count_pairs(purchases: DataFrame) -> DataFrame:
    """Count purchases per customer-product pair, given one row per purchase."""
    return purchases.groupBy(PAIR_KEYS).agg(F.count("*").alias(COUNT))


def count_order_lines(orders: DataFrame, lines: DataFrame, order_col: str) -> DataFrame:
    """Count purchases from orders (with ``customer_id``) and order lines (with ``product_id``).

    Lines are pre-aggregated so that duplicates enter the join as a single row.
    """
    line_counts = (
        lines.dropna(subset=PRODUCT)
        .groupBy(order_col, PRODUCT)
        .agg(F.count("*").alias(COUNT))
    )
    buyers = orders.select(order_col, CUSTOMER).dropna()
    return (
        lookup_join(line_counts, buyers, order_col)
        .groupBy(PAIR_KEYS)
        .agg(F.sum(COUNT).alias(COUNT))
    )


def pivot_baskets(
    transactions: DataFrame, width: int, separator: str = SEPARATOR
) -> DataFrame:
    """Replace each basket with ``n_products``, ``width`` columns ``product_<n>`` and ``overflow``.

    ``overflow`` holds any remaining codes as a delimited string, so no product is lost.
    """
    if width < 1:
        raise ValueError(f"width must be positive, not {width}")
    baskets = transactions.dropna(subset=BASKET).withColumn(
        BASKET, split_codes(BASKET, separator)
    )
    basket_size = F.size(BASKET)
    overflow = join_codes(F.slice(BASKET, width + 1, basket_size), separator)
    return baskets.select(
        *baskets.drop(BASKET).columns,
        basket_size.alias("n_products"),
        *(F.get(BASKET, n).alias(f"product_{n}") for n in range(width)),
        F.when(basket_size > width, overflow).alias("overflow"),
    )


def distinct_customers(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``customer_id`` values."""
    return df.select(CUSTOMER).filter(F.col(CUSTOMER).isNotNull()).distinct()
