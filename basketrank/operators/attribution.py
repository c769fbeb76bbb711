"""Last-touch attribution of purchases to the recommendation requests that showed the product."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import (
    CUSTOMER,
    PAIR_KEYS,
    PURCHASED_AT,
    RANK,
    REQUEST,
    REQUESTED_AT,
)
from basketrank.operators.baskets import distinct_customers, explode_baskets
from basketrank.plans.as_of import LATEST, as_of_join
from basketrank.plans.joins import lookup_join
from basketrank.plans.scratch import materialize


def attribute_purchases(
    requests: DataFrame,
    recommendations: DataFrame,
    transactions: DataFrame,
    attribution_window: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Return the purchases attributed to each impression.

    Output columns: ``request_id, customer_id, credited_purchases, credited_products, best_rank``.

    An impression is a distinct request whose customer has recommendations. A purchase of a
    recommended product is attributed to the customer's latest impression at or before it, unless
    that is more than ``attribution_window`` earlier. Ties go to the highest request ID. Purchases
    with a null customer or timestamp are ignored.
    """
    recommended = materialize(recommendations.select(*PAIR_KEYS, RANK))
    unique_requests = requests.select(CUSTOMER, REQUESTED_AT, REQUEST).distinct()
    impressions = materialize(
        lookup_join(
            unique_requests, distinct_customers(recommended), CUSTOMER, "left_semi"
        )
    )
    purchases = lookup_join(
        explode_baskets(transactions.dropna(subset=PURCHASED_AT)),
        recommended,
        PAIR_KEYS,
    )
    purchase_counts = materialize(
        purchases.groupBy(CUSTOMER, PURCHASED_AT, RANK).count()
    )

    touchpoints = impressions.withColumnRenamed(REQUESTED_AT, PURCHASED_AT)
    last_touch = F.col(LATEST)
    attributions = (
        as_of_join(purchase_counts, touchpoints, CUSTOMER, PURCHASED_AT)
        .filter(
            F.col(PURCHASED_AT) <= last_touch[PURCHASED_AT] + F.lit(attribution_window)
        )
        .groupBy(last_touch[REQUEST].alias(REQUEST))
        .agg(F.sum("count"), F.count_distinct(RANK), F.min(RANK))
        .toDF(REQUEST, "credited_purchases", "credited_products", "best_rank")
    )
    impression_metrics = impressions.select(REQUEST, CUSTOMER).join(
        attributions, REQUEST, "left"
    )
    return impression_metrics.fillna(0, ["credited_purchases", "credited_products"])
