"""Queries that prepare model input from baskets: interactions, targets and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from basketrank.columns import BASKET, COUNT, CUSTOMER, INVOICE, PAIR_KEYS, SCALED
from basketrank.jobs.training_tables import all_targets, write_training_tables
from basketrank.operators.baskets import POSITION, explode_baskets, pivot_baskets
from basketrank.operators.holdout import (
    SPLIT,
    mark_exact_holdout,
    mark_holdout,
    split_train_test,
)
from basketrank.operators.profile import compute_history_sizes, profile_transactions
from basketrank.operators.targets import (
    compute_count_ranges,
    scale_counts,
    with_scaled_frequency,
)
from basketrank.plans.ranking import top_n_rows
from basketrank.plans.scratch import materialize, resolve_output_folder
from basketrank.queries import inputs, sql
from basketrank.sources.outputs import OutputWriter


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode known customers' baskets into one row per item, with its position in the basket."""
    return explode_baskets(
        inputs.purchases(spark, data_dir).select(INVOICE, CUSTOMER, BASKET)
    )


BASKET_ITEMS_SQL = """
    SELECT invoice_id, customer_id, (generate_subscripts(codes, 1) - 1)::INT AS position,
           unnest(codes) AS product_id
    FROM (SELECT *, string_split(products, '|') AS codes FROM purchases)
    WHERE customer_id IS NOT NULL"""


def basket_columns(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    """Pivot each basket into ``width`` columns plus an overflow column, for flat-file consumers."""
    baskets_df = inputs.purchases(spark, data_dir).select(INVOICE, CUSTOMER, BASKET)
    return pivot_baskets(baskets_df, width)


BASKET_COLUMNS_SQL = """
    SELECT invoice_id, customer_id, len(codes)::INT AS n_products, codes[1] AS product_0,
           codes[2] AS product_1, codes[3] AS product_2, codes[4] AS product_3,
           codes[5] AS product_4,
           CASE WHEN len(codes) > 5 THEN array_to_string(codes[6:], '|') END AS overflow
    FROM (SELECT *, string_split(products, '|') AS codes FROM purchases)
    WHERE products IS NOT NULL"""


def purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per customer and product. This is the base table for every model."""
    return inputs.counts(spark, data_dir)


_INTERACTION_COLUMNS = "u AS customer_id, i AS product_id, r AS purchase_count"
PURCHASE_COUNTS_SQL = f"SELECT {_INTERACTION_COLUMNS} FROM ({sql.COUNTS})"


def interaction_preview(
    spark: SparkSession, data_dir: str, limit: int = 40
) -> DataFrame:
    """Preview the first ``limit`` interactions, ordered by customer and product."""
    preview_df = top_n_rows(inputs.counts(spark, data_dir), PAIR_KEYS, limit, POSITION)
    return preview_df.select(POSITION, *PAIR_KEYS, COUNT)


INTERACTION_PREVIEW_SQL = f"""
    SELECT row_number() OVER (ORDER BY u, i)::INT AS position, {_INTERACTION_COLUMNS}
    FROM ({sql.COUNTS}) QUALIFY position <= 40"""


def interaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of size statistics for the input and the customer-product matrix."""
    return profile_transactions(inputs.purchases(spark, data_dir))


INTERACTION_PROFILE_SQL = f"""
    SELECT (SELECT count(*) FROM purchases) AS n_rows,
           (SELECT count(*) FROM purchases WHERE customer_id IS NULL OR products IS NULL)
               AS skipped_rows,
           coalesce(sum(r), 0)::BIGINT AS n_purchases, count(DISTINCT u) AS n_customers,
           count(DISTINCT i) AS n_products, count(*) AS n_interactions,
           coalesce(max(size), 0) AS longest_history,
           n_interactions / nullif(n_customers * n_products, 0) AS density
    FROM (SELECT *, count(*) OVER (PARTITION BY u) AS size FROM ({sql.COUNTS}))"""


def target_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase history size of each distinct target customer."""
    return compute_history_sizes(
        inputs.target_customers(spark, data_dir), inputs.counts(spark, data_dir)
    )


TARGET_CUSTOMER_HISTORY_SQL = f"""
    SELECT u AS customer_id, count(i) AS n_products, coalesce(sum(r), 0)::BIGINT AS n_purchases,
           count(i) > 0 AS has_history
    FROM ({sql.TARGET_CUSTOMERS}) LEFT JOIN ({sql.COUNTS}) USING (u) GROUP BY u"""


def item_count_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's count range and flag constant products, which scaling would drop."""
    return compute_count_ranges(inputs.counts(spark, data_dir))


ITEM_COUNT_RANGES_SQL = f"""
    SELECT i AS product_id, count(*) AS buyers, min(r) AS min_count, max(r) AS max_count,
           avg(r) AS mean_count, min(r) = max(r) AS is_constant
    FROM ({sql.COUNTS}) GROUP BY i"""


def scaled_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale purchase counts to [0, 1] per product so that products are comparable."""
    return scale_counts(inputs.materialized_counts(spark, data_dir))


SCALED_TARGET_SQL = f"""
    SELECT u AS customer_id, i AS product_id, r AS scaled_purchase_freq FROM ({sql.SCALED})"""


def scale_on_training_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all counts using only the training set's ranges to avoid holdout leakage."""
    split_df = materialize(mark_holdout(inputs.counts(spark, data_dir)))
    scaled_df = with_scaled_frequency(
        split_df,
        compute_count_ranges(split_train_test(split_df).train),
        constant_value=1.0,
    )
    return scaled_df.select(*PAIR_KEYS, SPLIT, SCALED)


SCALE_ON_TRAINING_ONLY_SQL = f"""
    SELECT u AS customer_id, i AS product_id, {sql.SPLIT_LABEL} AS split,
           CASE WHEN low = high THEN 1 ELSE (r - low) / (high - low) END AS scaled_purchase_freq
    FROM ({sql.COUNTS}) LEFT JOIN (
        SELECT i, min(r) AS low, max(r) AS high FROM ({sql.train(sql.COUNTS)}) GROUP BY i
    ) USING (i)"""


def holdout_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label interactions as train or test using an exact 80/20 split."""
    return mark_exact_holdout(inputs.materialized_counts(spark, data_dir))


HOLDOUT_SPLIT_EXACT_SQL = f"""
    SELECT {_INTERACTION_COLUMNS},
           CASE WHEN row_number() OVER (ORDER BY {sql.PAIR_HASH}, u, i)
                     <= ceil(count(*) OVER () / 5) THEN 'test' ELSE 'train' END AS split
    FROM ({sql.COUNTS})"""


def prepare_training_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train and test tables for each target and return all targets as columns."""
    targets_df = materialize(all_targets(inputs.counts(spark, data_dir)))
    write_training_tables(
        targets_df, OutputWriter(resolve_output_folder(spark, output_dir))
    )
    return targets_df


PREPARE_TRAINING_TABLES_SQL = f"""
    SELECT {_INTERACTION_COLUMNS}, 1::BIGINT AS purchase_dummy, scaled_purchase_freq, {sql.SPLIT_LABEL} AS split
    FROM ({sql.COUNTS})
    LEFT JOIN (SELECT u, i, r AS scaled_purchase_freq FROM ({sql.SCALED})) USING (u, i)"""
