"""Sparse and wide exports of the customer-product matrix for analysts and matrix tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.columns import BUYERS, COUNT, SCALED
from basketrank.operators import matrix
from basketrank.operators.baskets import count_pairs, explode_baskets
from basketrank.operators.fallback import ranking_order
from basketrank.operators.targets import compute_count_ranges, with_scaled_frequency
from basketrank.plans.scratch import materialize, resolve_output_folder
from basketrank.queries import inputs, sql
from basketrank.sources.outputs import OutputWriter
from basketrank.sources.shop import Shop


def user_item_matrix_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix in coordinate (COO) format, with consecutive row and column indices."""
    return matrix.add_matrix_indices(inputs.materialized_counts(spark, data_dir))


USER_ITEM_MATRIX_SPARSE_SQL = f"""
    SELECT dense_rank() OVER (ORDER BY u) - 1 AS row_index,
           dense_rank() OVER (ORDER BY i) - 1 AS column_index,
           u AS customer_id, i AS product_id, r AS purchase_count
    FROM ({sql.COUNTS})"""


def user_item_matrix_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_products: int = 10,
) -> DataFrame:
    """Pivot purchase counts to one row per customer, for the top ``n_products`` by buyer count.

    The column-to-product mapping is written to the ``legend`` table.
    """
    counts = inputs.materialized_counts(spark, data_dir)
    legend = matrix.build_top_products_legend(
        compute_count_ranges(counts), ranking_order(BUYERS), n_products, "top"
    )
    OutputWriter(resolve_output_folder(spark, output_dir)).table(
        "legend", matrix.legend_to_dataframe(spark, legend)
    )
    return matrix.to_wide(counts, COUNT, legend, combine=F.sum)


_TOP_COLUMNS = ", ".join(
    f"max(r) FILTER (place = {n}) AS top_{n}" for n in range(1, 11)
)
USER_ITEM_MATRIX_WIDE_SQL = sql.statement(
    f"SELECT u AS customer_id, {_TOP_COLUMNS} FROM ratings JOIN places USING (i) GROUP BY u",
    ratings=sql.COUNTS,
    places=f"SELECT i, row_number() OVER (ORDER BY buyers DESC, i) AS place FROM ({sql.PRODUCT_STATS})",
)


def matrix_scale_unpivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scaled matrix of featured products, then unpivot it into long-format model input."""
    writer = OutputWriter(resolve_output_folder(spark, output_dir))
    featured = Shop(spark, data_dir).table("core_range").filter("featured")
    legend = matrix.build_legend(featured, "featured")
    writer.table("legend", matrix.legend_to_dataframe(spark, legend))
    purchases = matrix.nullify_unlisted_products(
        explode_baskets(inputs.purchases(spark, data_dir)), legend
    )
    scaled = with_scaled_frequency(materialize(count_pairs(purchases)))
    wide_matrix = writer.table(
        "matrix", matrix.to_wide(scaled, SCALED, legend, combine=F.max)
    )
    return matrix.to_long(wide_matrix, SCALED, legend)


MATRIX_SCALE_UNPIVOT_SQL = f"""
    SELECT u AS customer_id, i AS product_id, r AS scaled_purchase_freq
    FROM ({sql.SCALED}) WHERE i IN (SELECT product_id FROM core_range WHERE featured)"""
