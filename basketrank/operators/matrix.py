"""The customer-product matrix, in sparse format for all products or wide format for a small subset.

Wide columns are named by position because product codes are unsafe as column names: Spark resolves
``KT.20`` and ``kt.20`` to the same column. A *legend* maps each column name to its product code.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.columns import CUSTOMER, PRODUCT
from basketrank.plans.joins import lookup_join
from basketrank.plans.ranking import Order, number_rows

Legend = Mapping[str, str | None]

ROW_INDEX = "row_index"
COLUMN_INDEX = "column_index"
MAX_WIDTH = 2_000


def add_matrix_indices(interactions: DataFrame) -> DataFrame:
    """Add zero-based ``row_index`` (customer) and ``column_index`` (product), ordered by id."""
    indexed = interactions
    for id_col, index_col in ((CUSTOMER, ROW_INDEX), (PRODUCT, COLUMN_INDEX)):
        indices = number_rows(
            interactions.select(id_col).distinct(), [id_col], index_col, start=0
        )
        indexed = lookup_join(indexed, indices, id_col)
    return indexed.select(ROW_INDEX, COLUMN_INDEX, *interactions.columns)


def build_top_products_legend(
    products: DataFrame,
    order: Order,
    width: int,
    prefix: str,
    max_width: int = MAX_WIDTH,
) -> Legend:
    """Build a legend for the first ``width`` products by ``order``, padding with None if needed."""
    _validate_width(width, max_width)
    codes = [row[PRODUCT] for row in products.orderBy(*order).take(width)]
    return _name_columns(codes + [None] * (width - len(codes)), prefix)


def build_legend(
    products: DataFrame, prefix: str, max_width: int = MAX_WIDTH
) -> Legend:
    """Build a legend of distinct products sorted by code. Raise if it exceeds ``max_width``."""
    rows = (
        products.select(PRODUCT)
        .dropna()
        .distinct()
        .orderBy(PRODUCT)
        .take(max_width + 1)
    )
    _validate_width(len(rows), max_width)
    return _name_columns([row[PRODUCT] for row in rows], prefix)


def legend_to_dataframe(spark: SparkSession, legend: Legend) -> DataFrame:
    """Convert the legend to ``column_name, product_id`` rows for storing alongside its matrix."""
    return spark.range(1).select(
        F.explode(_legend_to_map(legend)).alias("column_name", PRODUCT)
    )


def nullify_unlisted_products(df: DataFrame, legend: Legend) -> DataFrame:
    """Set codes not in the legend to null, so they group together without dropping customers."""
    return df.withColumn(
        PRODUCT, F.when(F.col(PRODUCT).isin([*legend.values()]), F.col(PRODUCT))
    )


def to_wide(
    interactions: DataFrame,
    value_col: str,
    legend: Legend,
    combine: Callable[[Column], Column] = F.avg,
) -> DataFrame:
    """Pivot to one row per customer with the legend's columns. Unpurchased cells are null, not 0.

    ``combine`` aggregates the values of duplicate customer-product pairs.
    """
    if not legend:
        return interactions.select(CUSTOMER).distinct()
    aggregations = [
        combine(F.when(F.col(PRODUCT) == code, F.col(value_col))).alias(name)
        for name, code in legend.items()
    ]
    return interactions.groupBy(CUSTOMER).agg(*aggregations)


def to_long(matrix: DataFrame, value_col: str, legend: Legend) -> DataFrame:
    """Unpivot to one row per non-null cell. This is the inverse of :func:`to_wide`."""
    if not legend:
        matrix = matrix.withColumn("none", F.lit(None).cast("double"))
        legend = {"none": None}
    cells = matrix.unpivot(CUSTOMER, list(legend), PRODUCT, value_col).dropna(
        subset=value_col
    )
    return cells.withColumn(PRODUCT, _legend_to_map(legend)[F.col(PRODUCT)])


def _name_columns(codes: list[str | None], prefix: str) -> Legend:
    return {f"{prefix}_{n}": code for n, code in enumerate(codes, start=1)}


def _legend_to_map(legend: Legend) -> Column:
    names, codes = (
        F.lit(list(items)).cast("array<string>") for items in (legend, legend.values())
    )
    return F.map_from_arrays(names, codes)


def _validate_width(width: int, max_width: int) -> None:
    if width > max_width:
        raise ValueError(
            f"A wide matrix has at most {max_width} columns; use the sparse form"
        )
