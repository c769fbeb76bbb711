import pytest
from pyspark.sql import functions as F

from basketrank.operators import matrix
from tests.shops import EDGE_CASE_CODES
from tests.support import COUNTS_SCHEMA, rows, table


def test_pivot_round_trips_edge_case_product_ids(spark):
    entries = [(n % 3, product_id, n) for n, product_id in enumerate(EDGE_CASE_CODES)]
    counts = table(spark, entries, COUNTS_SCHEMA)
    legend = matrix.build_legend(counts, "c")
    wide = matrix.to_wide(counts, "purchase_count", legend)
    assert rows(matrix.to_long(wide, "purchase_count", legend)) == sorted(entries)
    assert dict(rows(matrix.legend_to_dataframe(spark, legend))) == legend


def test_pivot_averages_duplicate_pairs_and_leaves_missing_pairs_null(spark):
    counts = table(spark, [(1, "A", 1), (1, "A", 2), (2, "Z", 1)], COUNTS_SCHEMA)
    wide = matrix.to_wide(counts, "purchase_count", {"first": "A", "spare": None})
    assert rows(wide) == [(1, 1.5, None), (2, None, None)]


def test_build_legend_raises_when_max_width_is_exceeded(spark):
    products = spark.range(matrix.MAX_WIDTH + 1).select(F.col("id").alias("product_id"))
    with pytest.raises(ValueError, match="sparse form"):
        matrix.build_legend(products, "c")
