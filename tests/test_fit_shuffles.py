"""Tests for shuffle size when fitting item neighbours."""

from pyspark.sql import functions as F

from basketrank.operators import similarity
from basketrank.operators.ratings import Ratings
from tests.shuffles import measure_shuffle_bytes


def make_sparse_ratings(spark, customers, products, per_customer):
    product_id = F.md5(F.pmod(F.xxhash64("id"), F.lit(products)).cast("string"))
    pairs = spark.range(customers * per_customer).select(
        F.col("id") % customers, product_id
    )
    pairs = pairs.toDF("customer_id", "product_id").distinct()
    purchase_count = F.pmod(F.xxhash64("customer_id", "product_id"), F.lit(3)) + 1
    return Ratings.of(pairs.withColumn("purchase_count", purchase_count))


def test_product_ids_and_attributes_add_negligible_shuffle_overhead(spark, monkeypatch):
    ratings = make_sparse_ratings(
        spark, customers=20_000, products=1_000, per_customer=5
    )
    original_top_cells = similarity.top_cells
    shuffle_bytes = []

    def top_cells_spy(left, right, *args, **kwargs):
        writer = right.repartition(8, "key").write.format("noop").mode("append")
        shuffle_bytes.append(measure_shuffle_bytes(spark, writer.save))
        return original_top_cells(left, right, *args, **kwargs)

    monkeypatch.setattr(similarity, "top_cells", top_cells_spy)
    similarity.find_pearson_and_cosine_neighbours(ratings, [ratings], 1)
    assert 0 < shuffle_bytes[0] < 16 * ratings.rows.count()
