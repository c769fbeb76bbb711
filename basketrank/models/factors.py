"""Latent factor model: low-dimensional customer and product vectors learned from purchase counts.

Uses alternating least squares (ALS) for implicit feedback; see ``operators.least_squares``.
Unlike the neighbourhood models, it can relate products that have never been co-purchased.
"""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import (
    BUYERS,
    CUSTOMER,
    PAIR_KEYS,
    PRODUCT,
    RANK,
    SCORE,
    SIMILAR,
    SIMILARITY,
    VALUE,
)
from basketrank.functions.hashing import DEFAULT_SEED
from basketrank.models.base import DEFAULT_TOP_K
from basketrank.operators.least_squares import ImplicitAls
from basketrank.operators.ratings import Ratings
from basketrank.operators.vector_search import (
    QUERY,
    VECTOR,
    top_k_by_dot_product,
    l2_normalize,
)
from basketrank.plans.joins import lookup_join
from basketrank.plans.ranking import top_per_group
from basketrank.plans.scratch import materialize

GROUP = "group_id"


@dataclass(frozen=True)
class TasteModel:
    """The latent factor ``vector`` of each customer and product, and the training ratings."""

    ratings: Ratings
    customers: DataFrame
    products: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame, als: ImplicitAls = ImplicitAls()) -> "TasteModel":
        """Fit on log-transformed counts so that high-volume buyers do not dominate."""
        ratings = Ratings.of(counts)
        if ratings.rows.isEmpty():
            empty_vector = F.array().cast("array<float>").alias(VECTOR)
            return cls(
                ratings,
                *(ratings.rows.select(id_col, empty_vector) for id_col in PAIR_KEYS)
            )
        return cls(ratings, *als.fit(ratings.rows.withColumn(VALUE, F.log1p(VALUE))))

    def recommend(self, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the top ``k`` unpurchased products per customer, with ``score`` and ``rank``."""
        return _recommend_top_k(
            self.customers, self.products, self.ratings.rows.select(PAIR_KEYS), k
        )

    def similar_products(
        self, k: int = DEFAULT_TOP_K, min_buyers: int = 5
    ) -> DataFrame:
        """Among products with at least ``min_buyers``, return each one's top ``k`` by cosine."""
        eligible = self.ratings.products.filter(F.col(BUYERS) >= min_buyers)
        unit_vectors = materialize(
            _normalise_vectors(self.products.join(eligible, PRODUCT, "left_semi"))
        )
        neighbours = _recommend_top_k(
            unit_vectors, unit_vectors, unit_vectors.select(PRODUCT, PRODUCT), k
        )
        return neighbours.select(CUSTOMER, RANK, PRODUCT, SCORE).toDF(
            PRODUCT, RANK, SIMILAR, SIMILARITY
        )

    def group_customers(self, num_clusters: int = 20) -> DataFrame:
        """Return ``customer_id, n_products, group_id`` from k-means on L2-normalized factors."""
        unit_vectors = materialize(_normalise_vectors(self.customers))
        features = unit_vectors.withColumn(VECTOR, array_to_vector(VECTOR))
        if features.isEmpty():
            assignments = features.withColumn(GROUP, F.lit(0))
        else:
            kmeans = KMeans(
                k=num_clusters,
                featuresCol=VECTOR,
                predictionCol=GROUP,
                seed=DEFAULT_SEED,
            )
            assignments = kmeans.setMaxIter(10).fit(features).transform(features)
        product_counts = self.ratings.rows.groupBy(CUSTOMER).agg(
            F.count("*").alias("n_products")
        )
        return materialize(
            product_counts.join(assignments.select(CUSTOMER, GROUP), CUSTOMER)
        )

    def group_favourites(
        self, assignments: DataFrame, k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        """Return the top ``k`` products by buyer count for each cluster in ``assignments``."""
        purchases = lookup_join(
            self.ratings.rows, assignments.select(CUSTOMER, GROUP), CUSTOMER
        )
        buyer_counts = purchases.groupBy(GROUP, PRODUCT).agg(F.count("*").alias(BUYERS))
        return top_per_group(buyer_counts, [GROUP], [F.desc(BUYERS), PRODUCT], k)


def _recommend_top_k(
    queries: DataFrame, candidates: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    matches = top_k_by_dot_product(
        queries.toDF(QUERY, VECTOR), candidates, excluded.toDF(QUERY, PRODUCT), k
    )
    return materialize(matches.withColumnRenamed(QUERY, CUSTOMER))


def _normalise_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn(VECTOR, l2_normalize(F.col(VECTOR)))
