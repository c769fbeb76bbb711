"""Incremental jobs that update stored results from batches of purchases.

Each job persists its state in a folder and never rereads earlier batches. Jobs are idempotent per
batch ID, and a failed job must be retried with the same batch before processing the next one. The
first batch initializes the state. Jobs that share a folder share its purchase counts table, so
each of them must process every batch.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.columns import (
    COUNT,
    CUSTOMER,
    RECOMMENDED_PRODUCTS,
    PAIR_KEYS,
    PRODUCT,
    RANK,
    SCALED,
    SIMILAR,
    SIMILARITY,
    SUPPORT,
)
from basketrank.functions.numeric import to_fixed_point
from basketrank.models import ItemSimilarity, ItemSimilarityModel
from basketrank.operators.baskets import count_purchases
from basketrank.operators.ratings import Ratings
from basketrank.operators.targets import MAX_COUNT, MIN_COUNT, compute_count_ranges
from basketrank.plans.concurrency import union_concurrently
from basketrank.plans.joins import lookup_join
from basketrank.plans.ranking import top_per_group
from basketrank.plans.scratch import materialize, scratch_scope
from basketrank.sources.stored_table import DELETED, StoredTable

CHANGE = "change"

_FRACTION_COLUMNS = ("numerator", "denominator")


def counts_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of cumulative purchase counts across all batches."""
    schema = "customer_id long, product_id string, purchase_count long"
    return StoredTable(spark, f"{folder}/counts", schema, PAIR_KEYS)


def scaled_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the scaled target table. Values are also stored as fractions for exact comparison."""
    schema = (
        "customer_id long, product_id string, scaled_purchase_freq double, "
        "numerator long, denominator long"
    )
    return StoredTable(spark, f"{folder}/scaled", schema, PAIR_KEYS)


def serving_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the serving table of each customer's current recommendations."""
    schema = "customer_id long, recommended_products string"
    return StoredTable(spark, f"{folder}/lists", schema, [CUSTOMER])


def merge_counts(batch: DataFrame, folder: str, batch_id: str) -> DataFrame:
    """Add a batch of purchases to the stored counts.

    Returns every customer-product pair with ``previous_count``, ``purchase_count`` and ``change``.
    """
    table = counts_table(batch.sparkSession, folder)
    table.add(count_purchases(batch), batch_id)
    return _compare_with_previous(table, batch_id, COUNT, "previous_count")


def publish_recommendations(
    recommendations: DataFrame, folder: str, batch_id: str
) -> DataFrame:
    """Atomically upsert new and changed recommendations into the serving table.

    Returns every customer in the table with ``previous_products``, the current recommendations
    and ``change``.
    """
    table = serving_table(recommendations.sparkSession, folder)
    table.upsert(
        recommendations.join(
            table.read(), [CUSTOMER, RECOMMENDED_PRODUCTS], "left_anti"
        ),
        batch_id,
    )
    return _compare_with_previous(
        table, batch_id, RECOMMENDED_PRODUCTS, "previous_products"
    )


def refresh_scaled(batch: DataFrame, folder: str, batch_id: str) -> DataFrame:
    """Rescale the batch's products for all their buyers and upsert the changed rows.

    Returns those rows with ``old_value``, ``new_value`` and ``change``.
    """
    spark = batch.sparkSession
    counts = counts_table(spark, folder)
    scaled = scaled_table(spark, folder)
    counts.add(count_purchases(batch), batch_id)
    if not scaled.has(batch_id):
        with scratch_scope(spark):
            batch_products = materialize(
                counts.written_by(batch_id).select(PRODUCT).distinct()
            )
            updated = _scale_with_fractions(
                materialize(_semi_join(counts.read(), batch_products))
            )
            scaled.upsert(
                _diff_scaled_values(_semi_join(scaled.read(), batch_products), updated),
                batch_id,
            )

    previous = scaled.read(before=batch_id).select(
        *PAIR_KEYS, F.col(SCALED).alias("old_value")
    )
    changed = (
        scaled.written_by(batch_id)
        .withColumnRenamed(SCALED, "new_value")
        .join(previous, PAIR_KEYS, "left")
    )
    change_type = (
        F.when(F.col(DELETED), "deleted")
        .when(F.col("old_value").isNull(), "inserted")
        .otherwise("updated")
    )
    return changed.select(
        *PAIR_KEYS, "old_value", "new_value", change_type.alias(CHANGE)
    )


@dataclass(frozen=True)
class IncrementalCosine:
    """A persisted cosine model on purchase counts, always equivalent to a full fit on all batches.

    ``max_neighbours`` must not change between runs that use the same folder.
    """

    spark: SparkSession
    folder: str
    max_neighbours: int = 50

    @property
    def recommender(self) -> ItemSimilarity:
        return ItemSimilarity(measure="cosine", maxNeighbours=self.max_neighbours)

    @property
    def neighbours(self) -> StoredTable:
        schema = "product_id string, similar_id string, similarity double, support long, rank int"
        return StoredTable(
            self.spark, f"{self.folder}/neighbours", schema, [PRODUCT, RANK]
        )

    def model(self) -> ItemSimilarityModel:
        """Build the current model from the stored counts and neighbours."""
        ratings = Ratings.of(counts_table(self.spark, self.folder).read())
        return self.recommender.model_from(ratings, self.neighbours.read())

    def apply(self, batch: DataFrame, batch_id: str) -> DataFrame:
        """Ingest a batch and recompute similarities for pairs that include one of its products.

        Returns all neighbours, each with its ``previous_rank``.
        """
        counts = counts_table(self.spark, self.folder)
        neighbours = self.neighbours
        counts.add(count_purchases(batch), batch_id)
        if not neighbours.has(batch_id):
            with scratch_scope(self.spark):
                ratings = Ratings.of(counts.read())
                stored = neighbours.read()
                updated = self._refreshed(ratings, stored, counts.written_by(batch_id))
                neighbours.upsert(_diff_neighbours(stored, updated), batch_id)

        join_keys = [PRODUCT, SIMILAR]
        previous = neighbours.read(before=batch_id).select(
            *join_keys, F.col(RANK).alias("previous_rank")
        )
        return (
            neighbours.read()
            .select(*join_keys, SIMILARITY, RANK)
            .join(previous, join_keys, "left")
        )

    def _refreshed(
        self, ratings: Ratings, stored: DataFrame, changed_counts: DataFrame
    ) -> DataFrame:
        """Return all neighbours, updating the ``stored`` ones to reflect ``changed_counts``.

        Cosine similarity between two products outside the batch is unchanged, regardless of the
        purchase histories of the batch's customers. Such products are therefore only compared
        with products in the batch, unless a neighbour's similarity drops enough that a product
        outside the stored top k could replace it.
        """
        find = self.recommender.find_neighbours
        k = self.max_neighbours
        if stored.isEmpty():
            return find(ratings)
        batch_products = materialize(changed_counts.select(PRODUCT).distinct())

        def refresh_batch_products() -> DataFrame:
            return materialize(find(ratings, batch_products))

        def refresh_other_products() -> DataFrame:
            other_products = materialize(
                _anti_join(ratings.products.select(PRODUCT), batch_products)
            )
            previous = materialize(_anti_join(stored, batch_products))
            candidates = _anti_join(previous, batch_products.toDF(SIMILAR)).unionByName(
                find(ratings, other_products, among=batch_products)
            )
            merged = materialize(
                top_per_group(candidates, [PRODUCT], [_neighbour_sort_key()], k)
            )
            to_recompute = materialize(_find_products_to_recompute(previous, merged, k))
            if to_recompute.isEmpty():
                return merged
            return _anti_join(merged, to_recompute).unionByName(
                find(ratings, to_recompute)
            )

        return union_concurrently(
            self.spark,
            lambda task: task(),
            [refresh_batch_products, refresh_other_products],
        )


def _neighbour_sort_key() -> Column:
    """Return a key that sorts neighbours by descending similarity, breaking ties by ID."""
    return F.struct((-to_fixed_point(F.col(SIMILARITY))).alias("distance"), SIMILAR)


def _find_products_to_recompute(
    previous: DataFrame, merged: DataFrame, k: int
) -> DataFrame:
    """Return products that had ``k`` neighbours and whose k-th is now missing or sorts later.

    Neighbours outside the stored top k are only known to sort after the previous cutoff, so they
    may now qualify.
    """
    before, after = (
        neighbours.filter(F.col(RANK) == k).select(
            PRODUCT, _neighbour_sort_key().alias(name)
        )
        for neighbours, name in ((previous, "before"), (merged, "after"))
    )
    cutoffs = before.join(after, PRODUCT, "left")
    return cutoffs.filter(
        F.isnull("after") | (F.col("after") > F.col("before"))
    ).select(PRODUCT)


def _diff_neighbours(stored: DataFrame, updated: DataFrame) -> DataFrame:
    """Return the upserts and deletes that turn ``stored`` into ``updated``, omitting unchanged rows."""
    join_keys = [PRODUCT, RANK]
    values = F.struct(SIMILAR, SIMILARITY, SUPPORT)
    joined = updated.join(
        stored.select(*join_keys, values.alias("old")), join_keys, "full"
    )
    return joined.filter(~values.eqNullSafe(F.col("old"))).withColumn(
        DELETED, F.isnull(SIMILAR)
    )


def _semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup_join(df, keys, keys.columns, "left_semi")


def _anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup_join(df, keys, keys.columns, "left_anti")


def _scale_with_fractions(counts: DataFrame) -> DataFrame:
    """Min-max scale ``counts`` per product, keeping each value's numerator and denominator."""
    ranges = materialize(compute_count_ranges(counts).filter(~F.col("is_constant")))
    joined = lookup_join(counts, ranges, PRODUCT)
    offset, span = (F.col(name) - F.col(MIN_COUNT) for name in (COUNT, MAX_COUNT))
    return joined.select(*PAIR_KEYS, offset / span, offset, span).toDF(
        *PAIR_KEYS, SCALED, *_FRACTION_COLUMNS
    )


def _diff_scaled_values(stored: DataFrame, updated: DataFrame) -> DataFrame:
    """Return the upserts and deletes that turn ``stored`` into ``updated``."""
    joined = updated.alias("new").join(stored.alias("old"), PAIR_KEYS, "full")
    new_side = F.col("new.numerator").cast("decimal(19,0)") * F.col("old.denominator")
    old_side = F.col("old.numerator").cast("decimal(19,0)") * F.col("new.denominator")
    return joined.filter(F.coalesce(new_side != old_side, F.lit(True))).select(
        *PAIR_KEYS,
        *(f"new.{name}" for name in (SCALED, *_FRACTION_COLUMNS)),
        F.col(f"new.{SCALED}").isNull().alias(DELETED),
    )


def _compare_with_previous(
    table: StoredTable, batch_id: str, value_col: str, previous_col: str
) -> DataFrame:
    """Return every row with its value before the given batch and its change type."""
    keys = list(table.keys)
    previous = table.read(before=batch_id).withColumnRenamed(value_col, previous_col)
    change_type = (
        F.when(F.col(previous_col).isNull(), "inserted")
        .when(F.col(previous_col) == F.col(value_col), "unchanged")
        .otherwise("updated")
    )
    joined = table.read().join(previous, keys, "left")
    return joined.select(*keys, previous_col, value_col, change_type.alias(CHANGE))
