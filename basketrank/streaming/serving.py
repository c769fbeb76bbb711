"""Streaming jobs that serve recommendations from a pretrained model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.columns import BASKET, CUSTOMER, INVOICE, RECOMMENDED_PRODUCTS
from basketrank.jobs.evaluation import add_label_columns
from basketrank.jobs.incremental import counts_table, serving_table
from basketrank.models import ItemSimilarityModel, RecommenderModel
from basketrank.operators.baskets import count_purchases, distinct_customers
from basketrank.operators.lists import join_lists, look_up
from basketrank.plans.joins import lookup_join
from basketrank.plans.scratch import materialize, scratch_scope
from basketrank.sources.stored_table import StoredTable
from basketrank.streaming.job import StreamJob, deduplicate_stream


def keep_lists(purchases: DataFrame, model: RecommenderModel, folder: str) -> StreamJob:
    """Refresh a customer's recommendations from their full history whenever they purchase."""
    model.check_served_from_counts()
    spark = purchases.sparkSession
    counts = counts_table(spark, folder)
    recommendations = serving_table(spark, folder)

    def process_batch(updated_counts: DataFrame, label: str) -> None:
        counts.upsert(updated_counts, label)
        recommendations.upsert(
            _recommend_for_batch(model, counts, updated_counts), label
        )

    return StreamJob(count_purchases(purchases), folder, process_batch, recommendations)


@dataclass(frozen=True)
class RecommendationService:
    """Keeps recommendations in sync with incoming purchases and the latest published model.

    Purchase counts are stored in ``folder``, so a new model refreshes all recommendations without
    rereading baskets. Stop the running stream before publishing, then call :meth:`follow` again.
    """

    spark: SparkSession
    folder: str

    @property
    def lists(self) -> StoredTable:
        return serving_table(self.spark, self.folder)

    def is_published(self, name: str) -> bool:
        return self._releases.has(name)

    def publish(self, name: str, model_path: str) -> None:
        """Activate a saved model and refresh all recommendations. Idempotent per ``name``."""
        if not self.is_published(name):
            RecommenderModel.load(model_path).check_served_from_counts()
            release = {
                "number": self._releases.read().count(),
                "name": name,
                "path": model_path,
            }
            self._releases.append(
                add_label_columns(self.spark.range(1), **release), name
            )
        self._model_in_force()

    def lists_before(self, name: str) -> DataFrame:
        """Return the recommendations served just before the named model was activated."""
        return self.lists.read(before=f"model/{name}")

    def follow(self, purchases: DataFrame, feed: str = "purchases") -> StreamJob:
        """Build a job that updates counts and buyers' recommendations, checkpointed per feed."""
        model = self._model_in_force()
        counts = counts_table(self.spark, self.folder)

        def process_batch(batch_df: DataFrame, batch_label: str) -> None:
            label = f"feed/{feed}/{batch_label}"
            counts.add(count_purchases(batch_df), label)
            self.lists.upsert(_recommend_for_batch(model, counts, batch_df), label)

        baskets = purchases.select(CUSTOMER, BASKET).dropna()
        return StreamJob(
            baskets, f"{self.folder}/feeds/{feed}", process_batch, self.lists
        )

    @property
    def _releases(self) -> StoredTable:
        schema = "number long, name string, path string"
        return StoredTable(self.spark, f"{self.folder}/releases", schema)

    def _model_in_force(self) -> RecommenderModel:
        """Load the latest published model and complete any pending or interrupted full refresh."""
        release = self._releases.read().orderBy(F.desc("number")).first()
        if release is None:
            raise RuntimeError("Publish a model before following purchases")
        model = RecommenderModel.load(release["path"])
        label = f"model/{release['name']}"
        if not self.lists.has(label):
            with scratch_scope(self.spark):
                history = materialize(counts_table(self.spark, self.folder).read())
                self.lists.upsert(_recommend_from_history(model, history), label)
        return model


def _recommend_for_batch(
    model: RecommenderModel, counts: StoredTable, batch_df: DataFrame
) -> DataFrame:
    customers = materialize(distinct_customers(batch_df))
    history = lookup_join(
        counts.read_around(customers), customers, CUSTOMER, "left_semi"
    )
    return _recommend_from_history(model, materialize(history))


def _recommend_from_history(model: RecommenderModel, history: DataFrame) -> DataFrame:
    return join_lists(
        model.with_counts(history).recommend(), distinct_customers(history)
    )


def serve_lookups(
    requests: DataFrame, recommendations: DataFrame, folder: str
) -> StreamJob:
    """Deduplicate requests and append one response for each, looked up in ``recommendations``."""
    schema = (
        "request_id long, customer_id long, found boolean, recommended_products string"
    )
    responses = StoredTable(requests.sparkSession, f"{folder}/answers", schema)

    def process_batch(new_requests: DataFrame, label: str) -> None:
        responses.append(look_up(new_requests, recommendations), label)

    return StreamJob(
        deduplicate_stream(requests, ["request_id", CUSTOMER]),
        folder,
        process_batch,
        responses,
    )


def suggest_for_guests(
    purchases: DataFrame, model: ItemSimilarityModel, folder: str
) -> StreamJob:
    """Append recommendations for each basket without a customer id, or null if there are none.

    Each distinct basket is scored as a synthetic customer whose history is only that basket.
    """
    model.check_served_from_counts()
    schema = "invoice_id long, products string, recommended_products string"
    suggestions = StoredTable(purchases.sparkSession, f"{folder}/suggestions", schema)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        distinct_baskets = batch_df.select(BASKET).distinct()
        guests = materialize(
            distinct_baskets.withColumn(CUSTOMER, F.monotonically_increasing_id())
        )
        recommendations = join_lists(
            model.with_counts(materialize(count_purchases(guests))).candidates()
        )
        by_basket = materialize(
            guests.join(recommendations, CUSTOMER).select(BASKET, RECOMMENDED_PRODUCTS)
        )
        suggestions.append(lookup_join(batch_df, by_basket, BASKET, "left"), label)

    guest_purchases = purchases.filter(
        F.col(CUSTOMER).isNull() & F.col(BASKET).isNotNull()
    )
    return StreamJob(
        guest_purchases.select(INVOICE, BASKET), folder, process_batch, suggestions
    )
