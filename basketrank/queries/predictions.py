"""Queries that predict purchase counts for requested customer-product pairs."""

from pyspark.sql import DataFrame, SparkSession

from basketrank.columns import PAIR_KEYS, PREDICTION
from basketrank.models import ItemSimilarity, Popularity, Recommender
from basketrank.models.base import BASIS
from basketrank.operators.scoring import CONTRIBUTORS, HISTORY_MEAN, WEIGHTED_AVG
from basketrank.queries import inputs, sql
from basketrank.sources.shop import Shop


def _predict(
    spark: SparkSession, data_dir: str, recommender: Recommender, detail_col: str
) -> DataFrame:
    model = recommender.fit(inputs.counts(spark, data_dir))
    predictions_df = model.predict(Shop(spark, data_dir).table("score_requests"))
    return predictions_df.select("request_id", *PAIR_KEYS, PREDICTION, detail_col)


def _predict_sql(predictor: str, detail_expr: str) -> str:
    requests = (
        "SELECT request_id, customer_id AS u, product_id AS i FROM score_requests"
    )
    return f"""
        SELECT request_id, u AS customer_id, i AS product_id,
               CASE WHEN u IS NOT NULL AND i IS NOT NULL THEN {predictor} END AS prediction,
               {detail_expr}
        FROM ({sql.predictions(sql.COUNTS, requests)})"""


def predict_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the product's mean count, falling back to the global mean for unsold products."""
    return _predict(spark, data_dir, Popularity(), BASIS)


PREDICT_POPULARITY_SQL = _predict_sql(
    "popularity",
    "CASE WHEN prediction IS NULL THEN 'none' WHEN sold THEN 'product' ELSE 'global' END AS basis",
)


def predict_history_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair by cosine similarity, averaged over the customer's whole history."""
    return _predict(spark, data_dir, ItemSimilarity(scoring=HISTORY_MEAN), CONTRIBUTORS)


PREDICT_HISTORY_MEAN_SQL = _predict_sql("history_mean", "contributors")


def predict_weighted_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the similarity-weighted average of the customer's own counts."""
    return _predict(spark, data_dir, ItemSimilarity(scoring=WEIGHTED_AVG), BASIS)


PREDICT_WEIGHTED_AVG_SQL = _predict_sql(
    "weighted_avg",
    """CASE WHEN prediction IS NULL THEN 'none' WHEN contributors > 0 THEN 'neighbours'
            WHEN sold THEN 'product' ELSE 'global' END AS basis""",
)
