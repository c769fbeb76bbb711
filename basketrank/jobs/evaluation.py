"""Offline model evaluation on held-out purchases."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import (
    CUSTOMER,
    PAIR_KEYS,
    PREDICTION,
    PURCHASED_AT,
    RANK,
    SCORE,
    VALUE,
)
from basketrank.functions.hashing import uniform_hash
from basketrank.models import ItemSimilarityModel, Recommender, RecommenderModel
from basketrank.models.base import DEFAULT_TOP_K, Audience
from basketrank.operators.baskets import count_purchases, distinct_customers
from basketrank.operators.holdout import FOLD, mark_folds, split_by_time
from basketrank.operators.metrics import (
    outcomes,
    overall_quality,
    precision_uplift,
    prediction_error,
    quality_by_cutoff,
)
from basketrank.plans.concurrency import choose_concurrency, union_concurrently
from basketrank.plans.joins import lookup_join
from basketrank.plans.scratch import materialize_with_cleanup, materialize

CUTOFFS = range(1, DEFAULT_TOP_K + 1)


def add_label_columns(rows: DataFrame, **labels: str | int) -> DataFrame:
    """Prepend a literal column per label to identify the source of ``rows``."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )


def evaluate_on_holdout(
    model: RecommenderModel,
    holdout_df: DataFrame,
    k: int = DEFAULT_TOP_K,
    with_error: bool = False,
    audience: Audience | None = None,
) -> DataFrame:
    """Recommend for every holdout customer and return the outcomes; see ``operators.metrics``.

    ``with_error`` also predicts each held-out value so RMSE can be computed. Pass ``audience``
    to reuse the holdout's audience if it is already materialized.
    """
    if not with_error:
        recs_df = model.recommend(audience or holdout_df, k).toDF(
            *PAIR_KEYS, SCORE, RANK
        )
        return outcomes(
            holdout_df.select(model.getPairCols()).toDF(*PAIR_KEYS), recs_df
        )
    recs_df, predictions_df = model.recommend_and_predict(holdout_df, k, audience)
    values_df = predictions_df.select(
        *model.getPairCols(), model.getTargetCol(), model.getPredictionCol()
    )
    return outcomes(
        values_df.toDF(*PAIR_KEYS, VALUE, PREDICTION),
        recs_df.toDF(*PAIR_KEYS, SCORE, RANK),
        VALUE,
    )


def evaluate(
    model: RecommenderModel,
    holdout_df: DataFrame,
    cutoffs: Sequence[int] = CUTOFFS,
    audience: Audience | None = None,
) -> DataFrame:
    """Evaluate one model and return ``cutoff, precision, recall, rmse``."""
    outcomes_df = evaluate_on_holdout(
        model, holdout_df, max(cutoffs), with_error=True, audience=audience
    )
    return quality_by_cutoff(outcomes_df, cutoffs)


def compare_rmse(
    models: Mapping[str, RecommenderModel], holdout_df: DataFrame
) -> DataFrame:
    """Return ``predictor, n_pairs, rmse`` for each named model on the same holdout set."""

    def compute_rmse(name: str) -> DataFrame:
        model = models[name]
        predictions_df = model.transform(holdout_df).withColumnRenamed(
            model.getPredictionCol(), PREDICTION
        )
        return add_label_columns(
            prediction_error(predictions_df, model.getTargetCol()), predictor=name
        )

    return union_concurrently(holdout_df.sparkSession, compute_rmse, models)


def compare_with_baselines(
    model: RecommenderModel,
    baselines: Mapping[str, RecommenderModel],
    holdout_df: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the model's precision uplift over each named ``baseline``, with its uncertainty."""
    model_outcomes_df = materialize(evaluate_on_holdout(model, holdout_df, k))

    def compute_uplift(name: str) -> DataFrame:
        uplift_df = precision_uplift(
            model_outcomes_df, evaluate_on_holdout(baselines[name], holdout_df, k), k
        )
        return add_label_columns(uplift_df, baseline=name)

    return union_concurrently(holdout_df.sparkSession, compute_uplift, baselines)


def cross_validate(
    recommender: Recommender,
    interactions_df: DataFrame,
    n_folds: int = 5,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Cross-validate and return ``fold, n_customers, precision, recall`` per non-empty fold."""
    folds_df = materialize(mark_folds(interactions_df, n_folds))

    def evaluate_fold(fold: int) -> DataFrame:
        model = recommender.fit(folds_df.filter(F.col(FOLD) != fold))
        metrics_df = overall_quality(
            evaluate_on_holdout(model, folds_df.filter(F.col(FOLD) == fold), k), k
        )
        return add_label_columns(metrics_df, fold=fold)

    return _evaluate_cases(folds_df, evaluate_fold, range(n_folds)).filter(
        F.col("n_customers") > 0
    )


def sweep_neighbours(
    model: ItemSimilarityModel,
    holdout_df: DataFrame,
    sizes: Sequence[int],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return ``max_neighbours, precision, recall`` per neighbourhood size, without refitting."""

    def evaluate_size(size: int) -> DataFrame:
        metrics_df = overall_quality(
            evaluate_on_holdout(model.with_fewer_neighbours(size), holdout_df, k), k
        )
        return add_label_columns(metrics_df.drop("n_customers"), max_neighbours=size)

    return _evaluate_cases(holdout_df, evaluate_size, sizes)


def backtest(
    recommender: Recommender,
    transactions_df: DataFrame,
    test_start: datetime,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Fit on purchases before ``test_start`` and evaluate on subsequent first-time purchases."""
    train_df, test_df = map(
        count_purchases, split_by_time(transactions_df, PURCHASED_AT, test_start)
    )
    model = recommender.fit(train_df)
    first_purchases_df = materialize(
        test_df.join(model.history, PAIR_KEYS, "left_anti")
    )
    return overall_quality(evaluate_on_holdout(model, first_purchases_df, k), k)


def estimate_ranking_metrics(
    model: RecommenderModel,
    holdout_df: DataFrame,
    sample_size: int,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return ``n_sampled, precision, recall`` for a deterministic uniform customer sample."""
    customers_df = distinct_customers(holdout_df).orderBy(
        uniform_hash([CUSTOMER]), CUSTOMER
    )
    sample_df = lookup_join(
        holdout_df, materialize(customers_df.limit(sample_size)), CUSTOMER, "left_semi"
    )
    metrics_df = overall_quality(
        evaluate_on_holdout(model, materialize(sample_df), k), k
    )
    return metrics_df.withColumnRenamed("n_customers", "n_sampled")


def _evaluate_cases(
    df: DataFrame, measure: Callable[[int], DataFrame], cases: Iterable[int]
) -> DataFrame:
    """Union the results of all cases, dropping each one's intermediate tables as it finishes."""
    spark = df.sparkSession

    def materialize_case(case: int) -> DataFrame:
        return materialize_with_cleanup(spark, lambda: measure(case))

    return union_concurrently(spark, materialize_case, cases, choose_concurrency(df))
