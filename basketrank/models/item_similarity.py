"""Item-to-item collaborative filtering: recommend products similar to a customer's purchases."""

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import PAIR_KEYS, RANK, SCORE, SIMILAR
from basketrank.models.base import (
    DEFAULT_TOP_K,
    Audience,
    Recommender,
    RecommenderModel,
    RecommenderParams,
)
from basketrank.operators.fallback import pad_with_popular_products
from basketrank.operators.ratings import Ratings
from basketrank.operators.scoring import (
    CONTRIBUTORS,
    HISTORY_MEAN,
    SCORING_RULES,
    Scores,
    top_k_prospects,
    score_products,
    find_top_contributors,
)
from basketrank.operators.similarity import find_nearest_products
from basketrank.plans.joins import lookup_join
from basketrank.plans.scratch import materialize_with_cleanup, materialize


class _ItemSimilarityParams(RecommenderParams):
    measure = Param(
        Params._dummy(),
        "measure",
        "cosine, cosine_corated or pearson",
        TypeConverters.toString,
    )
    scoring = Param(
        Params._dummy(),
        "scoring",
        "history_mean or weighted_avg",
        TypeConverters.toString,
    )
    maxNeighbours = Param(
        Params._dummy(),
        "maxNeighbours",
        "neighbours kept per product",
        TypeConverters.toInt,
    )
    minSimilarity = Param(
        Params._dummy(),
        "minSimilarity",
        "neighbours are more similar",
        TypeConverters.toFloat,
    )
    minSupport = Param(
        Params._dummy(),
        "minSupport",
        "fewest common buyers of neighbours",
        TypeConverters.toInt,
    )
    maxProductsPerCustomer = Param(
        Params._dummy(),
        "maxProductsPerCustomer",
        "if set, similarities use only this many of each customer's strongest products",
        TypeConverters.toInt,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            measure="cosine",
            scoring=HISTORY_MEAN,
            maxNeighbours=50,
            minSimilarity=0.0,
            minSupport=1,
            maxProductsPerCustomer=None,
        )

    def getScoring(self) -> str:
        return self._choice(self.scoring, SCORING_RULES)


class ItemSimilarity(Recommender, _ItemSimilarityParams):
    """Finds each product's ``maxNeighbours`` nearest neighbours by a similarity ``measure``.

    See ``operators.similarity`` for the measures, ``operators.scoring`` for the scoring rules, and
    ``explainParams()`` for all parameters with their defaults.
    """

    def fit_ratings(self, ratings: Ratings) -> "ItemSimilarityModel":
        self._choice(self.scoring, SCORING_RULES)
        spark = ratings.rows.sparkSession
        neighbours = materialize_with_cleanup(
            spark, lambda: self.find_neighbours(ratings)
        )
        return self.model_from(ratings, neighbours)

    def find_neighbours(
        self,
        ratings: Ratings,
        sources: DataFrame | None = None,
        candidates: DataFrame | None = None,
    ) -> DataFrame:
        """Find the neighbours of ``sources`` among ``candidates``; both default to all products."""
        max_products = self.getOrDefault(self.maxProductsPerCustomer)
        return find_nearest_products(
            ratings if max_products is None else ratings.strongest(max_products),
            measure=self.getOrDefault(self.measure),
            max_neighbours=self.getOrDefault(self.maxNeighbours),
            min_similarity=self.getOrDefault(self.minSimilarity),
            min_support=self.getOrDefault(self.minSupport),
            sources=sources,
            among=candidates,
        )

    def model_from(
        self, ratings: Ratings, neighbours: DataFrame
    ) -> "ItemSimilarityModel":
        """Build a model from precomputed neighbours, using this estimator's params."""
        tables = {
            "history": ratings.rows,
            "products": ratings.products,
            "neighbours": neighbours,
        }
        return self._copyValues(ItemSimilarityModel(**tables))


class ItemSimilarityModel(RecommenderModel, _ItemSimilarityParams):
    """Recommends the highest-scoring neighbours of a customer's purchases.

    Short lists are padded with the most popular products, at score 0. For a pair with no
    contributing purchases, ``history_mean`` predicts 0 and ``weighted_avg`` the product mean.
    """

    TABLES = (*RecommenderModel.TABLES, "neighbours")
    _REREADS_HISTORY = True

    @property
    def neighbours(self) -> DataFrame:
        """The neighbour table: ``product_id, similar_id, similarity, support, rank``."""
        return self.tables["neighbours"]

    def with_fewer_neighbours(self, max_neighbours: int) -> "ItemSimilarityModel":
        """Return a truncated copy, equivalent to refitting with a smaller ``maxNeighbours``."""
        if not 1 <= max_neighbours <= self.getOrDefault(self.maxNeighbours):
            raise ValueError(f"This model cannot be cut to {max_neighbours} neighbours")
        truncated = self.neighbours.filter(F.col(RANK) <= max_neighbours)
        return self._with_tables(neighbours=truncated).copy(
            {self.maxNeighbours: max_neighbours}
        )

    def candidates(
        self, customers: DataFrame | None = None, k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        """Return personalized recommendations without padding, with a ``contributors`` count."""
        _, history = self._audience(customers)
        return self._in_own_names(self._score(history, k).best)

    def prospects(self, customers: DataFrame | None = None, k: int = 100) -> DataFrame:
        """For each product, return the ``k`` highest-scoring customers who have not bought it."""
        if self.getScoring() != HISTORY_MEAN:
            raise ValueError(f"Prospects are ranked by {HISTORY_MEAN} only")
        _, history = self._audience(customers)
        return self._in_own_names(top_k_prospects(history, self.neighbours, k))

    def reasons(
        self, customers: DataFrame | None = None, k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        """Return each candidate's top contributing purchase (``because_of``) and its ``share``."""
        _, history = self._audience(customers)
        reasons = find_top_contributors(
            self._score(history, k).best, history, self.neighbours
        )
        return self._in_own_names(reasons)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the prediction, its ``basis`` and its number of ``contributors`` to each row."""
        _, history = self._audience(pairs)
        return self._predictions(pairs, self._score(history, k=0, pairs=pairs))

    def recommend_and_predict(
        self, pairs: DataFrame, k: int, audience: Audience | None = None
    ) -> tuple[DataFrame, DataFrame]:
        customers, history = self._audience(audience or pairs)
        scores = self._score(history, k, pairs=pairs)
        recommendations = self._filled(scores, customers, k, known=history)
        return self._in_own_names(recommendations), self._predictions(pairs, scores)

    def _recommend(
        self, audience: DataFrame, history: DataFrame, k: int, exclude_known: bool
    ) -> DataFrame:
        scores = self._score(history, k, exclude_known)
        return self._filled(
            scores, audience, k, known=history if exclude_known else None
        )

    def _score(
        self,
        history: DataFrame,
        k: int,
        exclude_known: bool = True,
        pairs: DataFrame | None = None,
    ) -> Scores:
        query_pairs = (
            None if pairs is None else pairs.select(self.getPairCols()).toDF(*PAIR_KEYS)
        )
        return score_products(
            history, self.neighbours, k, self.getScoring(), exclude_known, query_pairs
        )

    def _filled(
        self, scores: Scores, audience: DataFrame, k: int, known: DataFrame | None
    ) -> DataFrame:
        return pad_with_popular_products(
            scores.best.drop(CONTRIBUTORS), self.products, audience, k, known
        )

    def _predictions(self, pairs: DataFrame, scores: Scores) -> DataFrame:
        pair_scores = self._in_own_names(scores.asked).withColumnRenamed(
            SCORE, "_neighbours"
        )
        scored = lookup_join(pairs, pair_scores, self.getPairCols(), "left").fillna(
            {CONTRIBUTORS: 0}
        )
        if self.getScoring() == HISTORY_MEAN:
            scored = scored.withColumn("_unrelated", F.lit(0.0))
            fallbacks = ["unrelated"]
        else:
            scored = self._with_means(scored)
            fallbacks = ["product", "global"]
        keep_cols = [*pairs.columns, CONTRIBUTORS]
        return self._first_estimate(scored, ["neighbours", *fallbacks], keep_cols)

    def _offering(self, offers: DataFrame) -> "ItemSimilarityModel":
        eligible = lookup_join(
            self.neighbours, offers.toDF(SIMILAR), SIMILAR, "left_semi"
        )
        return super()._offering(offers)._with_tables(neighbours=materialize(eligible))
