"""Base classes for recommenders: column params, recommendation and prediction APIs, persistence."""

from abc import abstractmethod
from collections.abc import Collection
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import (
    BUYERS,
    COUNT,
    CUSTOMER,
    DUMMY,
    PAIR_KEYS,
    PRODUCT,
    RANK,
    SCORE,
    VALUE,
)
from basketrank.operators.baskets import distinct_customers
from basketrank.operators.ratings import MEAN, TOTAL, Ratings, as_ratings
from basketrank.operators.targets import with_purchase_dummy
from basketrank.plans.concurrency import run_concurrently
from basketrank.plans.joins import lookup_join
from basketrank.plans.scratch import materialize

DEFAULT_TOP_K = 10
BASIS = "basis"


class Audience(NamedTuple):
    """Distinct customers and a model's purchase history filtered to those customers."""

    customers: DataFrame
    history: DataFrame


class RecommenderParams(HasPredictionCol):
    """Column name params shared by all recommenders. IDs may be strings or integers."""

    customerCol = Param(
        Params._dummy(), "customerCol", "who bought", TypeConverters.toString
    )
    productCol = Param(
        Params._dummy(), "productCol", "what was bought", TypeConverters.toString
    )
    targetCol = Param(
        Params._dummy(), "targetCol", "the value to learn", TypeConverters.toString
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(customerCol=CUSTOMER, productCol=PRODUCT, targetCol=COUNT)

    def getCustomerCol(self) -> str:
        return self.getOrDefault(self.customerCol)

    def getProductCol(self) -> str:
        return self.getOrDefault(self.productCol)

    def getPairCols(self) -> list[str]:
        return [self.getCustomerCol(), self.getProductCol()]

    def getTargetCol(self) -> str:
        return self.getOrDefault(self.targetCol)

    def _ratings_in(self, interactions: DataFrame) -> DataFrame:
        return as_ratings(interactions, self.getTargetCol(), *self.getPairCols())

    def _choice(self, param: Param, options: Collection[str]) -> str:
        value = self.getOrDefault(param)
        if value not in options:
            raise ValueError(
                f"Unknown {param.name} {value!r}; choose from {sorted(options)}"
            )
        return value


class Recommender(
    Estimator, RecommenderParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Base estimator that fits a model on a DataFrame with one row per customer-product pair."""

    def __init__(self, **params: str | float | None) -> None:
        super().__init__()
        if unknown := sorted(name for name in params if not self.hasParam(name)):
            raise TypeError(f"{type(self).__name__} has no parameters {unknown}")
        self._set(**params)

    @abstractmethod
    def fit_ratings(self, ratings: Ratings) -> "RecommenderModel":
        """Fit on precomputed ratings, which can be reused across models."""

    def _fit(self, dataset: DataFrame) -> "RecommenderModel":
        return self.fit_ratings(Ratings.of(self._ratings_in(dataset), VALUE))


class RecommenderModel(Model, RecommenderParams, MLReadable, MLWritable):
    """Base class for fitted models. All fitted state is held in the DataFrames in ``tables``.

    ``history`` holds the training ratings, and ``products`` holds their per-product statistics.
    """

    TABLES = ("history", "products")
    # Whether scoring scans the history repeatedly, making the filtered history worth materializing.
    _REREADS_HISTORY = False

    def __init__(self, **tables: DataFrame) -> None:
        super().__init__()
        self.tables = tables

    @property
    def history(self) -> DataFrame:
        return self.tables["history"]

    @property
    def products(self) -> DataFrame:
        return self.tables["products"]

    def with_history(self, interactions: DataFrame) -> "RecommenderModel":
        """Return a copy with a different, usually newer, purchase history, without refitting."""
        return self._with_tables(history=self._ratings_in(interactions))

    def with_counts(self, counts: DataFrame) -> "RecommenderModel":
        """Like :meth:`with_history`, but derive the model's target from raw purchase counts.

        Both the counts and the resulting recommendations use the library's default column names.
        """
        self.check_served_from_counts()
        model = self.copy({self.customerCol: CUSTOMER, self.productCol: PRODUCT})
        return model.with_history(with_purchase_dummy(counts))

    def check_served_from_counts(self) -> None:
        """Raise ``ValueError`` if the target cannot be derived from one customer's counts alone."""
        if (target := self.getTargetCol()) not in (COUNT, DUMMY):
            raise ValueError(
                f"Purchase counts give {COUNT} and {DUMMY}, but not {target}"
            )

    def audience(self, customers: DataFrame) -> Audience:
        """Materialize these customers' history for reuse across models with the same history."""
        return self._select(materialize(self._distinct(customers)), store=True)

    def recommend(
        self,
        customers: DataFrame | Audience | None = None,
        k: int = DEFAULT_TOP_K,
        *,
        exclude_known: bool = True,
        offers: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``k`` products per customer, with ``score`` and a 1-based ``rank``.

        Unseen customers also get recommendations. A customer gets fewer than ``k`` only if there
        are not enough eligible products.

        :param customers: a DataFrame with the customer column (duplicates and nulls are ignored),
            or an :meth:`audience`. Defaults to all customers in the history.
        :param exclude_known: exclude products the customer has already purchased.
        :param offers: a DataFrame with the product column; if given, only these are recommended.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        if offers is not None:
            offers = offers.select(
                F.col(self.getProductCol()).alias(PRODUCT)
            ).distinct()
        model = self if offers is None else self._offering(offers)
        recommendations = model._recommend(*self._audience(customers), k, exclude_known)
        return self._in_own_names(recommendations.select(*PAIR_KEYS, SCORE, RANK))

    @abstractmethod
    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the predicted target and a ``basis`` column naming the estimate that was used.

        Rows with a null customer or product get a null prediction and basis ``none``.
        """

    def recommend_and_predict(
        self, pairs: DataFrame, k: int, audience: Audience | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Recommend for the customers in ``pairs`` and predict its rows, sharing any computation.

        :param audience: the audience for ``pairs``, if already materialized.
        """
        return self.recommend(audience or pairs, k), self.predict(pairs)

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    @abstractmethod
    def _recommend(
        self, audience: DataFrame, history: DataFrame, k: int, exclude_known: bool
    ) -> DataFrame:
        """Return recommendations for the customers in ``audience``, given their ``history``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predict(dataset).select(*dataset.columns, self.getPredictionCol())

    def _offering(self, offers: DataFrame) -> "RecommenderModel":
        """Return a copy of the model that only recommends products in ``offers``."""
        return self._with_tables(
            products=self.products.join(offers, PRODUCT, "left_semi")
        )

    def _audience(self, customers: DataFrame | Audience | None) -> Audience:
        if customers is None:
            return Audience(distinct_customers(self.history), self.history)
        if isinstance(customers, Audience):
            return customers
        return self._select(self._distinct(customers), store=self._REREADS_HISTORY)

    def _distinct(self, customers: DataFrame) -> DataFrame:
        return distinct_customers(
            customers.select(F.col(self.getCustomerCol()).alias(CUSTOMER))
        )

    def _select(self, customers: DataFrame, store: bool) -> Audience:
        history = lookup_join(self.history, customers, CUSTOMER, "left_semi")
        return Audience(customers, materialize(history) if store else history)

    def _with_means(self, pairs: DataFrame) -> DataFrame:
        """Add the estimate columns ``_product`` (product mean) and ``_global`` (global mean)."""
        global_mean = self.products.agg(
            F.try_divide(F.sum(TOTAL), F.sum(BUYERS))
        ).first()[0]
        product_means = self.products.select(PRODUCT, MEAN).toDF(
            self.getProductCol(), "_product"
        )
        joined = lookup_join(pairs, product_means, self.getProductCol(), "left")
        return joined.withColumn("_global", F.lit(global_mean).cast("double"))

    def _first_estimate(
        self, estimates: DataFrame, bases: list[str], keep_cols: list[str]
    ) -> DataFrame:
        """Coalesce the ``_<basis>`` columns into a prediction and record which one was used."""
        has_keys = (
            F.col(self.getCustomerCol()).isNotNull()
            & F.col(self.getProductCol()).isNotNull()
        )
        estimate_cols = {basis: F.when(has_keys, F.col(f"_{basis}")) for basis in bases}
        basis_labels = [
            F.when(col.isNotNull(), basis) for basis, col in estimate_cols.items()
        ]
        return estimates.select(
            *keep_cols,
            F.coalesce(*estimate_cols.values()).alias(self.getPredictionCol()),
            F.coalesce(*basis_labels, F.lit("none")).alias(BASIS),
        )

    def _in_own_names(self, df: DataFrame) -> DataFrame:
        column_mapping = dict(zip(PAIR_KEYS, self.getPairCols()))
        return df.toDF(*(column_mapping.get(name, name) for name in df.columns))

    def _with_tables(self, **tables: DataFrame) -> "RecommenderModel":
        model = self.copy()
        model.tables = self.tables | tables
        return model


class _ModelWriter(DefaultParamsWriter):
    """Writes the tables before the params so that a partially saved model cannot be loaded."""

    def saveImpl(self, path: str) -> None:
        def write_table(name: str) -> None:
            self.instance.tables[name].write.parquet(f"{path}/{name}")

        run_concurrently(self.sparkSession, write_table, self.instance.TABLES)
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> RecommenderModel:
        model = super().load(path)
        for name in model.TABLES:
            model.tables[name] = self.sparkSession.read.parquet(f"{path}/{name}")
        return model
