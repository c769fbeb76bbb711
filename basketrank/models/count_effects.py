"""Predict a customer's purchase count for a product, conditional on at least one purchase.

The log count is modelled as a global mean plus a customer effect plus a product effect (the
baseline predictor of Koren, KDD 2008). Effects are shrunk towards 0, so a customer or product
with little history has an effect near 0, and an unseen one has an effect of exactly 0.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import COUNT, PAIR_KEYS, PREDICTION
from basketrank.plans.joins import lookup_join
from basketrank.plans.scratch import materialize

_LOG_COUNT = "log_count"
_EFFECT = "_effect"
_ESTIMATE = "_estimate"


@dataclass(frozen=True)
class CountEffects:
    """The global mean log count (``level``) and a DataFrame of effects for each ID column."""

    level: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(
        cls, counts: DataFrame, shrinkage: float = 10.0, iterations: int = 2
    ) -> "CountEffects":
        """Fit customer and product effects alternately, each on the residuals of the other.

        :param shrinkage: the number of observed pairs at which an effect is shrunk by half.
        """
        log_counts = materialize(
            counts.select(*PAIR_KEYS, F.log(COUNT).alias(_LOG_COUNT))
        )
        global_mean = log_counts.agg(F.avg(_LOG_COUNT)).first()[0] or 0.0
        effects = {}
        effect = F.sum(F.col(_LOG_COUNT) - F.col(_ESTIMATE)) / (
            F.count("*") + shrinkage
        )
        for id_col in PAIR_KEYS * iterations:
            effects.pop(id_col, None)
            estimates = cls(global_mean, effects)._estimate(log_counts)
            effects[id_col] = materialize(
                estimates.groupBy(id_col).agg(effect.alias(_EFFECT))
            )
        return cls(global_mean, effects)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column with the predicted count, clipped to a minimum of 1."""
        predicted_count = F.greatest(F.exp(_ESTIMATE), F.lit(1.0))
        return self._estimate(pairs).select(
            *pairs.columns, predicted_count.alias(PREDICTION)
        )

    def _estimate(self, pairs: DataFrame) -> DataFrame:
        estimates = pairs.withColumn(_ESTIMATE, F.lit(self.level))
        adjusted_estimate = F.col(_ESTIMATE) + F.zeroifnull(_EFFECT)
        for id_col, effects in self.effects.items():
            estimates = lookup_join(estimates, effects, id_col, "left")
            estimates = estimates.withColumn(_ESTIMATE, adjusted_estimate).drop(_EFFECT)
        return estimates
