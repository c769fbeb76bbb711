"""Recommenders as ``pyspark.ml`` estimators, and challenger models trained with MLlib."""

from functools import partial

from basketrank.models.base import Recommender, RecommenderModel
from basketrank.models.item_similarity import ItemSimilarity, ItemSimilarityModel

__all__ = [
    "MODEL_NAMES",
    "ItemSimilarity",
    "ItemSimilarityModel",
    "Recommender",
    "RecommenderModel",
    "make_recommender",
]

_RECOMMENDERS = {
    "cosine": partial(ItemSimilarity, measure="cosine"),
    "pearson": partial(ItemSimilarity, measure="pearson"),
}
MODEL_NAMES = tuple(_RECOMMENDERS)


def make_recommender(name: str, **params: str | float | None) -> Recommender:
    """Create the estimator called ``name``, one of ``MODEL_NAMES``, with the given parameters."""
    if name not in _RECOMMENDERS:
        raise ValueError(f"Unknown model {name!r}; choose from {list(MODEL_NAMES)}")
    return _RECOMMENDERS[name](**params)
