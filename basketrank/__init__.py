"""Product recommendations from purchase history, as Spark jobs."""

import sys

from pyspark import cloudpickle

from basketrank.models import (
    ItemSimilarity,
    ItemSimilarityModel,
    RecommenderModel,
    make_recommender,
)
from basketrank.operators.baskets import count_purchases
from basketrank.session import local_session

__all__ = [
    "ItemSimilarity",
    "ItemSimilarityModel",
    "RecommenderModel",
    "count_purchases",
    "local_session",
    "make_recommender",
]

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
