"""A regularised quadratic discriminant (Friedman, JASA 1989) that scores the quality of texts.

Each class is a Gaussian over transformed text counts. One aggregate gives both classes' means and
covariances, which are shrunk and factored once. Scoring is then a plain column expression.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrank.llm.documents import DOC_ID, doc_id
from basketrank.llm.text_counts import compute_text_counts, ratio_or_zero

LABEL, SCORE = "quality", "score"

# Ratios that enter as logarithms.
_LENGTH_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}
# Ratios between 0 and 1. They enter as the arcsine of their root, which evens out their variance.
_RATIO_FEATURES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
}
FEATURES = ("length", *_LENGTH_FEATURES, *_RATIO_FEATURES)

# Keeps a covariance invertible when a feature is the same in every training text.
_MIN_VARIANCE = 1e-6


def extract_text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features of each row's text. All are 0 for a null or empty text."""
    return compute_text_counts(docs, doc_id()).select(
        DOC_ID,
        F.log1p("n_words").alias("length"),
        *(
            F.log1p(ratio_or_zero(*counts)).alias(name)
            for name, counts in _LENGTH_FEATURES.items()
        ),
        *(
            F.asin(F.sqrt(ratio_or_zero(*counts))).alias(name)
            for name, counts in _RATIO_FEATURES.items()
        ),
    )


@dataclass(frozen=True, eq=False)
class Gaussian:
    """One class: its number of training texts, their mean and their covariance."""

    n_docs: int
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def whitening(self) -> np.ndarray:
        """The inverse of the covariance's lower Cholesky factor."""
        return np.linalg.inv(np.linalg.cholesky(self.covariance))

    def log_density(self) -> Column:
        """The log density at a row's features, but for a constant that all classes share."""
        centred = [
            F.col(name) - mean for name, mean in zip(FEATURES, self.mean.tolist())
        ]
        whitened = [
            sum(value * weight for value, weight in zip(centred, row[: n + 1]))
            for n, row in enumerate(self.whitening.tolist())
        ]
        mahalanobis = sum(F.pow(value, 2) for value in whitened)
        return float(np.log(np.diag(self.whitening)).sum()) - mahalanobis / 2


@dataclass(frozen=True)
class QualityClassifier:
    """The fitted classes of poor (label 0) and good (label 1) texts."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labels: DataFrame,
        pooling: float = 0.1,
        shrinkage: float = 0.1,
    ) -> "QualityClassifier":
        """Fit on all rows of :func:`text_features` that ``doc_id, quality`` labels 0 or 1.

        Null ids and other labels are skipped. A repeated label counts once, a repeated document
        each time, and a document with both labels counts in both classes. If a class has no text,
        as with empty tables, every score is the smoothed share of good labels.

        :param pooling: how far each covariance moves towards that of both classes together.
        :param shrinkage: how far it then moves towards the diagonal of overall variances.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
        known = (
            labels.filter(F.col(LABEL).isin(0, 1)).select(doc_id(), LABEL).distinct()
        )
        classes = _compute_class_moments(
            features.select(DOC_ID, *FEATURES).join(known, DOC_ID)
        )
        if len(classes) < 2:
            alike = np.zeros(len(FEATURES)), np.eye(len(FEATURES))
            sizes = [
                classes[label].n_docs if label in classes else 0 for label in (0, 1)
            ]
            return cls(*(Gaussian(size, *alike) for size in sizes))
        return cls(*_regularise([classes[0], classes[1]], pooling, shrinkage))

    def score(self, features: DataFrame) -> DataFrame:
        """``doc_id, score`` for each row of :func:`text_features`: the chance that it is good.

        The score depends on the text alone, so equal texts tie. Empty texts get one too.
        """
        prior = math.log((self.good.n_docs + 1) / (self.poor.n_docs + 1))
        log_odds = self.good.log_density() - self.poor.log_density() + prior
        return features.select(DOC_ID, (1 / (1 + F.exp(-log_odds))).alias(SCORE))


def _compute_class_moments(labelled: DataFrame) -> dict[int, Gaussian]:
    pairs = combinations_with_replacement(FEATURES, 2)
    moments = labelled.groupBy(LABEL).agg(
        F.count("*"),
        F.array([F.avg(name) for name in FEATURES]),
        F.array([F.avg(F.col(a) * F.col(b)) for a, b in pairs]),
    )
    classes = {}
    for label, n_docs, mean, upper in moments.collect():
        products = np.zeros((len(FEATURES), len(FEATURES)))
        rows, columns = np.triu_indices_from(products)
        products[rows, columns] = products[columns, rows] = upper
        classes[int(label)] = Gaussian(
            n_docs, np.array(mean), products - np.outer(mean, mean)
        )
    return classes


def _regularise(
    classes: list[Gaussian], pooling: float, shrinkage: float
) -> list[Gaussian]:
    sizes = [one.n_docs for one in classes]
    pooled = np.average([one.covariance for one in classes], 0, sizes)
    centre = np.average([one.mean for one in classes], 0, sizes)
    between = np.average([(one.mean - centre) ** 2 for one in classes], 0, sizes)
    target = np.diag(np.maximum(np.diag(pooled) + between, _MIN_VARIANCE))

    def shrunk(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled
        return (1 - shrinkage) * blended + shrinkage * target

    return [Gaussian(one.n_docs, one.mean, shrunk(one.covariance)) for one in classes]
