import pytest

from basketrank import ItemSimilarity
from basketrank.jobs.evaluation import evaluate
from basketrank.queries import sql
from tests.support import COUNTS_SCHEMA, rows, table

COMPARISON_SCHEMA = "model string, target string, cutoff int, precision double, recall double, rmse double"


def test_metrics_match_hand_computed_values(spark, small_counts):
    holdout = table(
        spark, [(2, "C", 1), (2, "E", 2), (4, "A", 1), (9, "B", 1)], COUNTS_SCHEMA
    )
    metrics_at_1, metrics_at_2 = rows(
        evaluate(ItemSimilarity().fit(small_counts), holdout, [1, 2])
    )
    assert metrics_at_1 == pytest.approx((1, 0.666667, 0.5, 1.129011), abs=1e-6)
    assert metrics_at_2 == pytest.approx((2, 0.5, 0.833333, 1.129011), abs=1e-6)
