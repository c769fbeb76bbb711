"""Tests for the quadratic discriminant classifier against held-out labels and the QDA formula."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketrank.llm.quality_classifier import (
    FEATURES,
    QualityClassifier,
    extract_text_features,
)
from basketrank.llm.queries import quality_scores, read_table
from basketrank.plans.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import rows, table

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    labels_df = read_table(spark, str(data_dir), "labels")
    scored = {row.doc_id: row for row in quality_scores(spark, str(data_dir)).collect()}
    held_out_ids = [
        doc_id for doc_id in scored if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert held_out_ids == [doc_id for doc_id, row in scored.items() if row.held_out]
    assert all(row.predicted == (row.score >= 0.3) for row in scored.values())
    test_labels = labels_df.filter(F.col("doc_id").isin(held_out_ids)).collect()
    for quality in (0, 1):
        predicted = [
            scored[row.doc_id].predicted
            for row in test_labels
            if row.quality == quality
        ]
        assert predicted.count(quality) >= 0.95 * len(predicted) > 0

    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped = F.col("quality").bitwiseXOR(
        F.col("doc_id").isin(held_out_ids).cast("int")
    )
    labels_df.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    for row in quality_scores(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(scored[row.doc_id].score)


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(1)
    n_features = len(FEATURES)
    classes = [
        rng.normal(n / 20, 1, (n, n_features)) @ rng.random((n_features, n_features))
        for n in (40, 60)
    ]
    points = np.vstack(classes)
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    features_df = table(
        spark, [(n, *point) for n, point in enumerate(points.tolist())], schema
    )
    labels_df = table(spark, [(n, int(n >= 40)) for n in range(100)], LABELS_SCHEMA)
    scores = rows(
        QualityClassifier.fit(features_df, labels_df, 0.2, 0.3).score(features_df)
    )

    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in classes
    ) / len(points)
    weights = []
    for samples in classes:
        blended_cov = 0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.7 * blended_cov + 0.3 * np.diag(points.var(0))
        centred = points - samples.mean(0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(1)
        weights.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    assert [score for _, score in scores] == pytest.approx(weights[1] / sum(weights))


def test_scoring_handles_edge_case_rows_and_labels(spark, odd_docs):
    features_df = materialize(extract_text_features(odd_docs))
    labels_df = table(
        spark,
        [(1, 1), (1, 1), (2, 0), (7, None), (None, 0), (5, 7), (99, 1)],
        LABELS_SCHEMA,
    )
    model = QualityClassifier.fit(features_df, labels_df)
    scores = rows(model.score(features_df))
    assert (model.poor.n_docs, model.good.n_docs) == (1, 3)
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[2] == dict(scores)[3] < 0.5 < dict(scores)[1]

    single_class_model = QualityClassifier.fit(
        features_df, labels_df.filter("quality = 1")
    )
    assert [
        score for _, score in rows(single_class_model.score(features_df))
    ] == pytest.approx([0.8] * 13)


def test_empty_input_returns_no_rows(spark, no_docs):
    features_df = extract_text_features(no_docs)
    assert (
        rows(
            QualityClassifier.fit(features_df, table(spark, [], LABELS_SCHEMA)).score(
                features_df
            )
        )
        == []
    )
