"""Tests for expected and forbidden operators in physical plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from basketrank.plans import limits
from basketrank.queries import (
    deliveries,
    estimates,
    ingestion,
    matrices,
    neighbours,
    patterns,
    popularity,
    predictions,
    preparation,
)
from basketrank.sources.csv_files import split_text_lines, parse_purchase_records
from basketrank.sources.shop import Shop
from tests.support import rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, awkward_shop, configure, monkeypatch):
    """Provide a function that runs a query and returns the plans for its Parquet writes and result."""
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def capture_plans(query) -> str:
        result = query(spark, awkward_shop)
        return "\n".join([*plans, get_executed_plan(result)])

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return capture_plans


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "query",
    [
        popularity.best_sellers,
        matrices.user_item_matrix_sparse,
        preparation.holdout_split_exact,
    ],
)
def test_large_input_plans_avoid_cross_joins_single_partition_and_python_udfs(
    plans_of, query
):
    plans = plans_of(query)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert "Exchange SinglePartition" not in plans


def test_merge_scans_each_batch_once_with_predicate_pushdown(plans_of):
    plans = plans_of(deliveries.merge_purchase_counts)
    initial_scan, incremental_scan = re.findall(
        r"FileScan.*purchases\.parquet.*", plans
    )
    assert "LessThan(received_at" in initial_scan
    assert "GreaterThanOrEqual(received_at" in incremental_scan


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_item_popularity,
        ingestion.ingest_purchase_files,
        neighbours.pearson_neighbours,
        patterns.product_set_rules,
        predictions.predict_weighted_avg,
    ],
)
def test_default_plans_avoid_cross_joins_single_partition_and_python_udfs(
    plans_of, query
):
    forbidden = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Exchange SinglePartition"
    assert not re.search(forbidden, plans_of(query))


def test_popularity_recommendations_scan_purchases_once(plans_of):
    plans = plans_of(popularity.recommend_popularity)
    assert len(re.findall(r"FileScan.*purchases\.parquet", plans)) == 1


def test_lines_are_shuffled_only_for_large_files(spark, awkward_shop, configure):
    files = Shop(spark, awkward_shop).table("purchase_files")
    unshuffled = parse_purchase_records(split_text_lines(files))
    expected = rows(unshuffled)
    assert "Exchange" not in get_executed_plan(unshuffled).partition("Initial Plan")[0]
    configure({limits.FILE_BYTES.key: 60})
    assert rows(parse_purchase_records(split_text_lines(files))) == expected
