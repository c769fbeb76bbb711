"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls in every column, blank and long texts, duplicates, column name clashes."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(docs["doc_id"], docs["text"]))
