"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from basketrank import count_purchases, local_session
from basketrank.operators import similarity
from basketrank.plans import limits
from basketrank.plans.scratch import materialize
from tests import shops
from tests.support import TRANSACTIONS_SCHEMA, table


@pytest.fixture(scope="session")
def spark():
    partition_settings = {
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
    }
    session = local_session(settings=partition_settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("awkward"), **shops.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    """A dataset with customers and requests but no purchases."""
    tables = shops.edge_case_tables()
    empty_tables = {
        name: [] for name in ("purchases", "purchase_files", "lineitem", "core_range")
    }
    return shops.write_shop(tmp_path_factory.mktemp("empty"), **tables | empty_tables)


@pytest.fixture(scope="session")
def small_counts(spark):
    return materialize(
        count_purchases(table(spark, shops.SMALL_BASKETS, TRANSACTIONS_SCHEMA))
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Lower all size thresholds so small tables use the query plans for large, skewed data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            limits.BLOCK_ENTRIES.key: 200,
            limits.TILE_ROWS.key: 25,
            limits.RANKING_HEAD.key: 3,
            limits.LONG_HISTORY.key: 15,
        }
    )


@pytest.fixture
def pair_passes(monkeypatch) -> list[int]:
    """Record the number of terms summed by each ``top_cells`` pass over product pairs."""
    term_counts = []
    original_top_cells = similarity.top_cells

    def top_cells_spy(left, right, *args, **kwargs):
        term_counts.append(left.select("key").join(right.select("key"), "key").count())
        return original_top_cells(left, right, *args, **kwargs)

    monkeypatch.setattr(similarity, "top_cells", top_cells_spy)
    return term_counts
