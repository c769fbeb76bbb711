"""Every query that SQL can state is compared with its statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from basketrank.queries import all_queries, get_reference_sql
from tests.support import assert_same_table, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Between them, these reach every step that has to cope with having no rows.
EMPTY_SHOP_QUERIES = [
    "best_sellers",
    "holdout_split_exact",
    "interaction_profile",
    "matrix_scale_unpivot",
    "predict_history_mean",
    "predict_weighted_avg",
    "product_families",
    "stream_distinct_purchases",
    "upsert_recommendation_lists",
    "user_item_matrix_wide",
]

CASES = [
    *(("sample", name) for name in QUERIES_WITH_SQL),
    *(("awkward", name) for name in QUERIES_WITH_SQL),
    *(("empty", name) for name in EMPTY_SHOP_QUERIES),
]


@pytest.fixture(scope="module")
def folders(data_root, awkward_shop, empty_shop):
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward_shop,
        "empty": empty_shop,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """The selected cases' results. Tiny queries mostly wait, so several run at a time."""

    def run(shop, name):
        return QUERIES[name](spark, folders[shop]).toArrow()

    selected = [
        (item.callspec.params["shop"], item.callspec.params["name"])
        for item in request.session.items
        if item.originalname == test_query_matches_its_sql.__name__
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run, *case) for case in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("shop", "name"), CASES)
def test_query_matches_its_sql(results, folders, shop, name):
    assert_same_table(
        results[shop, name].result(),
        run_sql(get_reference_sql(QUERIES[name]), folders[shop]),
    )
