"""Compare streaming jobs against reference SQL across multiple batches, restarts and a failure."""

from dataclasses import dataclass
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from basketrank import ItemSimilarity, count_purchases, filesystem
from basketrank.jobs.ingest import quarantine_table
from basketrank.operators.targets import with_purchase_dummy
from basketrank.queries import inputs, sql, streams
from basketrank.sources.csv_files import read_file_stream
from basketrank.sources.shop import Shop
from basketrank.streaming import interactions, popularity, serving
from tests.failures import Stopped, fail_before_commit
from tests.shops import edge_case_tables, write_table
from tests.support import assert_same_table, rows, run_sql


@dataclass
class StreamFeeder:
    """Streams an edge-case table as three files so that duplicates arrive in separate batches."""

    shop: Shop
    name: str
    folder: str
    delivered: int = 0

    def deliver(self, tmp_path):
        batch_rows = edge_case_tables()[self.name][self.delivered :: 3]
        path = tmp_path / f"{self.name}.parquet" / f"part-{self.delivered}.parquet"
        write_table(path, self.name, batch_rows)
        self.delivered += 1
        return self.shop.stream(self.name, files_per_batch=1)


@pytest.fixture
def run_with_restarts(spark, tmp_path, awkward_shop):
    """Run a job on one file, inject a failure on the second, then restart it with a third."""

    def run(make_job, statement, fails_on, source="purchases"):
        feeder = StreamFeeder(Shop(spark, str(tmp_path)), source, str(tmp_path / "job"))
        make_job(feeder.deliver(tmp_path), feeder.folder).catch_up()
        with fail_before_commit(fails_on), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            make_job(feeder.deliver(tmp_path), feeder.folder).catch_up()
        result_df = make_job(feeder.deliver(tmp_path), feeder.folder).catch_up()
        assert_same_table(result_df.toArrow(), run_sql(statement, awkward_shop))

    return run


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 2})


@pytest.fixture(scope="module")
def cosine(spark, awkward_shop):
    return ItemSimilarity().fit(inputs.counts(spark, awkward_shop))


def test_counts(run_with_restarts):
    run_with_restarts(
        interactions.keep_counts, streams.STREAM_PURCHASE_COUNTS_SQL, "counts"
    )


def test_counts_from_files(run_with_restarts):
    job = interactions.keep_counts_from_files
    statement = streams.STREAM_PURCHASE_FILES_SQL
    run_with_restarts(job, statement, "counts", source="purchase_files")


def test_pair_support(run_with_restarts):
    job = interactions.keep_pair_support
    statement = streams.STREAM_COPURCHASE_PAIRS_SQL
    run_with_restarts(job, statement, "history")


def test_popularity(run_with_restarts):
    run_with_restarts(
        popularity.keep_popularity, streams.STREAM_ITEM_POPULARITY_SQL, "popularity"
    )


def test_weekly_best_sellers(run_with_restarts):
    job = popularity.keep_weekly_best_sellers
    statement = streams.STREAM_WEEKLY_BEST_SELLERS_SQL
    run_with_restarts(job, statement, "best_sellers")


def test_recommendation_lists(run_with_restarts, spark, awkward_shop):
    historical_df, _ = inputs.split_by_arrival_time(spark, awkward_shop)
    model = ItemSimilarity().fit(count_purchases(historical_df))
    run_with_restarts(
        lambda stream, folder: serving.keep_lists(stream, model, folder),
        streams.STREAM_RECOMMENDATION_LISTS_SQL,
        fails_on="lists",
    )


def test_guest_suggestions(run_with_restarts, cosine):
    run_with_restarts(
        lambda stream, folder: serving.suggest_for_guests(stream, cosine, folder),
        streams.STREAM_BASKET_RECOMMENDATIONS_SQL,
        fails_on="suggestions",
    )


@pytest.mark.parametrize(
    ("query", "source", "statement"),
    [
        (
            streams.stream_distinct_purchases,
            "purchases",
            streams.STREAM_DISTINCT_PURCHASES_SQL,
        ),
        (
            streams.stream_purchase_files,
            "purchase_files",
            streams.STREAM_PURCHASE_FILES_SQL,
        ),
    ],
    ids=["baskets", "files"],
)
def test_replayed_input_is_deduplicated_after_restart(
    spark, tmp_path, awkward_shop, query, source, statement
):
    all_rows = edge_case_tables()[source]
    for n, batch_rows in enumerate([all_rows[::2], all_rows]):
        write_table(
            tmp_path / f"{source}.parquet" / f"part-{n}.parquet", source, batch_rows
        )
        result_df = query(spark, str(tmp_path), str(tmp_path / "job"))
    assert_same_table(result_df.toArrow(), run_sql(statement, awkward_shop))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_file_stream_updates_counts_and_quarantines_invalid_rows(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    job = interactions.keep_counts_from_files(
        read_file_stream(spark, str(input_dir)), job_dir
    )
    (input_dir / "monday.csv").write_text("CustomerID,StockCode\n1,A|A\nguest,B\n")
    assert rows(job.catch_up()) == [(1, "A", 2, 1)]
    (input_dir / "tuesday.csv").write_text("StockCode,CustomerID\nA|B,1\n")
    assert rows(job.catch_up()) == [(1, "A", 3, 2), (1, "B", 1, 1)]
    assert rows(quarantine_table(spark, job_dir).read().drop("file_name")) == [
        ("bad_id", "guest,B")
    ]


def test_stream_serves_binary_target_model_with_configured_state_partitions(
    spark, awkward_shop, tmp_path
):
    counts_df = inputs.counts(spark, awkward_shop)
    basket_stream = Shop(spark, awkward_shop).stream("purchases")
    model = ItemSimilarity(targetCol="purchase_dummy").fit(
        with_purchase_dummy(counts_df)
    )
    recommendations_df = serving.keep_lists(
        basket_stream, model, str(tmp_path)
    ).catch_up(state_partitions=5)
    customers_sql = sql.customers_of(sql.PURCHASE_DUMMY)
    reference_sql = sql.concat_lists_for(
        customers_sql, sql.similarity_lists(sql.PURCHASE_DUMMY, customers_sql)
    )
    assert_same_table(
        recommendations_df.toArrow(), run_sql(reference_sql, awkward_shop)
    )
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]"))) == 5
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert (
        serving.suggest_for_guests(basket_stream, model, f"{tmp_path}/guests")
        .catch_up()
        .count()
    )

    scaled_model = model.copy({model.targetCol: "scaled_purchase_freq"})
    for job in (serving.keep_lists, serving.suggest_for_guests):
        with pytest.raises(ValueError, match="not scaled_purchase_freq"):
            job(basket_stream, scaled_model, f"{tmp_path}/refused")


def test_interrupted_model_switch_resumes_with_new_model(spark, awkward_shop, tmp_path):
    original_mark = filesystem.mark

    def fail_on_refresh_commit(session, location):
        if "/lists/" in location and location.endswith("model%2Fpurchase_dummy"):
            raise Stopped(location)
        original_mark(session, location)

    with mock.patch.object(filesystem, "mark", fail_on_refresh_commit), pytest.raises(
        Stopped
    ):
        streams.stream_model_switch(spark, awkward_shop, str(tmp_path))
    result_df = streams.stream_model_switch(spark, awkward_shop, str(tmp_path))
    assert_same_table(
        result_df.toArrow(), run_sql(streams.STREAM_MODEL_SWITCH_SQL, awkward_shop)
    )
