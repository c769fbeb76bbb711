"""Tests that incremental state matches a full recompute after multiple batches, failures and replays."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame

from basketrank import ItemSimilarity, count_purchases
from basketrank.cli import main
from basketrank.jobs import incremental
from basketrank.operators.targets import scale_counts
from basketrank.plans.limits import LONG_HISTORY
from tests.failures import Stopped, fail_before_commit
from tests.shops import SMALL_BASKETS, skewed_counts
from tests.support import TRANSACTIONS_SCHEMA, rows, table

LISTS_SCHEMA = "customer_id long, recommended_products string"


@pytest.fixture(scope="module")
def deliveries(spark):
    """Return two transaction batches.

    The second makes C's purchase counts constant and D's non-constant, and affects A and B only
    indirectly through other customers.
    """
    first_batch = [*SMALL_BASKETS, (7, "X|Y")]
    return [
        table(spark, b, TRANSACTIONS_SCHEMA)
        for b in (first_batch, [(1, "C"), (6, "C"), (8, "D|D|D|NEW")])
    ]


@pytest.fixture(scope="module")
def all_counts(deliveries):
    return count_purchases(reduce(DataFrame.union, deliveries))


def apply_with_failure_and_replay(apply_batch, batches, failing_table):
    """Apply both batches, failing, retrying and replaying the second, and return its change report."""
    apply_batch(batches[0], "first")
    with fail_before_commit(failing_table), pytest.raises(Stopped):
        apply_batch(batches[1], "second")
    report = rows(apply_batch(batches[1], "second"))
    assert rows(apply_batch(batches[1], "second")) == report
    return report


def test_merged_counts_match_full_recompute(spark, tmp_path, deliveries, all_counts):
    def apply_batch(batch, batch_id):
        return incremental.merge_counts(batch, str(tmp_path), batch_id)

    report = apply_with_failure_and_replay(apply_batch, deliveries, "counts")
    assert {(1, "A", 2, 2, "unchanged"), (1, "C", 1, 2, "updated")} < set(report)
    assert (8, "D", None, 3, "inserted") in report
    assert rows(incremental.counts_table(spark, str(tmp_path)).read()) == rows(
        all_counts
    )


def test_refreshed_scaled_target_matches_full_recompute(
    spark, tmp_path, deliveries, all_counts
):
    def apply_batch(batch, batch_id):
        return incremental.refresh_scaled(batch, str(tmp_path), batch_id)

    assert apply_with_failure_and_replay(apply_batch, deliveries, "scaled") == [
        (1, "C", 0.0, None, "deleted"),
        (3, "C", 1.0, None, "deleted"),
        (3, "D", None, 0.0, "inserted"),
        (4, "D", None, 0.0, "inserted"),
        (6, "C", 0.0, None, "deleted"),
        (8, "D", None, 1.0, "inserted"),
    ]
    expected = scale_counts(all_counts)
    stored = incremental.scaled_table(spark, str(tmp_path)).read()
    assert rows(stored.select(expected.columns)) == rows(expected)


def test_refreshed_model_matches_full_refit(spark, tmp_path, deliveries, all_counts):
    state = incremental.IncrementalCosine(spark, str(tmp_path))
    apply_with_failure_and_replay(state.apply, deliveries, "neighbours")
    refit = ItemSimilarity().fit(all_counts)
    assert rows(state.neighbours.read()) == rows(refit.neighbours)
    assert rows(state.model().candidates()) == rows(refit.candidates())
    assert (
        state.neighbours.written_by("second")
        .filter("product_id IN ('X', 'Y')")
        .isEmpty()
    )


def test_product_absent_from_batch_can_get_new_neighbour(spark, tmp_path):
    state = incremental.IncrementalCosine(spark, str(tmp_path), max_neighbours=1)
    state.apply(table(spark, [(1, "A|B|C"), (2, "A|B")], TRANSACTIONS_SCHEMA), "first")
    report = state.apply(table(spark, [(3, "B|B|B")], TRANSACTIONS_SCHEMA), "second")
    neighbours_of_a = report.filter("product_id = 'A'").select(
        "similar_id", "rank", "previous_rank"
    )
    assert rows(neighbours_of_a) == [("C", 1, None)]


@pytest.mark.parametrize("long_history", [5_000, 15])
def test_small_batch_for_longest_history_generates_fewer_pairs_than_refit(
    spark, tmp_path, configure, pair_passes, long_history
):
    first_batch = [
        (customer, "|".join([product] * n)) for customer, product, n in skewed_counts(1)
    ]
    second_batch = [(0, "p0|p7|p7|p7|NEW"), (9, "p30|p30")]
    state = incremental.IncrementalCosine(spark, str(tmp_path), max_neighbours=3)
    refit = state.recommender.fit(
        count_purchases(table(spark, first_batch + second_batch, TRANSACTIONS_SCHEMA))
    )
    state.apply(table(spark, first_batch, TRANSACTIONS_SCHEMA), "first")
    configure({LONG_HISTORY.key: long_history})
    state.apply(table(spark, second_batch, TRANSACTIONS_SCHEMA), "second")

    before, after = (
        rows(state.neighbours.read(before=batch_id)) for batch_id in ("second", None)
    )
    assert after == rows(refit.neighbours)
    assert state.neighbours.written_by("second").count() == len(
        set(after) - set(before)
    )
    assert sum(pair_passes[2:]) < pair_passes[0] / 3


def test_cli_deliver_is_idempotent(spark, tmp_path, deliveries, all_counts):
    state_dir = str(tmp_path / "state")
    for batch_id, batch in zip("ab", deliveries):
        batch.write.parquet(str(tmp_path / batch_id))
    for batch_id in "aba":
        main(
            [
                "deliver",
                "--purchases",
                str(tmp_path / batch_id),
                "--state",
                state_dir,
                "--label",
                batch_id,
            ]
        )
    assert rows(incremental.counts_table(spark, state_dir).read()) == rows(all_counts)
    assert incremental.scaled_table(spark, state_dir).has("b")
    assert incremental.IncrementalCosine(spark, state_dir).neighbours.has("b")


def test_publish_upserts_only_new_and_changed_recommendations(spark, tmp_path):
    old = table(spark, [(1, "A|B"), (2, "A"), (3, "")], LISTS_SCHEMA)
    new = table(spark, [(1, "B|A"), (3, ""), (4, "C")], LISTS_SCHEMA)

    def apply_batch(recommendations, batch_id):
        return incremental.publish_recommendations(
            recommendations, str(tmp_path), batch_id
        )

    assert apply_with_failure_and_replay(apply_batch, [old, new], "lists") == [
        (1, "A|B", "B|A", "updated"),
        (2, "A", "A", "unchanged"),
        (3, "", "", "unchanged"),
        (4, None, "C", "inserted"),
    ]
    assert (
        incremental.serving_table(spark, str(tmp_path)).written_by("second").count()
        == 2
    )
