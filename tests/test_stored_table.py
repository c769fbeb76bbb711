import random

import pytest

from basketrank.sources import stored_table
from basketrank.sources.stored_table import StoredTable
from tests.failures import Stopped, fail_before_commit
from tests.support import rows, table

SCHEMA = "id long, amount long"


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "amounts"), SCHEMA, ["id"])


def test_upserts_and_deletes_match_dict_semantics(spark, stored):
    rng = random.Random(1)
    expected = {}
    snapshots = []
    for n in range(12):
        snapshots.append(sorted(expected.items()))
        changes = [(key, n, rng.random() < 0.3) for key in rng.sample(range(8), 3)]
        stored.upsert(
            table(spark, changes, f"{SCHEMA}, _deleted boolean"), f"change {n}/12.a"
        )
        for key, amount, deleted in changes:
            expected[key] = amount
            if deleted:
                del expected[key]
    assert rows(stored.read()) == sorted(expected.items())
    for n in (0, 1, 8, 9, 11):
        assert rows(stored.read(before=f"change {n}/12.a")) == snapshots[n]
    folders_read = {path.split("/")[-2] for path in stored.read().inputFiles()}
    assert len(folders_read) == 4


def test_add_is_idempotent_per_label(spark, stored):
    for label in ("first", "second", "first", "second"):
        stored.add(table(spark, [(1, 5), (len(label), 1)], SCHEMA), label)
    assert rows(stored.read()) == [(1, 10), (5, 1), (6, 1)]


def test_upsert_is_atomic_and_reads_are_snapshot_isolated(spark, stored):
    stored.upsert(table(spark, [(1, 1), (2, 1)], SCHEMA), "old")
    snapshot_df = stored.read()
    updates_df = table(spark, [(2, 9), (3, 9)], SCHEMA)
    with fail_before_commit("amounts"), pytest.raises(Stopped):
        stored.upsert(updates_df, "new")
    assert rows(stored.read()) == [(1, 1), (2, 1)]
    stored.upsert(updates_df, "new")
    assert rows(stored.read()) == [(1, 1), (2, 9), (3, 9)]
    assert rows(snapshot_df) == [(1, 1), (2, 1)]


def test_table_without_keys_is_append_only_and_keeps_duplicates(spark, tmp_path):
    log = StoredTable(spark, str(tmp_path), SCHEMA)
    row_df = table(spark, [(1, 1)], SCHEMA)
    for label in "aab":
        log.append(row_df, label)
    assert rows(log.read()) == [(1, 1), (1, 1)]
    with pytest.raises(ValueError, match="takes appends"):
        log.upsert(row_df, "c")


def test_input_paths_and_commit_markers_stay_bounded_after_many_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "_MAX_CHANGES", 3)
    log = StoredTable(spark, str(tmp_path), SCHEMA)
    for n in [*range(20), 0, 7, 18]:
        log.append(table(spark, [(n, 1)], SCHEMA), f"batch-{n}")
    assert rows(log.read()) == [(n, 1) for n in range(20)]
    assert rows(log.read(before="batch-7")) == [(n, 1) for n in range(7)]
    assert rows(log.written_by("batch-6")) == [(6, 1, False)]
    assert len({path.split("/")[-2] for path in log.read().inputFiles()}) == 2
    assert (
        max(len(list(folder.glob("0*"))) for folder in tmp_path.glob("commits*")) == 4
    )


def test_single_key_lookup_pushes_down_bucket_filter(spark, stored):
    stored.upsert(spark.range(50_000).selectExpr("id", "id AS amount"), "all")
    bucket_df = stored.read_around(table(spark, [(7,)], "id int"))
    assert (7, 7) in rows(bucket_df) and bucket_df.count() < 50
    scan = bucket_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert "EqualTo(_bucket" in scan.metadata().apply("PushedFilters")
