import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from basketrank.plans.concurrency import run_concurrently
from basketrank.plans.scratch import (
    materialize_with_cleanup,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from basketrank.sources.outputs import OutputWriter


def first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_paths = run_concurrently(
            spark, lambda n: first_input_file(materialize(spark.range(n))), [1, 2]
        )
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert outer_df.count() == 3
    assert first_input_file(outer_df).is_relative_to(
        urlparse(get_shared_folder(spark)).path
    )


def test_cleanup_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert materialize_with_cleanup(spark, compute).count() == 2
    assert not first_input_file(intermediate_dfs[0]).exists()


def leftover_shuffle_files(spark, write) -> set[Path]:
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in manager.localDirsString()
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    write(spark.range(100).repartition(3))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    return list_shuffle_files() - files_before


def test_materialize_cleans_up_shuffle_files_and_restores_config(spark):
    def materialize_concurrently(df):
        run_concurrently(spark, materialize, [df] * 5)

    assert not leftover_shuffle_files(spark, materialize_concurrently)
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


@pytest.mark.parametrize("write", [OutputWriter.table, OutputWriter.csv])
def test_output_writer_cleans_up_shuffle_files(spark, tmp_path, write):
    writer = OutputWriter(str(tmp_path))
    assert not leftover_shuffle_files(spark, lambda df: write(writer, "result", df))


def test_materialize_compresses_unique_codes(spark):
    codes_df = spark.range(20_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS code"
    )
    assert (
        first_input_file(materialize(codes_df)).stat().st_size < 24 * codes_df.count()
    )
