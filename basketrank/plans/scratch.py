"""Materialization of intermediate tables in the cluster's shared folder.

A table read by several steps is written once as Parquet. Unlike caching, this survives executor
loss, truncates the lineage, and gives the optimizer accurate size statistics. The upstream shuffle
files are never read again, so they are deleted as soon as the table is written.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from basketrank.filesystem import resolve_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PROCESS_ID = uuid.uuid4().hex
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

# Session ID -> (number of active shuffle cleanup contexts, original setting to restore).
_cleanups: dict[str, tuple[int, str]] = {}
_cleanups_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketrank-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a new output path that is kept after the run."""
    return (
        output_dir or f"{get_shared_folder(spark)}/basketrank-output/{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for temporary files with the same lifetime as a materialized table."""
    return f"{_scratch_folder(spark)}/{uuid.uuid4().hex}"


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to scratch storage and read it back in ``spark`` (default: its own session).

    The table is deleted when the enclosing :func:`scratch_scope` or the application exits.
    """
    spark = spark or frame.sparkSession
    return _write_and_reload(frame, spark, _scratch_folder(spark))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    folder = _scratch_folder(spark)
    with scratch_scope(spark):
        return _write_and_reload(compute(), spark, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit, to limit storage use in long jobs."""
    folder = new_scratch_path(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem, path = resolve_path(spark, folder)
        filesystem.delete(path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Safe for concurrent threads."""
    session_id = spark._jsparkSession.sessionUUID()
    with _cleanups_lock:
        ref_count, original_value = _cleanups.get(session_id) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        _cleanups[session_id] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _cleanups_lock:
            ref_count, original_value = _cleanups.pop(session_id)
            if ref_count > 1:
                _cleanups[session_id] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def _write_and_reload(frame: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    with short_lived_shuffles(frame.sparkSession):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def _scratch_folder(spark: SparkSession) -> str:
    """Return the active scope's folder, or else the per-process folder, creating it if needed."""
    if scope_folder := _scope.get():
        return scope_folder
    folder = f"{get_shared_folder(spark)}/basketrank-scratch-{_PROCESS_ID}"
    filesystem, path = resolve_path(spark, folder)
    if not filesystem.exists(path):
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)
    return folder
