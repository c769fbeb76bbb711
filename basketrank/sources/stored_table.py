"""A Parquet table with atomic, idempotent writes, each identified by a label.

Every write goes to a new directory under ``data/`` and is then committed by creating an empty
marker file under ``commits/``. A job that fails in between leaves an orphaned directory that
readers ignore. Retrying a write whose label is already committed is a no-op.

Upserts are merge-on-read: only changed rows are stored, and readers take the latest row per key.
Accumulated deltas are compacted into a full snapshot. Each snapshot starts a new generation with
its own marker directory, which bounds the number of markers and paths read per call. Labels from
earlier generations are looked up in an index under ``labels/``.

Rows are sorted by a hash bucket of the first key column, so lookups of a few keys skip unrelated
Parquet pages. Concurrent writers are not supported. Files are never deleted: data directories
older than the latest snapshot can be left to a retention policy.
"""

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketrank import filesystem
from basketrank.functions.hashing import bucket
from basketrank.plans.limits import estimated_bytes, fits_broadcast
from basketrank.plans.ranking import top_per_group
from basketrank.plans.scratch import materialize

# Tombstone flag: true on an upserted row that deletes its key.
DELETED = "_deleted"
STORED = "stored"

_WHOLE = "whole"
_APPEND = "append"
_UPSERT = "upsert"

# Between these delta counts, compaction runs once the deltas reach half the size of the latest
# snapshot. This keeps compaction cost proportional to the changes rather than to the table size.
_MIN_CHANGES, _MAX_CHANGES = 8, 200

_BUCKET, _BUCKETS = "_bucket", 4_096
# A longer IN filter on buckets is slow to evaluate in Parquet and prunes little data.
_MAX_NAMED_BUCKETS = 256


@dataclass(frozen=True)
class _Commit:
    """Commit metadata, encoded in the marker file name."""

    version: int
    kind: str
    token: str
    label: str

    @classmethod
    def parse(cls, marker: str) -> "_Commit":
        version, kind, token, label = marker.split(".", 3)
        return cls(int(version), kind, token, unquote(label))

    @property
    def folder(self) -> str:
        """The name of the commit's data directory. These names sort by version."""
        return f"{self.version:012d}.{self.kind}.{self.token}"

    @property
    def marker(self) -> str:
        return f"{self.folder}.{quote(self.label, safe='')}"


class _CommitLog(NamedTuple):
    """The commits of one generation, in version order."""

    generation: int
    commits: list[_Commit]

    @property
    def labels(self) -> list[str]:
        return [commit.label for commit in self.commits]


@dataclass(frozen=True)
class StoredTable:
    """The table at ``path``. Takes upserts if it has ``keys`` (non-nullable), otherwise appends."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._log_with(label, self._log()) is not None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state just before the commit labelled ``before``."""
        log = self._log()
        if before is not None and (label_log := self._log_with(before, log)):
            return self._rows(label_log.commits[: label_log.labels.index(before)])
        return self._rows(log.commits)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read a bucket-pruned superset of the current rows whose first key occurs in ``rows``."""
        return self._rows(self._log().commits, self._buckets_of(rows))

    def beside(self, rows: DataFrame) -> DataFrame:
        """Left join each key's current values to ``rows`` as a ``stored`` struct, null if absent.

        For small inputs, only the matching buckets are read and the table is not shuffled.
        """
        return self._beside(rows, self._log())

    def written_by(self, label: str) -> DataFrame:
        """Return the rows written by the labelled commit, including their ``_deleted`` flags."""
        label_log = self._log_with(label, self._log())
        return self._scan(
            [label_log.commits[label_log.labels.index(label)]] if label_log else []
        )

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` to a table without keys."""
        if self.keys:
            raise ValueError("A table with keys takes upserts, not appends")
        if not self._log_with(label, log := self._log()):
            self._change(log, rows, label)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Insert or replace ``rows``, one per key. Rows flagged ``_deleted`` delete their key."""
        self._require_keys()
        if not self._log_with(label, log := self._log()):
            self._change(log, rows, label)

    def add(self, increments: DataFrame, label: str) -> None:
        """Add ``increments``, one row per key, to the stored values. New keys start from 0."""
        self._require_keys()
        if self._log_with(label, log := self._log()):
            return
        if log.commits:
            totals = {
                name: F.col(name) + F.zeroifnull(F.col(STORED)[name])
                for name in increments.drop(*self.keys).columns
            }
            increments = self._beside(materialize(increments), log).withColumns(totals)
        self._change(log, increments, label)

    def _require_keys(self) -> None:
        if not self.keys:
            raise ValueError("A table without keys takes appends, not upserts")

    def _beside(self, rows: DataFrame, log: _CommitLog) -> DataFrame:
        keys = list(self.keys)
        stored_df = self._rows(log.commits, self._buckets_of(rows))
        if fits_broadcast(rows.select(keys)):
            stored_df = stored_df.join(
                F.broadcast(rows.select(keys)), keys, "left_semi"
            )
        stored_values = F.struct(stored_df.drop(*keys).columns).alias(STORED)
        return rows.join(stored_df.select(*keys, stored_values), keys, "left")

    def _bucket(self) -> Column:
        return bucket([F.col(self.keys[0]).cast("string")], _BUCKETS)

    def _buckets_of(self, rows: DataFrame) -> list[int] | None:
        """Return the rows' bucket ids, or ``None`` if there are too many for pruning to help."""
        bucket_ids = [
            bucket_id
            for (bucket_id,) in rows.select(self._bucket()).distinct().collect()
        ]
        return bucket_ids if len(bucket_ids) <= _MAX_NAMED_BUCKETS else None

    def _rows(
        self, commits: list[_Commit], buckets: list[int] | None = None
    ) -> DataFrame:
        base, deltas = _active_commits(commits)
        if not (self.keys and deltas):
            return (
                self._scan(base + deltas, buckets).filter(~F.col(DELETED)).drop(DELETED)
            )
        rows = self._scan(base, buckets)
        delta_df = latest_df = self._scan(deltas, buckets)
        if len(deltas) > 1:
            with_path_df = delta_df.withColumn("_file", F.col("_metadata.file_path"))
            latest_df = top_per_group(
                with_path_df, self.keys, [F.desc("_file")], 1, rank="_age"
            )
        unchanged_df = rows.join(delta_df, list(self.keys), "left_anti")
        rows = latest_df.select(rows.columns).unionByName(unchanged_df)
        return rows.filter(~F.col(DELETED)).drop(DELETED)

    def _scan(
        self, commits: list[_Commit], buckets: list[int] | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/data/{commit.folder}" for commit in commits]
        reader = self.spark.read.schema(
            f"{self.schema}, {DELETED} boolean, {_BUCKET} int"
        )
        rows = reader.parquet(*paths)
        if buckets is not None:
            rows = rows.filter(F.col(_BUCKET).isin(buckets) | F.col(_BUCKET).isNull())
        return (rows if paths else rows.limit(0)).drop(_BUCKET)

    def _change(self, log: _CommitLog, rows: DataFrame, label: str) -> None:
        kind = _WHOLE if not log.commits else _UPSERT if self.keys else _APPEND
        log = self._commit(log, log.generation, rows, kind, label)
        if not self._needs_copy(log):
            return
        for committed_label in set(log.labels):
            if not filesystem.list_names(
                self.spark, self._label_folder(committed_label)
            ):
                filesystem.mark(
                    self.spark,
                    f"{self._label_folder(committed_label)}/{log.generation}",
                )
        snapshot = self._rows(log.commits)
        snapshot = (
            snapshot.repartitionByRange(self._bucket(), *self.keys)
            if self.keys
            else snapshot
        )
        self._commit(
            log, log.generation + 1, snapshot, _WHOLE, f"copy-{uuid.uuid4().hex}"
        )

    def _needs_copy(self, log: _CommitLog) -> bool:
        base, deltas = _active_commits(log.commits)
        if not _MIN_CHANGES <= len(deltas) < _MAX_CHANGES:
            return len(deltas) >= _MAX_CHANGES
        return 2 * estimated_bytes(self._scan(deltas)) >= estimated_bytes(
            self._scan(base)
        )

    def _commit(
        self, log: _CommitLog, generation: int, rows: DataFrame, kind: str, label: str
    ) -> _CommitLog:
        version = log.commits[-1].version + 1 if log.commits else 1
        commit = _Commit(version, kind, uuid.uuid4().hex, label)
        flagged_df = (
            rows if DELETED in rows.columns else rows.withColumn(DELETED, F.lit(False))
        )
        output_df = flagged_df.to(
            StructType.fromDDL(f"{self.schema}, {DELETED} boolean")
        )
        if self.keys:
            output_df = output_df.withColumn(
                _BUCKET, self._bucket()
            ).sortWithinPartitions(_BUCKET)
        output_df.write.parquet(f"{self.path}/data/{commit.folder}")
        filesystem.mark(
            self.spark, f"{self._marker_folder(generation)}/{commit.marker}"
        )
        return _CommitLog(generation, [*log.commits, commit])

    def _log(self) -> _CommitLog:
        """Load the log of the latest generation with a commit, found by exponential search."""

        def is_missing(generation: int) -> bool:
            return not filesystem.exists(self.spark, self._marker_folder(generation))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        log = self._generation(latest)
        return log if log.commits or not latest else self._generation(latest - 1)

    def _log_with(self, label: str, current_log: _CommitLog) -> _CommitLog | None:
        if label in current_log.labels:
            return current_log
        generations = current_log.generation and filesystem.list_names(
            self.spark, self._label_folder(label)
        )
        return self._generation(int(generations[0])) if generations else None

    def _generation(self, number: int) -> _CommitLog:
        markers = filesystem.list_names(self.spark, self._marker_folder(number))
        return _CommitLog(number, [_Commit.parse(marker) for marker in markers])

    def _marker_folder(self, generation: int) -> str:
        return (
            f"{self.path}/commits-{generation}"
            if generation
            else f"{self.path}/commits"
        )

    def _label_folder(self, label: str) -> str:
        return f"{self.path}/labels/of-{quote(label, safe='')}"


def _active_commits(commits: list[_Commit]) -> tuple[list[_Commit], list[_Commit]]:
    """Return the commits holding the current rows: the latest snapshot and the deltas after it."""
    snapshot_index = max(
        (i for i, commit in enumerate(commits) if commit.kind == _WHOLE), default=0
    )
    return commits[snapshot_index : snapshot_index + 1], commits[snapshot_index + 1 :]
