"""Resumable, partitioned export of recommendations for every customer with purchases.

The output directory contains the fitted ``model``, its ``history`` hash-partitioned by customer,
CSV recommendations for each completed partition in ``lists``, and a marker file for each completed
step in ``progress``. A step without a marker is rerun from scratch, so no customer is skipped or
duplicated.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from basketrank import filesystem
from basketrank.columns import CUSTOMER, RECOMMENDED_PRODUCTS
from basketrank.functions.hashing import bucket
from basketrank.jobs.exports import LIST_HEADER
from basketrank.models import RecommenderModel
from basketrank.operators.lists import join_lists
from basketrank.plans.scratch import scratch_scope
from basketrank.sources.outputs import OutputWriter

_PART = "part"
_PREPARED, _COMPLETE = "prepared", "complete"


@dataclass(frozen=True)
class ResumableExport:
    """Exports to ``outputs`` in at least two partitions of about ``part_size`` interactions."""

    spark: SparkSession
    outputs: OutputWriter
    part_size: int = 2_000_000_000

    def run(
        self, fit_model: Callable[[], RecommenderModel], max_parts: int | None = None
    ) -> bool:
        """Export pending partitions, up to ``max_parts``, and return whether all are complete.

        ``fit_model`` is called only if no earlier run has saved a model.
        """
        if _PREPARED not in self._finished():
            self._prepare(fit_model)
        completed_steps = self._finished()
        if _COMPLETE in completed_steps:
            return True
        model = RecommenderModel.load(self.outputs.location("model"))
        pending = [
            partition for partition in self._parts() if partition not in completed_steps
        ]
        for partition in pending[:max_parts]:
            self._export(model, partition)
        if max_parts is not None and len(pending) > max_parts:
            return False
        self._finish(_COMPLETE)
        return True

    def read(self) -> DataFrame:
        """Read the completed export as ``customer_id, recommended_products``."""
        if _COMPLETE not in self._finished():
            raise RuntimeError(f"The export in {self.outputs.folder} is not complete")
        paths = [f"lists/{partition}" for partition in self._parts()]
        schema = "{} long, {} string".format(*LIST_HEADER)
        return self.outputs.read_csv(self.spark, paths, schema).toDF(
            CUSTOMER, RECOMMENDED_PRODUCTS
        )

    def _prepare(self, fit_model: Callable[[], RecommenderModel]) -> None:
        with scratch_scope(self.spark):
            model = fit_model()
            model.write().overwrite().save(self.outputs.location("model"))
            n_partitions = max(2, ceil(model.history.count() / self.part_size))
            history_df = model.history.withColumn(
                _PART, bucket([CUSTOMER], n_partitions)
            )
            self.outputs.table("history", history_df, partition_by=_PART)
        self._finish(_PREPARED)

    def _export(self, model: RecommenderModel, partition: str) -> None:
        history_df = self.spark.read.parquet(
            self.outputs.location(f"history/{partition}")
        )
        model_cols = [*model.getPairCols(), model.getTargetCol()]
        with scratch_scope(self.spark):
            ranked_df = model.with_history(history_df.toDF(*model_cols)).recommend()
            recs_df = join_lists(
                ranked_df.withColumnsRenamed(dict(zip(model_cols, history_df.columns)))
            )
            self.outputs.csv(f"lists/{partition}", recs_df.toDF(*LIST_HEADER))
        self._finish(partition)

    def _parts(self) -> list[str]:
        names = filesystem.list_names(self.spark, self.outputs.location("history"))
        return [name for name in names if name.startswith(f"{_PART}=")]

    def _finished(self) -> list[str]:
        return filesystem.list_names(self.spark, self.outputs.location("progress"))

    def _finish(self, step: str) -> None:
        filesystem.mark(self.spark, self.outputs.location(f"progress/{step}"))
