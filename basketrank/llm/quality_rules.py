"""Quality rules with adaptive thresholds per language and source.

Each signal is summarised per language and source in a DDSketch (Masson et al., VLDB 2019), a
histogram with logarithmic buckets. Sketches merge by adding counts, so they are independent of
partitioning, and sketches from several batches can be stored and combined. Outlier fences are
derived from each group's quartiles and joined back to its documents. When a signal is 0 for most
of a group, the quartiles say little about its spread, so the 90th percentile is used instead.

Only built-in functions are used, and the text column is never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrank.llm.documents import DOC_ID, KEPT, LANG, ROW, SOURCE, doc_id, row_struct
from basketrank.llm.text_counts import compute_text_counts, ratio_or_zero
from basketrank.plans.joins import lookup_join
from basketrank.plans.scratch import materialize

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Ratio between a bucket's bounds, which limits the relative error of a quantile to 1%.
_SKETCH_GAMMA = 1.01 / 0.99
# Smaller values, including 0, share one bucket.
_SKETCH_MIN_VALUE = 1e-6
# Upper quantile for the spread of a signal whose median is 0. Any higher, and a few low-quality
# texts would widen the fence that is meant to reject them.
_TAIL_QUANTILE = 0.9


@dataclass(frozen=True)
class Signal:
    """A ratio of two text counts, flagged when too high or, if ``two_sided``, too low.

    ``min_spread`` is a lower bound on the spread. Without it, a group in which almost no text
    contains a symbol would reject every text that does.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.04),
    Signal("capitals", "n_capitals", "word_chars", 0.06),
    Signal("marks", "n_marks", "word_chars", 0.04),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """Rejects texts that fail the base rules or are outliers within their group.

    A null or empty text has no words and fails the base rules. A null language or source forms its
    own group. Fences are inclusive. Every row is evaluated and counted, including duplicates and
    rows without an id. Other columns are not read; empty input returns no rows.

    :param reach: distance from the quartiles to the fences, in multiples of the spread. The spread
        is the interquartile range, or the 90th percentile if the median of ten or more texts is 0.
    :param min_group: minimum number of texts passing the base rules. A smaller source falls back
        to the merged sketch of its language, and a smaller language to that of the corpus.
    :param min_words: base rule; minimum word count.
    :param max_repeat_percent: base rule; maximum percentage of words in repeated trigrams.
    """

    signals: Sequence[Signal] = SIGNALS
    reach: float = 3.0
    min_group: int = 100
    min_words: int = 50
    max_repeat_percent: int = 50

    def judge(
        self, docs: DataFrame, prior_sketches: DataFrame | None = None
    ) -> DataFrame:
        """Return each row's ``doc_id``, base counts, ``base_failed``, ``kept`` and ``outliers``.

        ``outliers`` lists the signals outside their fences, and is empty if the base rules failed.

        :param prior_sketches: sketches from other batches to merge with the sketch of ``docs``.
        """
        evaluated = self._judge(docs, doc_id(), prior_sketches)
        return evaluated.select(DOC_ID, *BASE_COUNTS, "base_failed", KEPT, "outliers")

    def filter(
        self, docs: DataFrame, prior_sketches: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of ``docs`` that :meth:`judge` keeps, unchanged."""
        return (
            self._judge(docs, row_struct(), prior_sketches)
            .filter(KEPT)
            .select(f"{ROW}.*")
        )

    def sketch(self, docs: DataFrame) -> DataFrame:
        """Build sketches as ``group, signal, bucket, n_docs``. Union two results to merge them."""
        return self._sketch(self._measure(docs))

    def fences(self, sketches: DataFrame) -> DataFrame:
        """Return ``group, fences``: the lower and upper bound of every signal for each group."""
        scoped = sketches.withColumn("scope", F.explode(_scopes(F.col("group"))))
        merged = scoped.groupBy("scope", "signal", "bucket").agg(
            F.sum("n_docs").alias("n_docs")
        )
        by_signal = F.map_from_entries(
            F.collect_list(F.struct("signal", self._fence()))
        )
        by_scope = (
            _estimate_quartiles(merged)
            .groupBy("scope")
            .agg(F.max("n_docs").alias("n_docs"), by_signal.alias("fences"))
            .filter((F.col("n_docs") >= self.min_group) | (F.col("scope.depth") == 0))
        )
        candidates = lookup_join(
            scoped.select("group", "scope").distinct(), materialize(by_scope), "scope"
        )
        return candidates.groupBy("group").agg(
            F.max_by("fences", "scope.depth").alias("fences")
        )

    def _measure(self, docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
        group = F.struct(
            *(F.col(name).cast("string").alias(name) for name in (LANG, SOURCE))
        )
        passthrough_cols = (*passthrough_cols, group.alias("group"))
        signal_cols = [
            name for signal in self.signals for name in (signal.count, signal.per)
        ]
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return compute_text_counts(docs, *passthrough_cols).select(
            *docs.select(*passthrough_cols).columns,
            *dict.fromkeys([*BASE_COUNTS, *signal_cols]),
            ((n_words < self.min_words) | is_repetitive).alias("base_failed"),
        )

    def _values(self) -> Column:
        values = [ratio_or_zero(signal.count, signal.per) for signal in self.signals]
        return F.map_from_arrays(
            F.lit([signal.name for signal in self.signals]), F.array(values)
        )

    def _sketch(self, metrics: DataFrame) -> DataFrame:
        values = metrics.filter(~F.col("base_failed")).select(
            "group", F.explode(self._values()).alias("signal", "value")
        )
        bucket = F.ceil(
            F.log(F.greatest("value", F.lit(_SKETCH_MIN_VALUE)))
            / math.log(_SKETCH_GAMMA)
        )
        buckets = values.groupBy("group", "signal", bucket.alias("bucket"))
        return buckets.agg(F.count("*").alias("n_docs"))

    def _fence(self) -> Column:
        def build_fence(signal: Signal) -> Column:
            margin = self.reach * F.greatest("spread", F.lit(signal.min_spread))
            low = F.col("q1") - margin if signal.two_sided else F.lit(0.0)
            fence = F.struct(low.alias("low"), (F.col("q3") + margin).alias("high"))
            return F.when(F.col("signal") == signal.name, fence)

        return F.coalesce(*map(build_fence, self.signals))

    def _judge(
        self, docs: DataFrame, passthrough_col: Column, prior_sketches: DataFrame | None
    ) -> DataFrame:
        metrics = materialize(self._measure(docs, passthrough_col))
        sketches = materialize(self._sketch(metrics))
        if prior_sketches is not None:
            sketches = sketches.unionByName(prior_sketches)
        with_fences = lookup_join(
            metrics, materialize(self.fences(sketches)), "group", "left"
        )

        def is_outlier(signal: Column, value: Column) -> Column:
            fence = F.col("fences")[signal]
            return ~F.col("base_failed") & ~value.between(fence["low"], fence["high"])

        evaluated = with_fences.withColumn(
            "outliers", F.map_keys(F.map_filter(self._values(), is_outlier))
        )
        return evaluated.withColumn(
            KEPT, ~F.col("base_failed") & (F.size("outliers") == 0)
        )


def _scopes(group: Column) -> Column:
    """Return the corpus, language and source scopes that a group belongs to."""

    def build_scope(depth: int) -> Column:
        return F.struct(
            F.lit(depth).alias("depth"),
            F.when(F.lit(depth > 0), group[LANG]).alias(LANG),
            F.when(F.lit(depth > 1), group[SOURCE]).alias(SOURCE),
        )

    return F.array([build_scope(depth) for depth in range(3)])


def _estimate_quartiles(sketches: DataFrame) -> DataFrame:
    """Return ``scope, signal, n_docs, q1, q3, spread``. A sketch always has under 2,000 buckets."""
    window = Window.partitionBy("scope", "signal")
    cdf = F.sum("n_docs").over(window.orderBy("bucket")) / F.sum("n_docs").over(window)

    def quantile(q: float) -> Column:
        bucket = F.min(F.when(F.col("share") >= q, F.col("bucket")))
        return 2 * F.pow(F.lit(_SKETCH_GAMMA), bucket) / (_SKETCH_GAMMA + 1)

    q1, q3 = quantile(0.25), quantile(0.75)
    mostly_zero = quantile(0.5) < _SKETCH_MIN_VALUE * _SKETCH_GAMMA
    # In a tiny sample the tail quantile is the maximum, so an outlier would set its own fence.
    has_tail = (F.sum("n_docs") - 1) / F.sum("n_docs") >= _TAIL_QUANTILE
    spread = F.when(mostly_zero & has_tail, quantile(_TAIL_QUANTILE)).otherwise(q3) - q1
    return (
        sketches.withColumn("share", cdf)
        .groupBy("scope", "signal")
        .agg(F.sum("n_docs"), q1, q3, spread)
        .toDF("scope", "signal", "n_docs", "q1", "q3", "spread")
    )
