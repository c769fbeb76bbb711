"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for scoring texts.

Spark counts the n-grams and writes them to shared storage as sorted hash arrays. Scoring tasks
memory-map and search those arrays, so scoring needs neither a shuffle nor a model broadcast.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.filesystem import get_absolute_uri
from basketrank.llm.arrays import hash_columns, sizes_to_offsets, split_batches
from basketrank.llm.documents import DOC_ID, TEXT, doc_id, text_bytes
from basketrank.llm.hash_arrays import ShardedHashTable
from basketrank.llm.ngram_counts import BATCH_BYTES, NgramCounts, count_ngrams
from basketrank.plans.scratch import new_scratch_path

# Discounts for counts of 0, 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_MANIFEST = "model.json"
_SCORES_SCHEMA = (
    f"{DOC_ID} long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A word-level n-gram model with Kneser-Ney smoothing.

    Tokenization lowercases A-Z, splits on ASCII whitespace and appends an end token. A null or
    empty text yields only the end token, and long texts are not truncated. Every row is counted and
    scored, including duplicates and rows with null ids, and identical texts get the same score.
    Other columns are ignored. All out-of-vocabulary words map to a single token, so a model fitted
    on an empty table assigns probability 1 to every text.
    """

    counts: NgramCounts

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        order: int = 3,
        shard_tokens: int = 2**21,
    ) -> "KneserNeyModel":
        """Fit a model by counting all n-grams of ``docs`` up to ``order``.

        :param folder: output directory; defaults to scratch space with the application's lifetime.
        :param shard_tokens: training tokens per shard, which bounds per-task memory.
        """
        if min(order, shard_tokens) < 1:
            raise ValueError("order and shard_tokens must be positive")
        folder = get_absolute_uri(
            docs.sparkSession, folder or new_scratch_path(docs.sparkSession)
        )
        counts = count_ngrams(docs, folder, order, shard_tokens)
        fs, path = arrow_fs.FileSystem.from_uri(folder)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{_MANIFEST}") as file:
            file.write(json.dumps(asdict(counts)).encode())
        return cls(counts)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        """Load a model saved by :meth:`fit` from its original ``folder`` or a copy of it."""
        folder = get_absolute_uri(spark, folder)
        fs, path = arrow_fs.FileSystem.from_uri(folder)
        with fs.open_input_stream(f"{path}/{_MANIFEST}") as file:
            return cls(NgramCounts(**json.loads(file.read()) | {"folder": folder}))

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the training data."""
        return self.counts.total()

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+ at the given n-gram order."""
        _, n1, n2, n3, n4, _ = self.counts.histogram(order).tolist()
        if n1 and n2 and n3:
            y = n1 / (n1 + 2 * n2)
            estimates = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
            if min(estimates) > 0:
                return np.array([0.0, *estimates])
        return np.array(FALLBACK_DISCOUNTS)

    def score(self, docs: DataFrame, pseudo_count: float = 0.1) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, unigram_score, score, perplexity`` for each row.

        ``score`` is the log10 probability of the text. ``unigram_score`` is a baseline: the log10
        probability under a unigram model with additive smoothing by ``pseudo_count``.
        """
        ngrams = self.counts
        orders = range(1, ngrams.order + 1)
        discounts = [self.discounts(order) for order in orders]
        hist = ngrams.histogram(1)
        vocab_size = int(hist[1:].sum()) + 1
        empty_context_counts = np.array(
            [[ngrams.total(1), hist[1], hist[2], hist[3:].sum()]]
        )
        unigram_total = self.n_tokens + pseudo_count * vocab_size

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = ngrams.vocabulary()
            tables = [ngrams.table(n) for n in orders]
            for batch in split_batches(batches, TEXT, BATCH_BYTES):
                texts = batch[TEXT].to_pylist()
                token_ids, positions, counts, n_tokens = ngrams.number_tokens(
                    vocabulary, texts
                )
                probs = 1 / vocab_size
                context_counts = empty_context_counts
                for order, table, discount in zip(orders, tables, discounts):
                    ngram_rows = _lookup_ngram_counts(table, token_ids, order)
                    probs = _interpolate(
                        ngram_rows[positions, 0], context_counts, discount, probs
                    )
                    context_counts = ngram_rows.take(positions - 1, axis=0)[:, 1:]
                per_token = {
                    "n_known": (counts > 0).astype(np.int64),
                    "unigram_score": np.log10((counts + pseudo_count) / unigram_total),
                    "score": np.log10(probs),
                }
                starts = sizes_to_offsets(n_tokens)[:-1]
                sums = {
                    name: np.add.reduceat(terms, starts)
                    for name, terms in per_token.items()
                }
                yield pa.record_batch(
                    {DOC_ID: batch[DOC_ID], "n_tokens": n_tokens, **sums}
                )

        scored = docs.select(doc_id(), text_bytes()).mapInArrow(
            score_partition, _SCORES_SCHEMA
        )
        return scored.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


def _lookup_ngram_counts(
    table: ShardedHashTable, token_ids: np.ndarray, order: int
) -> np.ndarray:
    """Look up the counts of the n-gram ending at each position."""
    return table.find(
        hash_columns(np.roll(token_ids, lag) for lag in reversed(range(order)))
    )


def _interpolate(
    counts: np.ndarray,
    context_counts: np.ndarray,
    discounts: np.ndarray,
    lower_probs: np.ndarray | float,
) -> np.ndarray:
    """Interpolate each token's discounted probability with its lower-order probability.

    The discounted mass is redistributed according to ``lower_probs``. Unseen contexts back off
    entirely to the lower order.
    """
    total, n1, n2, n3_plus = context_counts.T
    backoff_mass = discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
    discounted = counts - discounts[np.minimum(counts, 3)]
    return np.where(
        total > 0,
        (discounted + backoff_mass * lower_probs) / np.maximum(total, 1),
        lower_probs,
    )
