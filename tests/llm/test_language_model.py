"""Tests for the Kneser-Ney model against a dictionary-based version of the textbook recursion."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.fs as arrow_fs
import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketrank.llm.arrays import hash_words, mix64
from basketrank.llm.hash_arrays import ShardedHashTable, resolve_mmap_path, write_shard
from basketrank.llm.language_model import FALLBACK_DISCOUNTS, KneserNeyModel
from basketrank.llm.ngram_counts import BATCHES_PER_FLUSH
from basketrank.llm.queries import language_model_scores
from tests.llm.corpora import EDGE_CASE_ROWS, sort_nulls_first
from tests.support import rows

START, END = "start", "end"


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {}
        self.discounts = {}
        self.totals = defaultdict(int)
        self.freed = defaultdict(float)
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            self.counts |= counts
            self.discounts[n] = self.estimate(Counter(counts.values()))
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]
            counts = Counter(ngram[1:] for ngram in counts)
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    @staticmethod
    def estimate(n):
        if not (n[1] and n[2] and n[3]):
            return FALLBACK_DISCOUNTS
        discounts = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        return [0, *discounts] if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def grams(self, text):
        padded = [START] * (self.order - 1) + reference_tokenize(text)
        return zip(*(padded[n:] for n in range(self.order)))

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.vocabulary) + 1)
        backoff_prob = self.chance(ngram[1:])
        count = self.counts.get(ngram, 0)
        if ngram[:-1] not in self.totals:
            return backoff_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + self.freed[ngram[:-1]] * backoff_prob) / self.totals[
            ngram[:-1]
        ]

    def score(self, text):
        return sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))


def test_sample_is_scored_using_only_the_training_split(
    spark, sample_dir, sample_texts
):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [
        text for doc_id, text in sample_texts.items() if doc_id not in held_out_ids
    ]
    reference = ReferenceModel(train_texts, 3)
    token_counts = Counter(t for text in train_texts for t in reference_tokenize(text))
    scored = language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scored) == sorted(sample_texts)
    for row in scored:
        counts = [
            token_counts[token]
            for token in reference_tokenize(sample_texts[row.doc_id])
        ]
        total = row.train_tokens + 0.1 * (len(token_counts) + 1)
        assert row[1:4] == (
            row.doc_id in held_out_ids,
            len(counts),
            sum(map(bool, counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / total) for c in counts)
        )
        assert row.score == pytest.approx(
            reference.score(sample_texts[row.doc_id]), rel=1e-12
        )
    assert scored[0].train_tokens == token_counts.total()
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


@pytest.mark.parametrize("order", [1, 2, 4])
def test_saved_model_of_any_order_scores_edge_case_rows(
    spark, odd_docs, tmp_path, order
):
    model_dir = str(tmp_path / "a modèl")
    KneserNeyModel.fit(odd_docs, model_dir, order, shard_tokens=5000)
    scored = rows(
        KneserNeyModel.load(spark, model_dir).score(odd_docs).select("doc_id", "score")
    )
    reference = ReferenceModel([row[1] for row in EDGE_CASE_ROWS], order)
    expected = sort_nulls_first(
        [(doc_id, reference.score(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    )
    assert scored == [
        (doc_id, pytest.approx(score, rel=1e-12)) for doc_id, score in expected
    ]


def test_scores_are_independent_of_batch_size(odd_docs, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    docs_df = odd_docs.coalesce(1)
    scored = rows(KneserNeyModel.fit(docs_df).score(docs_df).select("doc_id", "score"))
    reference = ReferenceModel([row[1] for row in EDGE_CASE_ROWS], 3)
    expected = sort_nulls_first(
        [(doc_id, reference.score(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    )
    assert len(EDGE_CASE_ROWS) > BATCHES_PER_FLUSH
    assert scored == [
        (doc_id, pytest.approx(score, rel=1e-12)) for doc_id, score in expected
    ]


@pytest.mark.parametrize(
    "context", [(START, START), (b"ba", b"ce"), (b"new", b"ba"), (b"x", b"y")]
)
def test_reference_probabilities_sum_to_one(context):
    reference = ReferenceModel([row[1] for row in EDGE_CASE_ROWS], 3)
    probs = [
        reference.chance((*context, word))
        for word in [*reference.vocabulary, b"unknown"]
    ]
    assert sum(probs) == pytest.approx(1)


def test_fit_and_score_handle_empty_input(odd_docs, no_docs):
    model = KneserNeyModel.fit(no_docs)
    assert set(
        rows(model.score(odd_docs).select("n_known", "score", "perplexity"))
    ) == {(0, 0, 1)}
    assert rows(model.score(no_docs)) == []


@given(
    st.lists(
        st.text("ab\0é \n\x1c", max_size=40).map(str.encode), min_size=1, max_size=8
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, n_words = hash_words(texts)
    words = [word for text in texts for word in text.split()]
    assert n_words.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@pytest.mark.parametrize("size", [1, 50, 5000, 300_000])
@pytest.mark.parametrize("share_rows", [False, True])
def test_shard_lookup_matches_only_stored_hashes(tmp_path, size, share_rows):
    known, unknown = np.sort(
        mix64(np.arange(2 * size, dtype=np.uint64)).reshape(2, -1) >> 1
    )
    counts = known % 700 + 1
    shard_file = write_shard(tmp_path.as_uri(), known, [counts], 1, share_rows)
    result = ShardedHashTable(tmp_path.as_uri(), {0: shard_file}, 1, 1).find(
        np.r_[unknown, ~known, known]
    )
    assert result[:, 0].tolist() == [0] * 2 * size + counts.tolist()


def test_remote_shard_is_downloaded_before_memory_mapping(spark, tmp_path):
    (tmp_path / "shard.hashes").write_bytes(b"12345678")
    remote_fs = arrow_fs.SubTreeFileSystem(str(tmp_path), arrow_fs.LocalFileSystem())
    local_path = Path(resolve_mmap_path(remote_fs, "shard.hashes"))
    assert local_path.parent != tmp_path and local_path.read_bytes() == b"12345678"
