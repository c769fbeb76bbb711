"""Tests for text statistics and adaptive quality rules."""

import re
from collections import Counter

import numpy as np
import pytest

from basketrank.llm.quality_rules import QualityRules, Signal
from basketrank.llm.queries import quality_verdicts, read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    prose,
    split_words,
)
from tests.support import rows


def reference_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_sample_counts_match_reference_and_verdicts_match_labels(
    spark, sample_dir, sample_texts
):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    expected = {
        doc_id: reference_base_counts(text) for doc_id, text in sample_texts.items()
    }
    assert {doc_id: row[1:7] for doc_id, row in verdicts.items()} == expected
    for label in read_table(spark, sample_dir, "labels").collect():
        verdict = verdicts[label.doc_id]
        assert verdict.kept == (label.quality == 1 and not verdict.base_failed)


def test_evaluates_all_edge_case_rows(odd_docs):
    actual = rows(QualityRules().judge(odd_docs))
    expected = sort_nulls_first(
        [(doc_id, *reference_base_counts(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    )
    assert actual == [(*row, not row[-1], []) for row in expected]


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    short_word_docs = [(n, prose(60, n), "en", "chat") for n in range(40)]
    long_word_docs = [(100 + n, prose(60, n, 9), "en", "chemistry") for n in range(10)]
    german_docs = [(200 + n, prose(60, n, 9), "de", f"blog{n}") for n in range(10)]
    outliers = [
        (300, prose(60, 0, 9), "en", "chat"),
        (301, prose(60, 0, 9), "en", "tiny"),
        (302, prose(60, 0).upper(), "en", "chat"),
        (303, prose(60, 0), "de", None),
    ]
    result_df = QualityRules(min_group=10).judge(
        documents(spark, short_word_docs + long_word_docs + german_docs + outliers)
    )
    assert rows(result_df.filter("NOT kept").select("doc_id", "outliers")) == [
        (300, ["word_length"]),
        (301, ["word_length"]),
        (302, ["capitals"]),
        (303, ["word_length"]),
    ]


def test_outlier_threshold_for_sparse_signal_is_per_source(spark):
    def make_text(seed, n_symbols):
        return prose(100, seed).replace(" ", "$ ", n_symbols)

    symbol_counts = {
        "prices": [0] * 32 + [10] * 6 + [20, 60],
        "news": [0] * 38 + [20, 60],
    }
    records = [
        (start + n, make_text(n, count), "en", source)
        for start, source in ((0, "prices"), (100, "news"))
        for n, count in enumerate(symbol_counts[source])
    ]
    result_df = QualityRules(min_group=10).judge(documents(spark, records))
    assert rows(result_df.filter("NOT kept").select("doc_id")) == [
        (39,),
        (138,),
        (139,),
    ]


def test_merged_sketches_estimate_quartiles_within_one_percent(spark):
    records = [(n, prose(60, n, 1 + n % 12)) for n in range(200)]
    rules = QualityRules(
        [Signal("length", "word_chars", "n_words", 0, two_sided=True)], reach=0
    )
    first, second = (
        rules.sketch(documents(spark, part)) for part in (records[:30], records[30:])
    )
    bounds = rules.fences(first.union(second)).first().fences["length"]
    lengths = [reference_base_counts(text)[1] / 60 for _, text in records]
    exact_quartiles = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    assert list(bounds) == pytest.approx(exact_quartiles, rel=0.0101)


def test_empty_input_returns_no_rows(no_docs):
    assert rows(QualityRules().judge(no_docs)) == []
