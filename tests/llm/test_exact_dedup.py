"""Tests for block-based exact deduplication against a reference that groups by text."""

import hashlib
from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from basketrank.llm import exact_dedup
from basketrank.llm.exact_dedup import find_exact_duplicates
from basketrank.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    run_corpus_sql,
    split_words,
)
from tests.support import assert_same_table, rows


def reference_exact_dedup(records):
    groups = defaultdict(list)
    for doc_id, text, *_ in records:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return sort_nulls_first(
        [
            (
                doc_id,
                min(group)[-1],
                len(group),
                i == 0,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for text, group in groups.items()
            for i, (_, _, doc_id) in enumerate(sorted(group))
        ]
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(EXACT_COPIES_SQL, sample_dir)
    assert_same_table(exact_copies(spark, sample_dir).toArrow(), expected)


def test_edge_case_rows_match_reference(odd_docs):
    assert rows(
        find_exact_duplicates(odd_docs, block_bytes=50_000)
    ) == reference_exact_dedup(EDGE_CASE_ROWS)


def test_dedup_is_exact_with_hash_collisions_and_hot_blocks_spanning_partitions(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_route", lambda: F.xxhash64("content") % 2)
    configure(
        {
            "spark.sql.shuffle.partitions": 5,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    texts = ["".join(letters) for n in range(7) for letters in product("ab", repeat=n)]
    records = [*enumerate([*texts, *["ab ab a"] * 150, "éé", "é é"]), (40, texts[40])]
    actual = find_exact_duplicates(documents(spark, records), block_bytes=2)
    assert rows(actual) == reference_exact_dedup(records)


def test_empty_input_returns_no_rows(no_docs):
    assert rows(find_exact_duplicates(no_docs)) == []
