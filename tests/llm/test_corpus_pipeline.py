"""Per-stage and end-to-end tests for the corpus pipeline."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from basketrank.llm.packing import ID_TYPE
from basketrank.llm.queries import get_vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import rows

# Indices into EDGE_CASE_ROWS of the rows retained by each stage except the last.
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [0, 1, 2, 6, 7, 10, 12],
    "exact_dedup": [2, 5, 6, 8, 9, 10, 11, 12],
    "near_dedup": [0, 2, 3, 6, 8, 9, 10, 11],
    "secret_scan": range(len(EDGE_CASE_ROWS)),
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_returns_retained_edge_case_rows_unchanged(spark, odd_docs, name, stage):
    actual = stage(spark, odd_docs, "unused")
    expected = with_conflicting_columns(
        documents(spark, [EDGE_CASE_ROWS[i] for i in EXPECTED_IDS_BY_STAGE[name]])
    )
    assert actual.dtypes == expected.dtypes
    assert rows(actual) == rows(expected)


def test_packing_includes_every_edge_case_row(spark, odd_docs):
    pieces = corpus_pipeline.pack_sequences(spark, odd_docs, "unused")
    assert rows(pieces.filter("start = 0").select("doc_id")) == rows(
        odd_docs.select("doc_id")
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, no_docs, name, stage):
    assert rows(stage(spark, no_docs, "unused")) == []


def test_packed_output_is_filtered_deduplicated_and_redacted(spark, tmp_path):
    clean, exact_duplicate, near_duplicate, text_before_secret = (
        prose(200, seed) for seed in range(4)
    )
    texts = [
        clean,
        "too short",
        prose(200, 9).replace(" ", " | "),
        exact_duplicate,
        exact_duplicate.replace(" ", "  "),
        near_duplicate,
        f"{near_duplicate} postscript",
        # Dummy password for testing.
        f"{text_before_secret} password=made-up",
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, ID_TYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == {
        0: clean,
        4: texts[4],
        5: near_duplicate,
        7: f"{text_before_secret} [SECRET]",
    }
