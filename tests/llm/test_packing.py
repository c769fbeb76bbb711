"""Tests for harmonic sequence packing against reference tokenization of the full texts."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketrank.llm.packing import ID_TYPE, HarmonicPacker, Piece, explode_pieces
from basketrank.llm.queries import packed_pieces, get_vocabulary_path
from basketrank.llm.tokenizer_files import TokenizerFile
from tests.llm.corpora import EDGE_CASE_ROWS, documents, tokenizer_edge_cases
from tests.support import rows

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def encode_all(texts, tokenizer_name=BYTE_LEVEL_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, 0], ID_TYPE) for ids in encoded]


def sum_contiguous_lengths(pieces, key_col, offset_col):
    """Return the total piece length per key, asserting that offsets are contiguous from 0."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == end_offsets[piece[key_col]]
        end_offsets[piece[key_col]] += piece.length
    return end_offsets


def test_each_sample_token_is_packed_exactly_once(spark, sample_dir, sample_texts):
    ids_by_doc = dict(zip(sample_texts, encode_all(sample_texts.values())))
    pieces = packed_pieces(spark, sample_dir).collect()
    assert sum_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids_by_doc[doc_id]) for doc_id in ids_by_doc
    }
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start :][: piece.length].tobytes()
        )
        assert piece.doc_tokens == len(token_ids)
    sequence_lengths = list(
        sum_contiguous_lengths(pieces, "sequence_id", "offset").values()
    )
    assert max(sequence_lengths) <= 1024 and np.mean(sequence_lengths) > 0.98 * 1024


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_packs_all_edge_case_rows(odd_docs, name):
    packer = HarmonicPacker(capacity=100)
    expected = Counter()
    for (doc_id, *_), ids in zip(
        EDGE_CASE_ROWS, encode_all([row[1] for row in EDGE_CASE_ROWS], name)
    ):
        starts = np.cumsum([0, *packer.cut(len(ids))])
        expected.update(
            (doc_id, a, ids[a:b].tobytes()) for a, b in zip(starts, starts[1:])
        )
    pieces = explode_pieces(packer.pack(odd_docs, get_vocabulary_path(name))).collect()
    assert (
        Counter((piece.doc_id, piece.start, piece.ids) for piece in pieces) == expected
    )
    assert max(sum_contiguous_lengths(pieces, "sequence_id", "offset").values()) <= 100


def test_cached_chunk_encoding_matches_full_text_encoding():
    texts = [
        *tokenizer_edge_cases(),
        *(f"a{chr(n)}a 1{chr(n)}. {chr(n)}" for n in range(0x600)),
        "a" * 999,
    ]
    tokenizer = TokenizerFile.read(get_vocabulary_path(BYTE_LEVEL_TOKENIZER))
    assert len(tokenizer.ranks) == 50_256
    encoded = tokenizer.encoder().encode([text.encode() for text in texts])
    assert encoded.to_pylist() == [ids[:-1].tolist() for ids in encode_all(texts)]


def test_size_class_emits_sequence_at_fixed_piece_count():
    packer = HarmonicPacker(capacity=12, max_padding=1)
    pieces = [
        Piece(n, 0, length, length, b"")
        for n, length in enumerate([5, 4, 7, 6, 4, 3, 4, 5])
    ]
    packed_lengths = [
        [piece.length for piece in sequence] for sequence in packer.fill(pieces)
    ]
    assert packed_lengths == [[7], [5, 6], [4, 4, 4], [5, 3]]
    assert list(packer.cut(31)) == [12, 12, 7]


@given(st.integers(1, 5000))
def test_piece_lengths_fill_size_class_within_padding_limit(n_tokens):
    lengths = list(HarmonicPacker().cut(n_tokens))
    assert sum(lengths) == n_tokens
    assert all(length * (1024 // length) >= 0.96 * 1024 for length in lengths)


@pytest.mark.parametrize("text, tail", [("a b", [0, 9, 9, 9]), ("a b c", [0])])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, tail):
    packer = HarmonicPacker(capacity=6, max_padding=1, pad_id=9)
    (sequence,) = packer.pack(
        documents(spark, [(1, text)]), get_vocabulary_path(BYTE_LEVEL_TOKENIZER)
    ).collect()
    assert (
        np.frombuffer(sequence.ids, ID_TYPE).tolist()[sequence.n_tokens - 1 :] == tail
    )


def test_empty_input_returns_no_sequences(no_docs):
    assert (
        rows(HarmonicPacker().pack(no_docs, get_vocabulary_path(BYTE_LEVEL_TOKENIZER)))
        == []
    )
