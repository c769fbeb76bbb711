"""Tests for tree-reduced byte-pair encoding: tiktoken parity and round trips."""

import base64
import hashlib
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from basketrank.llm import chunk_cache
from basketrank.llm.bpe import SPLIT_PATTERN, BytePairCodec
from basketrank.llm.bpe_trees import ForestEncoder, TreeEncoder, build_merge_table
from basketrank.llm.queries import token_digests, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    tokenizer_edge_cases,
)
from tests.support import rows, table

RANKS_FILE = "byte_bpe_50k.tiktoken"


def tiktoken_encoder(name=RANKS_FILE):
    lines = map(bytes.split, Path(get_vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def reference_bpe_encode(text, ranks):
    parts = [char.encode() for char in text]
    while ranks.keys() & (pairs := [a + b for a, b in pairwise(parts)]):
        _, i = min((ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_matches_tiktoken_and_round_trips(spark, sample_dir, sample_texts):
    encode = tiktoken_encoder()
    assert rows(token_digests(spark, sample_dir)) == [
        (
            doc_id,
            len(encode(text)),
            sha256(" ".join(map(str, encode(text)))),
            sha256(text),
        )
        for doc_id, text in sorted(sample_texts.items())
    ]


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_cases_and_long_matches_round_trip(spark, odd_docs, name):
    long_matches = [
        " " + "a" * 20_001,
        "ab" * 5000,
        " " * 3001 + "x",
        "0" * 777,
        "é" * 4000,
    ]
    extra_rows = list(enumerate(tokenizer_edge_cases() + long_matches, 100))
    docs = odd_docs.unionByName(documents(spark, extra_rows), allowMissingColumns=True)
    codec = BytePairCodec(spark, get_vocabulary_path(name))
    encode = tiktoken_encoder(name)
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS + extra_rows]
    expected = [(doc_id, encode(text), text.encode()) for doc_id, text in texts]
    assert rows(
        codec.encode(docs).withColumn("back", codec.decode("ids"))
    ) == sort_nulls_first(expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=6), unique=True, max_size=25),
    st.text("ab", min_size=1, max_size=40),
    st.text("ab", min_size=1, max_size=40),
)
def test_joined_encodings_match_encoded_concatenation_for_any_ranks(
    tokens, left, right
):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    encoder = TreeEncoder(ranks)
    joined = encoder.join(encoder.reduce(left.encode()), encoder.reduce(right.encode()))
    assert list(joined) == reference_bpe_encode(left + right, ranks)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=6), unique=True, max_size=25),
    st.lists(
        st.text("ab", min_size=1) | st.text("ab", min_size=55, max_size=75), max_size=8
    ),
)
def test_batched_matches_are_encoded_independently(tokens, texts):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    ids, offsets = ForestEncoder(ranks, build_merge_table(ranks)).encode(
        [t.encode() for t in texts]
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        [ranks[text.encode()]] if text in tokens else reference_bpe_encode(text, ranks)
        for text in texts
    ]


def test_full_cache_still_encodes_every_chunk(monkeypatch):
    def get_match_lengths(texts):
        return [
            [len(match) for match in regex.findall(SPLIT_PATTERN, text)]
            for text in texts
        ]

    monkeypatch.setattr(chunk_cache, "_MAX_CHUNKS", 3)
    cache = chunk_cache.ChunkCache(get_match_lengths, may_cut=True)
    for texts in (["a bb ccc dddd", ""], ["a eeeee  dddd\n\nbb"], [""], ["ff bb dddd"]):
        assert cache.encode(
            [text.encode() for text in texts]
        ).to_pylist() == get_match_lengths(texts)


def test_uncached_chunks_are_tokenized_once_in_bounded_batches():
    batch_sizes = []

    def encode_as_integers(chunks):
        batch_sizes.append(sum(map(len, chunks)))
        return [[int(chunk)] for chunk in chunks]

    cache = chunk_cache.ChunkCache(encode_as_integers, may_cut=True)
    numbers = list(range(100_000))
    for ids in (numbers[::2], numbers[::-1]):
        assert cache.encode([b"".join(b" %09d" % n for n in ids)]).to_pylist() == [ids]
    assert sum(batch_sizes) == 1_000_000
    assert max(batch_sizes) < 200_000


def test_cache_memory_is_bounded_for_texts_without_spaces():
    cache = chunk_cache.ChunkCache(
        lambda chunks: [[int(chunk[:4])] for chunk in chunks], may_cut=True
    )
    baseline_bytes = pa.total_allocated_bytes()
    for n in range(80):
        assert cache.encode([b"%04d" % n * 250_000]).to_pylist() == [[n]]
    assert pa.total_allocated_bytes() - baseline_bytes < 40_000_000


def test_batched_decoding_preserves_row_alignment(spark):
    codec = BytePairCodec(spark, get_vocabulary_path(RANKS_FILE))
    texts = [(doc_id, f"{doc_id} ," * 100_000 * (doc_id % 3)) for doc_id in range(7)]
    encoded = codec.encode(documents(spark, texts).coalesce(1))
    assert rows(encoded.select("doc_id", codec.decode("ids").cast("string"))) == texts


def test_decode_preserves_null_and_rejects_unknown_id(spark):
    codec = BytePairCodec(spark, get_vocabulary_path(RANKS_FILE))
    valid_df = table(spark, [(None,), ([],)], "ids array<int>")
    assert rows(valid_df.select(codec.decode("ids"))) == [(None,), (b"",)]
    with pytest.raises(PythonException, match="IndexError"):
        rows(table(spark, [([10**6],)], "ids array<int>").select(codec.decode("ids")))


def test_empty_input_returns_no_rows(spark, no_docs):
    assert (
        rows(BytePairCodec(spark, get_vocabulary_path(RANKS_FILE)).encode(no_docs))
        == []
    )
