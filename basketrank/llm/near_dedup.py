"""Near-duplicate detection using a Jaccard self-join on word shingles with Bayesian pruning.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012) in four steps:

1. Collapse texts with the same word sequence into one node, so exact duplicates are never paired.
2. Treat nodes that share a MinHash band as candidates. Compare their signatures incrementally and
   prune a pair as soon as it is unlikely to meet the threshold.
3. Fetch the text only for nodes with a surviving pair, and verify those pairs exactly.
4. Cluster the verified links into connected components.

Pairs are only generated within tasks. Nodes that are likely to match share a block of bounded size.
Step 2 emits the blocks each node must be compared with, and step 3 emits each node's link count and
one link that preserves connectivity. Skewed buckets and groups are split into tiles that are
distributed across tasks.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrank.llm.arrays import slice_by_size, iter_runs, split_batches
from basketrank.llm.documents import (
    COPIES,
    DOC_ID,
    KEPT,
    KEY,
    KEY_TYPE,
    TEXT,
    document_key,
    filter_kept_documents,
    expand_verdicts,
    text_bytes,
)
from basketrank.llm.minhash import JaccardMatcher, diff_from_majority
from basketrank.llm.tile_pairs import TileLayout
from basketrank.operators.graph import connected_components
from basketrank.plans.joins import lookup_join, split_by_bloom_filter, sparse_join
from basketrank.plans.limits import Limit, get_shuffle_partitions
from basketrank.plans.scratch import materialize_with_cleanup, materialize

# Number of texts on each side of a tile. Like the other limits, it does not affect results.
TEXTS_PER_TILE = Limit("spark.basketrank.tileTexts", 512)

# Longer texts are weighted as multiple texts, which also bounds a tile's size in bytes.
_TYPICAL_TEXT_BYTES = 8 << 10
_SIGNING_BYTES = 1 << 19
_TILE_BATCH_BYTES = 2 << 20

_NODE = "node"
_BUCKET = "bucket"
_BLOCK = "block"
_PARTNER = "partner"
_DIGEST = "digest"
_SIGNATURE = "signature"
_N_LINKS = "n_links"
_SIGNATURE_SCHEMA = f"{KEY} {KEY_TYPE}, {_DIGEST} binary, weight long, {_SIGNATURE} binary, buckets array<long>"


def find_near_duplicates(
    docs: DataFrame, test: JaccardMatcher = JaccardMatcher()
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, class_id, n_links, kept`` per row.

    ``n_links`` counts the other rows with a similarity at or above the threshold, including exact
    duplicates. Each cluster is a connected component of linked rows. Its ``class_id`` is its
    smallest id (nulls last), and that row is kept. Null, empty and blank texts are duplicates of
    each other. Duplicate rows link to each other, and at most one of them is kept. Long texts are
    not truncated. Other columns are dropped, and empty input returns no rows.
    """
    return expand_verdicts(_compute_dedup_verdicts(docs, test)).select(
        DOC_ID, "class_id", _N_LINKS, KEPT
    )


def drop_near_duplicates(
    docs: DataFrame, test: JaccardMatcher = JaccardMatcher()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` marks as kept, unchanged."""
    return filter_kept_documents(docs, _compute_dedup_verdicts(docs, test))


def _compute_dedup_verdicts(docs: DataFrame, test: JaccardMatcher) -> DataFrame:
    def compute() -> DataFrame:
        texts = docs.select(document_key(), text_bytes())
        signatures = materialize(
            texts.mapInArrow(partial(_compute_signatures, test), _SIGNATURE_SCHEMA)
        )
        nodes = _collapse_exact_duplicates(signatures)
        links = _verify_candidates(_find_candidate_blocks(nodes, test), texts, test)

        roots = connected_components(links.select(KEY, "linked_to")).toDF(KEY, "root")
        link_counts = links.groupBy(KEY).agg(F.sum(_N_LINKS).alias(_N_LINKS))
        linked_nodes = materialize(
            nodes.join(roots, KEY, "left")
            .join(link_counts, KEY, "left")
            .select(
                _DIGEST,
                F.coalesce("root", KEY).alias("root"),
                (F.zeroifnull(_N_LINKS) + F.col(COPIES) - 1).alias(_N_LINKS),
            )
            .filter(F.col(_N_LINKS) > 0)
        )
        row_counts = signatures.groupBy(KEY, _DIGEST).agg(F.count("*").alias(COPIES))
        root = F.coalesce("root", KEY)
        return lookup_join(row_counts, linked_nodes, _DIGEST, "left").select(
            KEY,
            COPIES,
            root[DOC_ID].alias("class_id"),
            F.zeroifnull(_N_LINKS).alias(_N_LINKS),
            (root == F.col(KEY)).alias(KEPT),
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def _collapse_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Deduplicate to one row per distinct word sequence.

    ``node`` is a compact surrogate key. A hash collision would only produce extra candidates.
    """
    first_aggs = [F.first(name).alias(name) for name in (_SIGNATURE, "buckets")]
    deduplicated = signatures.groupBy(_DIGEST).agg(
        F.min(KEY).alias(KEY),
        F.count("*").alias(COPIES),
        F.max("weight").alias("weight"),
        *first_aggs,
    )
    return materialize(deduplicated.withColumn(_NODE, F.xxhash64(_DIGEST)))


def _find_candidate_blocks(nodes: DataFrame, test: JaccardMatcher) -> DataFrame:
    """Return each node and its ``block``, once per ``partner`` block that may contain a match."""
    entries = nodes.select(_NODE, F.explode("buckets").alias(_BUCKET))
    buckets = entries.groupBy(_BUCKET).agg(
        F.count("*").alias("size"), F.min(_NODE).alias("least")
    )
    shared_buckets = materialize(buckets.filter(F.col("size") > 1))
    members = materialize(sparse_join(entries, shared_buckets, _BUCKET))
    node_blocks = _assign_blocks(nodes, members)

    n_strips = F.ceil(F.col("size") / TEXTS_PER_TILE.of(nodes))
    replicated = members.join(node_blocks, _NODE).withColumn(
        "other_strip", F.explode(F.sequence(F.lit(0), n_strips - 1))
    )
    # Keep each block within one strip, so it is reported only once per node and bucket.
    sides = F.pmod(F.xxhash64(_BLOCK, _BUCKET), n_strips), F.col("other_strip")
    tiles = _build_tiles(
        replicated, [_BUCKET], *sides, [_BLOCK, _NODE], F.length(_SIGNATURE)
    )
    candidates = tiles.mapInArrow(
        partial(_find_tile_candidates, test), f"{_NODE} long, partners array<long>"
    )
    partners = F.array_distinct(F.flatten(F.collect_list("partners")))
    merged = (
        candidates.groupBy(_NODE).agg(partners.alias(_PARTNER)).join(node_blocks, _NODE)
    )
    return materialize(merged.withColumn(_PARTNER, F.explode(_PARTNER)))


def _assign_blocks(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Assign nodes with candidates to blocks by smallest candidate id, salting oversized groups."""
    anchors = members.groupBy(_NODE).agg(F.min("least").alias("anchor"))
    with_anchor = materialize(nodes.drop("buckets", _DIGEST).join(anchors, _NODE))
    n_blocks = F.ceil(F.sum("weight") / TEXTS_PER_TILE.of(nodes)).alias("n_blocks")
    skewed = materialize(
        with_anchor.groupBy("anchor").agg(n_blocks).filter(F.col("n_blocks") > 1)
    )
    block = F.xxhash64("anchor", F.pmod(_NODE, F.coalesce("n_blocks", F.lit(1)))).alias(
        _BLOCK
    )
    with_block_count = lookup_join(with_anchor, skewed, "anchor", "left")
    return with_block_count.select(_NODE, block, KEY, COPIES, _SIGNATURE)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, test: JaccardMatcher
) -> DataFrame:
    """Verify candidates exactly and return ``key, n_links, linked_to`` per linked node and tile."""
    candidate_texts = split_by_bloom_filter(texts, candidates, KEY)[0].dropDuplicates(
        [KEY]
    )
    sides = F.col(_BLOCK), F.col(_PARTNER)
    tiles = _build_tiles(
        candidate_texts.join(candidates, KEY),
        [],
        *sides,
        [KEY, COPIES, TEXT],
        F.length(TEXT),
    )
    schema = f"{KEY} {KEY_TYPE}, {_N_LINKS} long, linked_to {KEY_TYPE}"
    return materialize(tiles.mapInArrow(partial(_find_tile_links, test), schema))


def _build_tiles(
    df: DataFrame,
    group_cols: list[str],
    side: Column,
    other_side: Column,
    payload_cols: list[str],
    n_bytes: Column,
) -> DataFrame:
    """Collect members into one row per group and unordered pair of sides, near side first."""
    tile_key = F.struct(
        *group_cols,
        F.least(side, other_side).alias("near"),
        F.greatest(side, other_side).alias("far"),
    )
    member = F.struct((side > other_side).alias("is_far"), *payload_cols, _SIGNATURE)
    return (
        df.select(
            tile_key.alias("tile"), member.alias("member"), n_bytes.alias("n_bytes")
        )
        .repartition(get_shuffle_partitions(df), "tile")
        .groupBy("tile")
        .agg(F.sort_array(F.collect_list("member")), F.sum("n_bytes"))
        .toDF("tile", "members", "n_bytes")
        .select(
            (F.col("tile.near") == F.col("tile.far")).alias("one_sided"),
            "members",
            "n_bytes",
        )
    )


def _compute_signatures(
    test: JaccardMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, TEXT, _SIGNING_BYTES):
        texts = batch[TEXT].to_pylist()
        signatures, buckets = test.sign(texts)
        yield pa.record_batch(
            {
                KEY: batch[KEY],
                _DIGEST: [
                    hashlib.sha256(b" ".join(text.split())).digest() for text in texts
                ],
                "weight": [len(text) // _TYPICAL_TEXT_BYTES + 1 for text in texts],
                _SIGNATURE: [signature.tobytes() for signature in signatures],
                "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
            }
        )


def _split_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile_slice in slice_by_size(batch["n_bytes"].to_numpy(), _TILE_BATCH_BYTES):
            yield batch[tile_slice]


def _build_tile_layout(tiles: pa.RecordBatch) -> TileLayout:
    sizes = tiles["members"].value_lengths().to_numpy()
    one_sided = tiles["one_sided"].to_numpy(zero_copy_only=False)
    is_far = tiles["members"].flatten().field("is_far").to_numpy(zero_copy_only=False)
    return TileLayout(
        np.repeat(np.arange(len(tiles)), sizes), np.repeat(one_sided, sizes), is_far
    )


def _to_signature_matrix(members: pa.StructArray) -> np.ndarray:
    buffer = b"".join(members.field(_SIGNATURE).to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.uint8).reshape(len(members), -1)


def _find_tile_candidates(
    test: JaccardMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in _split_tile_batches(batches):
        members = tiles["members"].flatten()
        nodes, blocks = (members.field(name).to_numpy() for name in (_NODE, _BLOCK))
        prune = partial(test.prune, _to_signature_matrix(members))
        for left, right in _build_tile_layout(tiles).witnesses(blocks, prune):
            symmetric_pairs = {
                _NODE: nodes[np.r_[left, right]],
                _PARTNER: blocks[np.r_[right, left]],
            }
            by_node = pa.table(symmetric_pairs).group_by(_NODE, use_threads=False)
            candidates = by_node.aggregate([(_PARTNER, "distinct")])
            yield from candidates.rename_columns([_NODE, "partners"]).to_batches()


def _find_tile_links(
    test: JaccardMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in _split_tile_batches(batches):
        members = tiles["members"].flatten()
        keys = members.field(KEY)
        copies = members.field(COPIES).to_numpy()
        sets = test.shingle_sets(members.field(TEXT).to_pylist())
        layout, signatures = _build_tile_layout(tiles), _to_signature_matrix(members)
        sizes = np.array([len(ids) for ids in sets])
        diffs = [
            diff
            for tile in iter_runs(layout.tile)
            for diff in diff_from_majority(sets[tile])
        ]
        n_links = np.zeros(len(members), np.int64)
        roots = np.arange(len(members))
        for pairs in layout.pairs():
            left, right = test.verify(sizes, diffs, *test.prune(signatures, *pairs))
            np.add.at(n_links, np.r_[left, right], copies[np.r_[right, left]])
            roots = _union_components(roots, left, right)
        links = pa.record_batch(
            {KEY: keys, _N_LINKS: n_links, "linked_to": keys.take(roots)}
        )
        yield links.filter(n_links > 0)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the ``left``/``right`` pairs and return the lowest index in each member's component."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
