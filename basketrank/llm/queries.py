"""Predefined corpus queries, each taking a SparkSession and a directory of Parquet tables.

They read ``documents`` (``doc_id, text, lang, source``), ``labels`` (``doc_id, quality``) and
``pages`` (``page_id, url, html``). Vocabulary files are loaded from ``tokenizer_dir``, which
defaults to the environment variable ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.llm.bpe import IDS, BytePairCodec
from basketrank.llm.documents import DOC_ID
from basketrank.llm.exact_dedup import find_exact_duplicates
from basketrank.llm.html_text import extract_main_text
from basketrank.llm.language_model import KneserNeyModel
from basketrank.llm.near_dedup import find_near_duplicates
from basketrank.llm.packing import HarmonicPacker, explode_pieces
from basketrank.llm.quality_classifier import (
    SCORE,
    QualityClassifier,
    extract_text_features,
)
from basketrank.llm.quality_rules import QualityRules
from basketrank.llm.secret_scan import BASE_RULES, FINDINGS, SecretLedger
from basketrank.plans.scratch import materialize, resolve_output_folder

_GOOD_QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer's vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes its language and source's rules."""
    return QualityRules().judge(read_table(spark, data_dir, "documents"))


def pack_into_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences; return each piece with its ids and their CRC-32."""
    sequences = HarmonicPacker().pack(
        docs, get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    )
    checksum = F.crc32(IDS).alias("ids_crc32")
    return explode_pieces(sequences).select(
        DOC_ID, "start", "length", checksum, "doc_tokens", "sequence_id", "offset", IDS
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop(IDS)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(
        spark, get_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return codec.encode(read_table(spark, data_dir, "documents")).select(
        DOC_ID,
        F.size(IDS).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col(IDS).cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode(IDS), 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the id to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       doc_id = keep_id AS kept,
       sha256(text) AS text_sha256
FROM squeezed
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def secret_spans(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Locate secrets in each document. Reuse a previous ``ledger_dir`` to avoid rescanning."""
    ledger = SecretLedger(spark, resolve_output_folder(spark, ledger_dir))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(FINDINGS, lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        DOC_ID,
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(FINDINGS)).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each document with a trigram language model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(one_in=10)
    model = KneserNeyModel.fit(docs.filter(~held_out), model_dir)
    return model.score(docs).select(
        DOC_ID,
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    features = materialize(
        extract_text_features(read_table(spark, data_dir, "documents"))
    )
    held_out = _is_held_out(one_in=5)
    model = QualityClassifier.fit(
        features, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col(SCORE) >= _GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(features).select(
        DOC_ID, held_out.alias("held_out"), SCORE, predicted
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard 0.8)."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def _is_held_out(one_in: int) -> Column:
    """Return whether a row is held out from training, by a checksum of its id. False if null."""
    return (F.crc32(F.col(DOC_ID).cast("string").cast("binary")) % one_in).eqNullSafe(0)
