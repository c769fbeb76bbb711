"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema, including any extra columns. Empty input yields empty
output, long texts are not truncated, and rows with a null id are processed like any other.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketrank.llm.exact_dedup import drop_exact_duplicates
from basketrank.llm.near_dedup import drop_near_duplicates
from basketrank.llm.quality_rules import QualityRules
from basketrank.llm.queries import pack_into_pieces, read_table
from basketrank.llm.secret_scan import SecretLedger
from basketrank.plans.scratch import materialize_with_cleanup, new_scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts."""
    return QualityRules().filter(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate texts and rows, keeping the longest text with ties broken by smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any rows. Null texts stay null."""
    return SecretLedger(spark, new_scratch_path(spark)).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed piece, with its token ids and position.

    A null text is encoded as just the end-of-text token.
    """
    return pack_into_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
