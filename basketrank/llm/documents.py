"""Column definitions for the documents table, and helpers to apply keep/drop verdicts to rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrank.plans.joins import sparse_join
from basketrank.plans.scratch import materialize

DOC_ID = "doc_id"
TEXT = "text"
LANG = "lang"
SOURCE = "source"
N_CHARS = "n_chars"
KEY = "key"
ROW = "row"
COPIES = "copies"
KEPT = "kept"


def doc_id() -> Column:
    """Return the document id cast to a 64-bit integer."""
    return F.col(DOC_ID).cast("long").alias(DOC_ID)


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(TEXT, F.lit("")).alias(TEXT)


def text_bytes() -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias(TEXT)


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias(ROW)


def document_key() -> Column:
    """Return a non-null composite key that sorts by document id, nulls last.

    A text hash distinguishes different texts with the same or a null id. Duplicate rows have the
    same key.
    """
    return F.struct(
        F.col(DOC_ID).isNull().alias("anonymous"),
        doc_id(),
        F.xxhash64(TEXT).alias("variant"),
    ).alias(KEY)


KEY_TYPE = f"struct<anonymous: boolean, {DOC_ID}: long, variant: long>"


def expand_verdicts(verdicts: DataFrame) -> DataFrame:
    """Explode each key's verdict into ``copies`` rows, of which only the first can be ``kept``."""
    copy_number = F.explode(F.sequence(F.lit(1).cast("long"), COPIES))
    return (
        verdicts.withColumn("_copy", copy_number)
        .withColumns(
            {DOC_ID: F.col(KEY)[DOC_ID], KEPT: F.col(KEPT) & (F.col("_copy") == 1)}
        )
        .drop("_copy")
    )


def filter_kept_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each key marked as kept.

    :param verdicts: a materialized table of ``key, copies, kept``.
    """
    keyed = docs.select(document_key(), row_struct())
    is_kept = F.col(KEPT)
    has_duplicates = F.col(COPIES) > 1
    excluded_keys = materialize(verdicts.filter(~is_kept | has_duplicates).select(KEY))
    rows = sparse_join(keyed, excluded_keys, KEY, "left_anti")
    dedup_keys = verdicts.filter(is_kept & has_duplicates).select(KEY)
    if not dedup_keys.isEmpty():
        first = F.min_by(ROW, F.to_json(ROW)).alias(ROW)
        rows = rows.union(
            sparse_join(keyed, dedup_keys, KEY, "left_semi").groupBy(KEY).agg(first)
        )
    return rows.select(f"{ROW}.*")
