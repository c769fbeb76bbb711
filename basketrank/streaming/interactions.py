"""Streaming jobs that maintain the models' input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import (
    BASKET,
    COUNT,
    CUSTOMER,
    INVOICE,
    PAIR_KEYS,
    PRODUCT_A,
    PRODUCT_B,
    PURCHASED_AT,
)
from basketrank.jobs.ingest import quarantine_table
from basketrank.operators.baskets import explode_baskets
from basketrank.operators.copurchase import compute_support_delta
from basketrank.plans.scratch import materialize
from basketrank.sources.csv_files import (
    FILE,
    valid_records,
    split_text_lines,
    parse_purchase_records,
    rejected_records,
)
from basketrank.sources.stored_table import StoredTable
from basketrank.streaming.job import StreamJob, deduplicate_stream

_PAIR_SCHEMA = "customer_id long, product_id string"


def deduplicate_baskets(purchases: DataFrame, folder: str) -> StreamJob:
    """Append baskets deduplicated on invoice, customer and basket text, with no lateness limit."""
    schema = "invoice_id long, customer_id long, products string"
    table = StoredTable(purchases.sparkSession, f"{folder}/baskets", schema)
    baskets = deduplicate_stream(purchases, [INVOICE, CUSTOMER, BASKET])
    return StreamJob(baskets, folder, table.append, table)


def keep_counts(purchases: DataFrame, folder: str) -> StreamJob:
    """Maintain ``purchase_count`` and ``last_purchased_on`` for each customer-product pair."""
    schema = f"{_PAIR_SCHEMA}, purchase_count long, last_purchased_on date"
    table = StoredTable(purchases.sparkSession, f"{folder}/counts", schema, PAIR_KEYS)
    last_date = F.max(F.to_date(PURCHASED_AT)).alias("last_purchased_on")
    counts = (
        explode_baskets(purchases)
        .groupBy(PAIR_KEYS)
        .agg(F.count("*").alias(COUNT), last_date)
    )
    return StreamJob(counts, folder, table.upsert, table)


def keep_counts_from_files(files: DataFrame, folder: str) -> StreamJob:
    """Maintain ``purchase_count`` and ``n_files`` from a stream of ``file_name, csv_text`` rows.

    ``sources.csv_files.read_file_stream`` returns such a stream. Files are deduplicated by name,
    and malformed records are written to the job's quarantine table.
    """
    spark = files.sparkSession
    schema = f"{_PAIR_SCHEMA}, purchase_count long, n_files long"
    table = StoredTable(spark, f"{folder}/counts", schema, PAIR_KEYS)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        records = materialize(parse_purchase_records(split_text_lines(batch_df)))
        quarantine_table(spark, folder).append(rejected_records(records), label)
        by_pair = explode_baskets(valid_records(records)).groupBy(PAIR_KEYS)
        increments = by_pair.agg(
            F.count("*").alias(COUNT), F.count_distinct(FILE).alias("n_files")
        )
        table.add(increments, label)

    return StreamJob(files.dropDuplicates([FILE]), folder, process_batch, table)


def keep_pair_support(purchases: DataFrame, folder: str) -> StreamJob:
    """Maintain each product pair's support: the number of customers who bought both products.

    Only a customer's first purchase of a product affects support. It is paired with their history.
    """
    spark = purchases.sparkSession
    history = StoredTable(spark, f"{folder}/history", _PAIR_SCHEMA)
    schema = "product_a string, product_b string, support long"
    pairs = StoredTable(spark, f"{folder}/pairs", schema, [PRODUCT_A, PRODUCT_B])

    def process_batch(first_purchases: DataFrame, label: str) -> None:
        pairs.add(
            compute_support_delta(history.read(before=label), first_purchases), label
        )
        history.append(first_purchases, label)

    return StreamJob(
        deduplicate_stream(explode_baskets(purchases), PAIR_KEYS),
        folder,
        process_batch,
        pairs,
    )
