"""Ingest CSV files into typed tables and quarantine malformed records."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.columns import CUSTOMER
from basketrank.plans.joins import lookup_join
from basketrank.plans.scratch import materialize, scratch_scope
from basketrank.sources.csv_files import (
    FILE,
    valid_records,
    parse_customer_records,
    parse_purchase_records,
    rejected_records,
)
from basketrank.sources.outputs import OutputWriter
from basketrank.sources.stored_table import StoredTable


def transactions_table(spark: SparkSession, state_dir: str) -> StoredTable:
    """Return the table of valid purchase records in ``state_dir``."""
    schema = "file_name string, customer_id long, products string"
    return StoredTable(spark, f"{state_dir}/transactions", schema)


def quarantine_table(spark: SparkSession, state_dir: str) -> StoredTable:
    """Return the table of rejected purchase records in ``state_dir``."""
    schema = "file_name string, reason string, line string"
    return StoredTable(spark, f"{state_dir}/quarantine", schema)


def load_purchases(lines_df: DataFrame, state_dir: str) -> DataFrame:
    """Append records from new files to the transactions table and return the full table.

    Files are identified by name. Transactions are committed last, so retrying an interrupted load
    reprocesses the file without duplicating records that are already quarantined.
    """
    spark = lines_df.sparkSession
    transactions = transactions_table(spark, state_dir)
    quarantine = quarantine_table(spark, state_dir)
    batch_id = uuid.uuid4().hex
    with scratch_scope(spark):
        records_df = materialize(
            parse_purchase_records(_filter_new_files(lines_df, transactions))
        )
        quarantine.append(
            _filter_new_files(rejected_records(records_df), quarantine), batch_id
        )
        transactions.append(valid_records(records_df), batch_id)
    return transactions.read()


def load_customers(lines_df: DataFrame, writer: OutputWriter) -> DataFrame:
    """Overwrite the deduplicated customers table, with each one's record count in ``listings``."""
    records_df = materialize(parse_customer_records(lines_df))
    writer.table("rejected_customers", rejected_records(records_df))
    customers_df = (
        valid_records(records_df).groupBy(CUSTOMER).agg(F.count("*").alias("listings"))
    )
    return writer.table("customers", customers_df)


def _filter_new_files(df: DataFrame, table: StoredTable) -> DataFrame:
    return lookup_join(
        df, materialize(table.read().select(FILE).distinct()), FILE, "left_anti"
    )
