"""Validation and ingestion of incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession

from basketrank.jobs.ingest import load_customers, load_purchases
from basketrank.plans.scratch import resolve_output_folder
from basketrank.queries import sql
from basketrank.sources.csv_files import (
    audit_files,
    split_text_lines,
    parse_purchase_records,
)
from basketrank.sources.outputs import OutputWriter
from basketrank.sources.shop import Shop


def purchase_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each purchase file's valid records, and its invalid records by failure reason."""
    files = Shop(spark, data_dir).table("purchase_files")
    return audit_files(files, parse_purchase_records(split_text_lines(files)))


PURCHASE_FILE_AUDIT_SQL = sql.statement(
    """
    SELECT file_name, count(verdict) AS records,
           count(*) FILTER (verdict = 'no_column') AS no_column,
           count(*) FILTER (verdict = 'malformed') AS malformed,
           count(*) FILTER (verdict = 'bad_id') AS bad_id,
           count(*) FILTER (verdict = 'incomplete') AS incomplete,
           count(*) FILTER (verdict = 'usable') AS usable
    FROM purchase_files LEFT JOIN verdicts USING (file_name) GROUP BY file_name""",
    verdicts=f"""
    SELECT file_name, coalesce(problem, CASE WHEN customer_id IS NULL OR products IS NULL
                                             THEN 'incomplete' ELSE 'usable' END) AS verdict
    FROM ({sql.csv_records("purchase_files")})""",
)


def ingest_purchase_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load purchase files into a typed transactions table, quarantining unparseable records."""
    lines = split_text_lines(Shop(spark, data_dir).table("purchase_files"))
    return load_purchases(lines, resolve_output_folder(spark, output_dir))


INGEST_PURCHASE_FILES_SQL = f"""
    SELECT file_name, customer_id, products
    FROM ({sql.csv_records("purchase_files")}) WHERE problem IS NULL"""


def ingest_customer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load customer files into a deduplicated customer table, quarantining unparseable records."""
    lines = split_text_lines(Shop(spark, data_dir).table("customer_files"))
    return load_customers(lines, OutputWriter(resolve_output_folder(spark, output_dir)))


INGEST_CUSTOMER_FILES_SQL = f"""
    SELECT customer_id, count(*) AS listings
    FROM ({sql.csv_records("customer_files", "['CustomerID']")})
    WHERE problem IS NULL AND customer_id IS NOT NULL GROUP BY customer_id"""
