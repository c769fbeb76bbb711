"""Read a shop's Parquet tables with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_DELIVERED_FILES_SCHEMA = "file_name string, uploaded_at timestamp_ntz, csv_text string"

# The columns that the library reads. Source tables may have additional columns.
SCHEMAS = {
    "purchases": (
        "invoice_id long, customer_id long, products string, "
        "purchased_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "target_customers": "customer_id long, listed_at timestamp_ntz",
    "purchase_files": _DELIVERED_FILES_SCHEMA,
    "customer_files": _DELIVERED_FILES_SCHEMA,
    "lookup_requests": "request_id long, customer_id long, requested_at timestamp_ntz",
    "score_requests": "request_id long, customer_id long, product_id string",
    "core_range": "product_id string, in_stock boolean, featured boolean",
    "orders": "o_orderkey long, o_custkey long",
    "lineitem": "l_orderkey long, l_partkey long",
    "customer": "c_custkey long",
}

_FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class Shop:
    """Reads tables from ``folder``, each a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def stream(self, name: str, files_per_batch: int = _FILES_PER_BATCH) -> DataFrame:
        """Read the table as a file stream, including files that are added later."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # File streams accept a single file only as a glob pattern, which also matches a directory.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    def location(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"
