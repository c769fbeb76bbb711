"""Test helpers for building small DataFrames and comparing results."""

from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketrank.queries import sql
from basketrank.sources.shop import SCHEMAS

TRANSACTIONS_SCHEMA = "customer_id long, products string"
COUNTS_SCHEMA = "customer_id long, product_id string, purchase_count long"
PAIRS_SCHEMA = "customer_id long, product_id string"


def table(spark: SparkSession, data: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid a Python worker job in each test."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def customers(spark: SparkSession, *ids: int | None) -> DataFrame:
    return table(spark, [(customer_id,) for customer_id in ids], "customer_id long")


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def collect_ranked_lists(recommendations_df: DataFrame) -> dict:
    """Return each customer's products in rank order, asserting ranks are consecutive from 1."""
    ranked_lists = defaultdict(list)
    for row in sorted(recommendations_df.collect(), key=lambda row: row["rank"]):
        ranked_lists[row[0]].append(row[1])
        assert row["rank"] == len(ranked_lists[row[0]])
    return dict(ranked_lists)


def run_sql(query: str, shop_dir: str) -> pa.Table:
    """Run a DuckDB query against the shop tables in ``shop_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{shop_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def sql_rows(query: str, shop_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(query, shop_dir).to_pylist()]


def run_sql_on_ratings(query: str, ratings: list[tuple]) -> pa.Table:
    """Run a DuckDB query with ``ratings`` registered as the table ``given(u, i, r)``."""
    with duckdb.connect() as conn:
        conn.register("given", pa.table(dict(zip("uir", zip(*ratings)))))
        return conn.sql(query).to_arrow_table()


def collect_sets_by(
    key_col: str, value_col: str, shop_dir: str, pairs_sql: str = sql.COUNTS
) -> dict:
    """Return sets of products per customer (``u, i``) or customers per product (``i, u``)."""
    grouped = sql_rows(
        f"SELECT {key_col}, list({value_col}) FROM ({pairs_sql}) GROUP BY {key_col}",
        shop_dir,
    )
    return {key: set(values) for key, values in grouped}


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and rounding error in doubles."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    exact_cols = [field.name for field in actual.schema if field.type != pa.float64()]
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in actual.drop_columns(exact_cols).column_names:
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-8, atol=2e-9, err_msg=name
        )
        assert actual[name].null_count == expected[name].null_count
