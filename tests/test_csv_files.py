"""Tests for CSV ingestion. The malformed lines are synthetic test data."""

from collections import Counter

import pytest

from basketrank.jobs.ingest import load_customers, load_purchases, quarantine_table
from basketrank.sources import csv_files
from basketrank.sources.outputs import OutputWriter
from tests.failures import Stopped, fail_before_commit
from tests.shops import EDGE_CASE_CUSTOMER_FILES, EDGE_CASE_PURCHASE_FILES
from tests.support import rows, table


def make_lines_df(spark, files):
    files_df = table(spark, list(files.items()), "file_name string, csv_text string")
    return csv_files.split_text_lines(files_df)


def test_invalid_lines_are_rejected_with_reason(spark):
    records = csv_files.parse_purchase_records(
        make_lines_df(spark, EDGE_CASE_PURCHASE_FILES)
    )
    assert {
        line: reason for _, reason, line in rows(csv_files.rejected_records(records))
    } == {
        "1,A": "no_column",
        '"open,4,5': "malformed",
        'mid"dle,4,5': "malformed",
        '"a"b,4,5': "malformed",
        "A,4": "malformed",
        "A,4,5,6": "malformed",
        "A,guest,": "bad_id",
        "A,10.5,": "bad_id",
        "A, 4,": "bad_id",
        "A,1234567890123456789,": "bad_id",
        "StockCode,CustomerID,CustomerID": "bad_id",
    }
    edge_cases = csv_files.valid_records(records).filter(
        "file_name IN ('dirty.csv', 'quoted.csv')"
    )
    assert rows(edge_cases.drop("file_name")) == [
        (None, "A"),
        (4, None),
        (4, "NA"),
        (12, "X,1| A"),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    basket = 'HOSE 3/4"|' * 100_000
    text = 'CustomerID,StockCode\n1,"{}"'.format(basket.replace('"', '""'))
    records = csv_files.parse_purchase_records(make_lines_df(spark, {"long.csv": text}))
    assert rows(csv_files.valid_records(records)) == [("long.csv", 1, basket)]


def test_directory_read_in_splits_matches_table_source(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 40})
    for name, text in EDGE_CASE_PURCHASE_FILES.items():
        (tmp_path / name).write_bytes((text or "").encode())
    sources = csv_files.read_lines(spark, str(tmp_path)), make_lines_df(
        spark, EDGE_CASE_PURCHASE_FILES
    )
    from_directory, from_table = (
        csv_files.parse_purchase_records(df).drop("file_name") for df in sources
    )
    assert rows(from_directory) == rows(from_table)


def test_files_are_loaded_exactly_once_after_failure_and_retry(spark, tmp_path):
    state_dir = str(tmp_path)
    all_lines = make_lines_df(spark, EDGE_CASE_PURCHASE_FILES)
    load_purchases(all_lines.filter("file_name = 'plain.csv'"), state_dir)
    with fail_before_commit("transactions"), pytest.raises(Stopped):
        load_purchases(all_lines, state_dir)
    load_purchases(all_lines, state_dir)

    records = csv_files.parse_purchase_records(all_lines)
    assert rows(load_purchases(all_lines, state_dir)) == rows(
        csv_files.valid_records(records)
    )
    assert rows(quarantine_table(spark, state_dir).read()) == rows(
        csv_files.rejected_records(records)
    )


def test_customer_load_overwrites_previous_load(spark, tmp_path):
    writer = OutputWriter(str(tmp_path))
    load_customers(make_lines_df(spark, {"old.csv": "CustomerID\n7\nx"}), writer)
    loaded = load_customers(make_lines_df(spark, EDGE_CASE_CUSTOMER_FILES), writer)
    assert rows(loaded) == [(1, 2), (2, 1), (12, 2), (99, 1)]
    rejected = spark.read.parquet(writer.location("rejected_customers")).collect()
    assert Counter(row.reason for row in rejected) == {
        "bad_id": 3,
        "malformed": 1,
        "no_column": 1,
    }
