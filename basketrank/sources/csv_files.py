"""CSV ingestion that parses each file using its own header.

Input is either a directory of files or a table with the text of one file per row. Both are read
into *lines* (``file_name, header, line``), which are parsed into typed *records*. Each record
retains its raw line and reports any parse error in ``problem``, so nothing is dropped silently.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.columns import BASKET, CUSTOMER
from basketrank.functions.csv_fields import (
    is_fully_parsed,
    extract_raw_fields,
    unquote,
    parse_integer,
)
from basketrank.plans.joins import lookup_join
from basketrank.plans.limits import FILE_BYTES
from basketrank.plans.scratch import materialize

FILE = "file_name"
LINE = "line"
PROBLEM = "problem"

# Header names of the customer and basket columns in the source files.
CUSTOMER_HEADER = "CustomerID"
BASKET_HEADER = "StockCode"

# Rejection reasons in order of precedence. Only the first match is reported.
NO_COLUMN, MALFORMED, BAD_ID = PROBLEMS = ("no_column", "malformed", "bad_id")

_HEADER, _PLACE = "header", "place"
_BYTE_ORDER_MARK_AND_EMPTY_LINES = r"\A\x{FEFF}?(?:\r?\n)*+"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a table of files if ``path`` ends in ``.parquet``, else from CSV files."""
    if path.rstrip("/").endswith(".parquet"):
        return split_text_lines(spark.read.parquet(path))
    return read_csv_lines(spark, path)


def split_text_lines(files_df: DataFrame) -> DataFrame:
    """Split ``files_df(file_name, csv_text)`` into one row per data line.

    Only lines from oversized files are repartitioned, so that a single task does not have to parse
    the whole file. All other lines stay in their input partition.
    """
    text = F.regexp_replace("csv_text", _BYTE_ORDER_MARK_AND_EMPTY_LINES, "")
    is_oversized = F.octet_length("csv_text") > FILE_BYTES.of(files_df)
    regular_df, oversized_df = (
        files_df.filter(size_filter)
        .select(FILE, F.split(text, r"\r?\n").alias("lines"))
        .withColumn(_HEADER, _parse_header(F.get("lines", 0)))
        .select(FILE, _HEADER, F.posexplode("lines").alias(_PLACE, LINE))
        .filter((F.col(_PLACE) > 0) & (F.col(LINE) != ""))
        for size_filter in (~is_oversized, is_oversized)
    )
    return regular_df.union(oversized_df.repartition(FILE, _PLACE)).drop(_PLACE)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read data lines from the CSV files at ``path``. Large files are split across tasks."""
    line_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    lines_df = materialize(
        spark.read.text(path, lineSep="\n")
        .select(
            "_metadata.file_path", F.regexp_replace("value", r"\r\z", ""), line_position
        )
        .toDF(FILE, LINE, _PLACE)
        .filter(F.col(LINE) != "")
    )
    headers_df = lines_df.groupBy(FILE).agg(
        _parse_header(F.min_by(LINE, _PLACE)).alias(_HEADER),
        F.min(_PLACE).alias("header_place"),
    )
    joined_df = lookup_join(lines_df, materialize(headers_df), FILE)
    return joined_df.filter(F.col(_PLACE) != F.col("header_place")).select(
        FILE, _HEADER, LINE
    )


def read_file_stream(
    spark: SparkSession, path: str, max_bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Read files arriving at ``path`` as a stream of ``file_name, csv_text``."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes_per_trigger)
    files_df = reader.text(path, wholetext=True)
    return files_df.select("_metadata.file_path", "value").toDF(FILE, "csv_text")


def parse_purchase_records(lines_df: DataFrame) -> DataFrame:
    """Parse purchase file lines into ``file_name, line, problem, customer_id, products``."""
    return _parse_records(lines_df, {CUSTOMER: CUSTOMER_HEADER, BASKET: BASKET_HEADER})


def parse_customer_records(lines_df: DataFrame) -> DataFrame:
    """Parse customer file lines into ``file_name, line, problem, customer_id``.

    A missing ID is valid for a guest purchase, but is flagged as ``bad_id`` in a customer record.
    """
    records_df = _parse_records(lines_df, {CUSTOMER: CUSTOMER_HEADER})
    missing_id_reason = F.when(F.col(CUSTOMER).isNull(), BAD_ID)
    return records_df.withColumn(PROBLEM, F.coalesce(PROBLEM, missing_id_reason))


def valid_records(records_df: DataFrame) -> DataFrame:
    """Return the file name and typed fields of each successfully parsed record."""
    return records_df.filter(F.col(PROBLEM).isNull()).drop(LINE, PROBLEM)


def rejected_records(records_df: DataFrame) -> DataFrame:
    """Return ``file_name, reason, line`` for each record that failed to parse."""
    rejected_df = records_df.filter(F.col(PROBLEM).isNotNull())
    return rejected_df.select(FILE, F.col(PROBLEM).alias("reason"), LINE)


def audit_files(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Count each purchase file's total, usable, incomplete and rejected (by reason) records."""
    is_complete = F.col(CUSTOMER).isNotNull() & F.col(BASKET).isNotNull()
    status = F.coalesce(PROBLEM, F.when(is_complete, "usable").otherwise("incomplete"))
    status_df = records_df.select(FILE, status.alias("verdict")).unionByName(
        files_df.select(FILE), allowMissingColumns=True
    )
    return status_df.groupBy(FILE).agg(
        F.count("verdict").alias("records"),
        *(
            F.count_if(F.col("verdict") == name).alias(name)
            for name in (*PROBLEMS, "incomplete", "usable")
        ),
    )


def _parse_header(line: Column) -> Column:
    return F.transform(extract_raw_fields(line), unquote)


def _parse_records(lines_df: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Extract and validate the fields in ``headers``, which maps column names to header names."""
    fields = F.col("fields")

    def extract_field(header: str) -> Column:
        raw = F.get(fields, (F.array_position(_HEADER, header) - 1).cast("int"))
        return F.when(~raw.isin("", '""'), unquote(raw))

    fields_df = lines_df.withColumn(
        "fields", extract_raw_fields(F.col(LINE))
    ).withColumns({name: extract_field(header) for name, header in headers.items()})
    customer_id = parse_integer(F.col(CUSTOMER))
    rejection_reason = (
        F.when(
            F.size(F.array_except(F.lit(list(headers.values())), _HEADER)) > 0,
            NO_COLUMN,
        )
        .when(
            ~is_fully_parsed(fields, F.col(LINE)) | (F.size(fields) != F.size(_HEADER)),
            MALFORMED,
        )
        .when(F.col(CUSTOMER).isNotNull() & customer_id.isNull(), BAD_ID)
    )
    validated_df = fields_df.select(
        FILE, LINE, rejection_reason.alias(PROBLEM), *headers
    )
    return validated_df.withColumn(CUSTOMER, customer_id)
