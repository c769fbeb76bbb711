"""Write job results to an output directory as named Parquet tables and CSV exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketrank.plans.scratch import short_lived_shuffles

# RFC 4180 quoting, preserving whitespace and line breaks inside values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class OutputWriter:
    """Writes results under ``folder``, on any filesystem that Spark supports.

    Writing to an existing name overwrites only that output. Each write method returns a DataFrame
    backed by the written files, so that downstream steps avoid recomputation.
    """

    folder: str

    def location(self, name: str) -> str:
        """Return the path of the named output."""
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"{name!r} does not name a place inside the output folder")
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet."""
        path = self.location(name)
        with short_lived_shuffles(df.sparkSession):
            df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV part files with headers. File name order preserves any sort order."""
        with short_lived_shuffles(df.sparkSession):
            df.write.options(**_CSV_DIALECT).csv(self.location(name), mode="overwrite")
        return self.read_csv(df.sparkSession, [name], df.schema)

    def read_csv(
        self, spark: SparkSession, names: list[str], schema: StructType | str
    ) -> DataFrame:
        """Read the named CSV exports. Empty string fields are read as empty strings, not nulls."""
        reader = spark.read.options(
            **_CSV_DIALECT, multiLine=True, mode="FAILFAST"
        ).schema(schema)
        return reader.csv([self.location(name) for name in names]).fillna("")
