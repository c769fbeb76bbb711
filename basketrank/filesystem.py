"""Path and marker file utilities for Hadoop-compatible filesystems."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_absolute_uri(spark: SparkSession, location: str) -> str:
    """Return the location as an absolute URI that resolves identically in every process."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, path = resolve_path(spark, folder)
    if not filesystem.exists(path):
        return []
    # Concatenate in the JVM, because one Py4J call per entry is slow with thousands of entries.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in listing.splitlines())


def mark(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, which cannot be partially written. Fails if it exists."""
    filesystem, path = resolve_path(spark, location)
    filesystem.create(path, False).close()
