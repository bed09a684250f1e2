"""Path helpers built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list for a file or missing path."""
    fs, hadoop_path = locate(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    fs.create(hadoop_path, False).close()


def get_partition_path(spark: SparkSession, path: str, column: str, value: str) -> str:
    """Return the directory of the ``column=value`` partition of the table at ``path``."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return f"{path}/{catalog_utils.getPartitionPathString(column, value)}"


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, for code that does not know Spark's default file system."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()
