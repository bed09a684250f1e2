"""Idempotent writers for storing and publishing job results."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.sources.folders import exists, is_file, list_dir
from ledgerlens.sources.scratch import stash, stash_scope


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds anything but Spark output, to avoid overwriting a mistyped path."""
    if exists(spark, f"{path}/_SUCCESS"):
        return
    unexpected_entries = [
        name for name in list_dir(spark, path) if not re.match(r"part-|[_.]|\w+=", name)
    ]
    if unexpected_entries or is_file(spark, path):
        raise FileExistsError(
            f"{path} is not the output of an earlier run and will not be replaced"
        )


def materialize(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back.

    If the table exists, the new rows are staged first so that a failed computation leaves it
    intact. It is unavailable during the final copy; use a ``Warehouse`` to avoid reader downtime.
    """
    spark = rows.sparkSession
    check_replaceable(spark, path)
    with stash_scope(spark):
        output_df = stash(rows) if list_dir(spark, path) else rows
        output_df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return read_with_matching_schema(rows, path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def append_new_rows(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose ``keys`` are not yet in the table and return the full table.

    Keys must be unique and non-null.
    """
    new_rows = rows.join(
        read_with_matching_schema(rows, path).select(*keys), list(keys), "left_anti"
    )
    new_rows.select(*rows.columns).write.mode("append").parquet(path)
    return read_with_matching_schema(rows, path)


def read_with_matching_schema(rows: DataFrame, path: str) -> DataFrame:
    """Read a table with the schema and column order of ``rows``; a missing table reads as empty."""
    spark = rows.sparkSession
    if not exists(spark, path):
        return create_empty_df(spark, rows.schema)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)
