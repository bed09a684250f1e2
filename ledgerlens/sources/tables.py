"""Read input tables, each stored as a ``NAME.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.sources.csv_files import read_ledger_csv


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the five ledger columns from Parquet, CSV, ORC or JSON with the declared schema."""
    if fmt == "csv":
        return read_ledger_csv(spark, path)
    return (
        spark.read.schema(schemas.LEDGER)
        .format(fmt)
        .load(path)
        .select(*schemas.LEDGER_COLUMNS)
    )
