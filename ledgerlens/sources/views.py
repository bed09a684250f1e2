"""Expose stored tables and queries to SQL clients as non-materialized views.

An unqualified name creates temp views that last for the application: ``name`` in this session and
``global_temp.name`` in all others. A qualified ``database.name`` creates a persistent catalog view.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.folders import locate


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as both a session-scoped and a global temp view."""
    df.createOrReplaceTempView(name)
    df.createOrReplaceGlobalTempView(name)
    return df


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Atomically create or replace the view ``name`` and return it as a DataFrame."""
    if "." not in name:
        return register_temp_view(spark.sql(query), name)
    # CREATE OR REPLACE is not atomic: it would drop the view first.
    command = "ALTER" if spark.catalog.tableExists(quote_identifier(name)) else "CREATE"
    spark.sql(f"{command} VIEW {quote_identifier(name)} AS {query}")
    return spark.table(quote_identifier(name))


def create_parquet_view(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Create or replace a view over the Parquet table at ``path``."""
    return create_or_replace_view(
        spark, name, f"SELECT * FROM {format_parquet_table_ref(spark, path)}"
    )


def format_parquet_table_ref(spark: SparkSession, path: str) -> str:
    """Return the SQL table reference for a Parquet path. Every query re-lists its files."""
    file_system, hadoop_path = locate(spark, path)
    return f"parquet.{_quote_identifier_part(file_system.makeQualified(hadoop_path).toString())}"


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier, which may be database-qualified."""
    return ".".join(map(_quote_identifier_part, name.split(".")))


def _quote_identifier_part(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"
