"""Compare results as bags of rows, whichever engine made them."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens import schemas
from ledgerlens.plans import sql


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view for each table of a data folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path if path.is_file() else path / "*.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_reference_query(name: str, data_dir) -> pa.Table:
    """What the SQL statement of a job gives on a data folder."""
    return connect_duckdb(data_dir).sql(sql.build_statement(name)).to_arrow_table()


def to_row_multiset(result: DataFrame | pa.Table) -> Counter:
    """The rows with their counts; instants as microseconds and doubles to twelve digits."""
    table = _to_arrow(result)
    return Counter(zip(*[_normalize_values(column) for column in table.columns]))


def assert_tables_equal(
    actual: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Assert equal column names, column types and rows, in any row order."""
    actual = _to_arrow(actual)
    wanted = _to_arrow(wanted)
    assert _get_column_types(actual) == _get_column_types(wanted)
    got = to_row_multiset(actual)
    want = to_row_multiset(wanted)
    extra = list((got - want).items())
    missing = list((want - got).items())
    assert not extra and not missing, f"unexpected: {extra[:3]}\nmissing: {missing[:3]}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _normalize_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if pa.types.is_floating(column.type):
        return [
            None if value is None else f"{value + 0.0:.12g}"
            for value in column.to_pylist()
        ]
    if pa.types.is_nested(column.type):
        return [repr(value) for value in column.to_pylist()]
    return column.to_pylist()
