"""Builders for small test input tables. All data is synthetic."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens import schemas

START = datetime(2021, 1, 5, 10, tzinfo=timezone.utc)
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_VALUE_FIELD_BY_TYPE = {str: "string_value", int: "int_value", float: "double_value"}


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START``."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def epoch_micros_at(seconds: float | None) -> int | None:
    """Return the result of :func:`timestamp_at` as epoch microseconds."""
    return (
        None
        if seconds is None
        else (timestamp_at(seconds) - _EPOCH) // timedelta(microseconds=1)
    )


def make_event_param(key: str | None, value) -> dict:
    """Build an event parameter, storing the value in the struct field for its type."""
    return {
        "key": key,
        "value": None if value is None else {_VALUE_FIELD_BY_TYPE[type(value)]: value},
    }


def event(name="page_view", seconds=0.0, visitor="v", params=None, **overrides) -> dict:
    """Build an event row. ``params`` is a list of entries, or a dict whose nulls are dropped."""
    if isinstance(params, dict):
        params = [
            make_event_param(key, value)
            for key, value in params.items()
            if value is not None
        ]
    return {
        "event_date": timestamp_at(seconds or 0).strftime("%Y%m%d"),
        "event_timestamp": epoch_micros_at(seconds),
        "event_name": name,
        "event_params": params,
        "user_pseudo_id": visitor,
        "stream_id": 1,
        "exported_at": timestamp_at(seconds),
        **overrides,
    }


def make_purchase(
    transaction_id, revenue=None, seconds=0.0, params=None, **overrides
) -> dict:
    """Build a purchase event row."""
    params = {"transaction_id": transaction_id, "value": revenue, **(params or {})}
    return event("purchase", seconds, params=params, **overrides)


def order(order_id, price="10.00", status="paid", seconds=0.0, **overrides) -> dict:
    """Build a ledger order row."""
    return {
        "order_id": order_id,
        "total_price": None if price is None else Decimal(price),
        "financial_status": status,
        "created_at_utc": timestamp_at(seconds),
        **overrides,
    }


def message(update_id, order_id, status="paid", seconds=0, **overrides) -> dict:
    """Build an update message for an order created at ``START`` and updated ``seconds`` later."""
    return {
        "update_id": update_id,
        "order_id": order_id,
        "total_price": "10.00",
        "financial_status": status,
        "created_at": f"{START:%Y-%m-%dT%H:%M:%SZ}",
        "updated_at": f"{timestamp_at(seconds):%Y-%m-%dT%H:%M:%SZ}",
        "received_at": timestamp_at(seconds),
        **overrides,
    }


def hit(
    hit_id, transaction_id="A", feed="server", seconds=0.0, received=None, **overrides
) -> dict:
    """Build a purchase hit with all consent granted by default."""
    return {
        **make_purchase(transaction_id, 10, seconds),
        "hit_id": hit_id,
        "transaction_id": transaction_id,
        "feed": feed,
        "received_at": timestamp_at(seconds if received is None else received),
        "server_cookie_id": "cookie",
        "ip_address": "192.0.2.1",
        "user_properties": [
            {"key": "tier", "value": "gold"},
            {"key": "locale", "value": "en"},
        ],
        "ad_storage": "granted",
        "analytics_storage": "granted",
        **overrides,
    }


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is a table name or a DDL string."""
    spark_schema = StructType.fromDDL(schemas.TABLES.get(schema, schema))
    rows = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_table_files(data_dir: Path, **tables: list) -> str:
    """Append a Parquet file to each named table in ``data_dir`` and return that directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(make_arrow_table(name, rows), table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / f"part-{part_number:03d}.parquet")
    return str(data_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or selected columns as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
