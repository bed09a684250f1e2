"""Apply NumPy code to a column in bounded-size slices and append the results as new columns."""

import gc
from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import tee
from operator import call

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerlens.llm.ragged import run_starts

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

Fields = Mapping[str, object]
Worker = Callable[[Iterator[pa.Array]], Iterable[Fields]]


def text_or_empty(column: str) -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def bytes_or_empty(column: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def add_worker_columns(
    df: DataFrame,
    source: Column,
    schema_ddl: str,
    worker: Worker,
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, computed from ``source`` without a shuffle.

    Each task calls ``worker`` once with an iterator over slices of the source column. For each
    slice it yields a mapping of field names to values. Only the source column is sent to Python.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def run_worker(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (chunk for batch in batches for chunk in iter_slices(batch, max_rows))
        for values in worker(slices):
            columns = [
                _to_arrow_array(values[field.name], field.type)
                for field in arrow_fields
            ]
            yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
        # Release memory: this process outlives the task and may idle while another runs the next.
        gc.collect()
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or the optimizer would repeat it in every filter on its result.
    udf = arrow_udf(run_worker, schema).asNondeterministic()
    result_column = unused_column_name(df, "result")
    new_columns = {name: col(result_column)[name] for name in schema.names}
    return (
        df.withColumn(result_column, udf(source))
        .withColumns(new_columns)
        .drop(result_column)
    )


def combine_workers(*workers: Worker) -> Worker:
    """Combine workers into one that yields all their fields, so they share a Python process."""

    def combined_worker(slices: Iterator[pa.Array]) -> Iterator[Fields]:
        outputs = map(call, workers, tee(slices, len(workers)))
        return (ChainMap(*fields) for fields in zip(*outputs, strict=True))

    return combined_worker


def _to_arrow_array(values: object, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def iter_slices(
    array: pa.Array, max_rows: int = SLICE_ROWS, max_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split an array at row boundaries into slices bounded by ``max_rows`` and ``max_size``.

    Supports strings, lists and structs whose first field is a string or list. A row larger than
    ``max_size`` gets its own slice.
    """
    payload = array.field(0) if pa.types.is_struct(array.type) else array
    is_list = pa.types.is_list(payload.type) or pa.types.is_large_list(payload.type)
    sizes = payload.value_lengths() if is_list else pc.binary_length(payload)
    ends = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(array):
        max_end = np.searchsorted(
            ends, (ends[start - 1] if start else 0) + max_size, "right"
        )
        end = min(max(max_end, start + 1), start + max_rows)
        yield array[start:end]
        start = end


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch records sorted by a numeric key so that no group spans two batches.

    This allows many small groups to be processed in one call. The caller must bound group sizes.
    """
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        if not batch.num_rows:
            continue
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending
