"""Helpers for reading file streams and managing streaming queries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlens import schemas
from ledgerlens.sources.folders import is_file
from ledgerlens.sources.scratch import stash, stash_scope
from ledgerlens.sources.tables import table_path
from ledgerlens.sources.upserts import UpsertTable

# Cap the micro-batch size so that stopping partway through a backlog loses little progress.
BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class StreamingJob:
    """A job's streaming queries and a callable that reads their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the result. If one fails, stop them all."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job. Restarting with the same output directory resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``path`` in micro-batches of ``batch_bytes``."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes,
        # By default, Spark ignores files modified more than a week before the newest file.
        maxFileAge="36500d",
    )
    if is_file(spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    return reader.parquet(path)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table from ``data_dir`` using its declared schema."""
    return read_parquet_stream(
        spark, table_path(data_dir, name), schemas.TABLES[name], batch_bytes
    )


def start_append_query(
    df: DataFrame,
    out_dir: str,
    name: str,
    every: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to the Parquet table ``name`` with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", f"{out_dir}/{name}")
    return _start_query(writer.partitionBy(*partition_by), out_dir, name, every)


def start_foreach_batch_query(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    out_dir: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's new or updated rows. Batches may be replayed."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with stash_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(
        process_batch_with_cleanup
    )
    return _start_query(writer, out_dir, name, every)


def create_upsert_table(df: DataFrame, path: str, key: str) -> UpsertTable:
    """Create an upsert table with the schema of ``df``, for use as a streaming sink."""
    return UpsertTable(df.sparkSession, path, df.schema, [key], keep_labels=False)


def make_upsert_handler(table: UpsertTable) -> Callable[[DataFrame, int], None]:
    """Return an idempotent upsert handler for :func:`start_foreach_batch_query`."""
    return lambda batch_df, batch_id: table.upsert(batch_df)


def make_aggregation_handler(
    state_table: UpsertTable,
    aggregate_batch: Callable[[DataFrame, int], DataFrame],
    merge_aggregates: Mapping[str, Column],
    publish: Callable[[DataFrame], None],
) -> Callable[[DataFrame, int], None]:
    """Return a handler that keeps per-key aggregates in a table to avoid unbounded stream state.

    Each micro-batch is aggregated, then merged with the stored rows for its keys. The result is
    published before it is committed to ``state_table``, so a replayed batch is counted only once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if label not in state_table.labels():
            merged = stash(
                state_table.merged_with(
                    stash(aggregate_batch(batch_df, batch_id)), **merge_aggregates
                )
            )
            publish(merged)
            state_table.upsert(merged, label)

    return process_batch


def _start_query(
    writer: DataStreamWriter, out_dir: str, name: str, every: str | None
) -> StreamingQuery:
    """Start a checkpointed query with trigger interval ``every``, or ``availableNow`` if unset."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{out_dir}/checkpoints/{name}"
    ).start()
