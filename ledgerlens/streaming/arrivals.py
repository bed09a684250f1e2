"""Table-backed history for streams, avoiding unbounded growth of the state store.

A watermark bounds state by dropping late rows, but exports deliver some rows days late. When a row
only depends on rows close to it in time, history can instead be stored in a time-partitioned table,
from which each micro-batch reads only a few hours.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, unix_micros

from ledgerlens.functions.times import MICROS_PER_HOUR, floor_div
from ledgerlens.sources.folders import exists
from ledgerlens.sources.sinks import overwrite_partitions


@dataclass(frozen=True)
class MicroBatchLog:
    """A log of all micro-batch rows, partitioned by day of the ``time`` column and by batch ID."""

    path: str
    time: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append rows with a non-null timestamp. A replayed batch overwrites its own partitions."""
        log_entries = self._filed(df.dropna(subset=self.time), batch_id)
        overwrite_partitions(log_entries, self.path, ["day", "batch"])

    def earlier_near(
        self, df: DataFrame, batch_id: int, tolerance_micros: int = 0
    ) -> DataFrame:
        """Read earlier batches' rows in hourly buckets within the tolerance of any ``df`` row."""
        hours = (
            self._hours(df, tolerance_micros)
            if exists(df.sparkSession, self.path)
            else []
        )
        log_entries = self._read(df, {hour // 24 for hour in hours})
        predicate = col("hour").isin(hours) & (col("batch") < batch_id)
        return log_entries.filter(predicate).select(*df.columns)

    def whole_days(self, df: DataFrame) -> tuple[DataFrame, set[int]]:
        """Return all logged rows for the days in ``df``, with a ``day`` column, and those days."""
        days = {hour // 24 for hour in self._hours(df, 0)}
        return self._read(df, days).select(*df.columns, "day"), days

    def first_seen(self, df: DataFrame, key: str, batch_id: int) -> DataFrame:
        """Deduplicate ``df`` against earlier batches, logging only its keys and timestamps.

        ``df`` must be materialized and unique by key. A key must always have the same timestamp.
        """
        keys = df.select(key, self.time)
        seen_keys = self.earlier_near(keys, batch_id)
        self.append(keys, batch_id)
        return df.join(seen_keys, key, "left_anti").select(*df.columns)

    def _read(self, template_df: DataFrame, days: set[int]) -> DataFrame:
        spark = template_df.sparkSession
        empty_df = self._filed(template_df, 0).limit(0)
        partition_paths = (f"{self.path}/day={day}" for day in sorted(days))
        existing_paths = [path for path in partition_paths if exists(spark, path)]
        reader = spark.read.schema(empty_df.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths) if existing_paths else empty_df

    def _filed(self, df: DataFrame, batch_id: int) -> DataFrame:
        hour = floor_div(unix_micros(self.time), MICROS_PER_HOUR)
        batch = lit(batch_id).cast("bigint")
        return df.withColumns(
            {"hour": hour, "day": floor_div(hour, 24), "batch": batch}
        )

    def _hours(self, df: DataFrame, tolerance_micros: int) -> list[int]:
        micros = unix_micros(self.time)
        hours = sequence(
            floor_div(micros - tolerance_micros, MICROS_PER_HOUR),
            floor_div(micros + tolerance_micros, MICROS_PER_HOUR),
        )
        return [row[0] for row in df.select(explode(hours)).distinct().collect()]
