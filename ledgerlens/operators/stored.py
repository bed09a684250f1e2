"""Incrementally maintained tables. Every load is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from ledgerlens.functions.amounts import sum_money
from ledgerlens.operators.order_feed import get_latest_updates, update_sort_key
from ledgerlens.operators.staging import stage_purchases
from ledgerlens.operators.totals import (
    aggregate_by_transaction,
    revenue_measures,
    transaction_mode,
)
from ledgerlens.sources.folders import get_partition_path
from ledgerlens.sources.scratch import stash, materialize_with_counts
from ledgerlens.sources.sinks import (
    append_new_rows,
    materialize,
    create_empty_df,
    read_with_matching_schema,
    overwrite_partitions,
)
from ledgerlens.sources.upserts import UpsertTable


class StoredLedger:
    """A ledger snapshot kept up to date from the shop's change feed.

    Each row stores the timestamp and id of its last update, so a stale update never overwrites a
    newer one. ``outcome`` is the row's state relative to the snapshot: ``kept``, ``updated`` or
    ``inserted``.
    """

    COLUMNS = ("order_id", "total_price", "financial_status", "created_at_utc")
    SCHEMA = """order_id string, total_price decimal(18,2), financial_status string,
        created_at_utc timestamp, outcome string, updated_at_utc timestamp, update_id bigint"""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, self.SCHEMA, ["order_id"])

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the ledger from a snapshot, unless it is already initialized."""
        if not self._table.labels():
            initial_rows = snapshot.select(*self.COLUMNS, lit("kept").alias("outcome"))
            self._table.replace(initial_rows, "snapshot")

    def apply(self, updates: DataFrame) -> int:
        """Upsert valid updates and return the number of orders changed."""
        latest_updates = stash(get_latest_updates(updates))
        stored_versions = (
            self._table.read(touching=latest_updates)
            .groupBy("order_id")
            .agg(
                F.max(update_sort_key()).alias("stored_recency"),
                bool_or(col("outcome") != "inserted").alias("in_snapshot"),
            )
        )
        is_newer = col("stored_recency").isNull() | (
            update_sort_key() > col("stored_recency")
        )
        outcome = when(col("in_snapshot"), "updated").otherwise("inserted")
        changes, counts = materialize_with_counts(
            latest_updates.join(stored_versions, "order_id", "left")
            .filter(is_newer)
            .select(
                *self.COLUMNS, outcome.alias("outcome"), "updated_at_utc", "update_id"
            )
        )
        if counts["rows"]:
            self._table.upsert(changes, "updates")
        return counts["rows"]

    def read(self) -> DataFrame:
        """Return the current ledger."""
        return self._table.read().select(*self.COLUMNS, "outcome")


class IncrementalReconciliation:
    """Cumulative counts, revenue and mode per transaction id across all loads.

    Each load is aggregated separately and merged into the stored rows of the affected ids. Earlier
    loads are never reprocessed, and a late-arriving match corrects the mode.
    """

    SCHEMA = """transaction_id string, purchase_rows bigint, order_rows bigint,
        reversed_rows bigint, tracked_revenue bigint, ledger_revenue decimal(38,2), mode string"""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, self.SCHEMA, ["transaction_id"])

    def loads_done(self) -> list[str]:
        """Return the names of the completed loads, in order."""
        return self._table.labels()

    def load(self, name: str, purchases: DataFrame, ledger: DataFrame) -> bool:
        """Apply one load, or skip it and return ``False`` if that name has already been loaded."""
        if not name:
            raise ValueError("a load needs a name")
        completed_loads = self.loads_done()
        if name in completed_loads:
            return False
        totals = aggregate_by_transaction(purchases, ledger, **revenue_measures())
        self._table.upsert(
            self._added_to_stored(stash(totals)) if completed_loads else totals, name
        )
        return True

    def read(self) -> DataFrame:
        """Return the current totals per transaction id."""
        return self._table.read().drop("reversed_rows")

    def _added_to_stored(self, totals: DataFrame) -> DataFrame:
        sum_cols = ("purchase_rows", "order_rows", "reversed_rows", "tracked_revenue")
        sums = {name: F.sum(name) for name in sum_cols}
        sums["ledger_revenue"] = sum_money("ledger_revenue")
        return self._table.merged_with(totals, **sums).withColumn(
            "mode", transaction_mode()
        )


class DatePartitionedPurchases:
    """Purchases partitioned by shard date, where final daily shards overwrite intraday rows."""

    SCHEMA = """transaction_id string, ga4_revenue bigint, event_date string,
        event_timestamp_utc timestamp, utm_source string, origin string"""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._rows = f"{path}/purchases"
        self._finished = f"{path}/finished_dates"

    def load_intraday(self, events: DataFrame) -> None:
        """Overwrite date partitions with their full intraday export, skipping finalized dates."""
        finalized_dates = _collect_shard_dates(
            read_with_matching_schema(events.select("event_date"), self._finished)
        )
        self._replace_dates(
            events.filter(~col("event_date").isin(finalized_dates)), "intraday"
        )

    def load_daily(self, events: DataFrame) -> None:
        """Overwrite exactly the date partitions covered by these final daily shards."""
        # Finalize the dates first, so intraday rows cannot overwrite them if this load fails.
        dates = stash(events.select("event_date").distinct())
        append_new_rows(dates, self._finished, ["event_date"])
        purchases = self._replace_dates(events, "daily")
        for event_date in _collect_shard_dates(
            dates.subtract(purchases.select("event_date").distinct())
        ):
            partition_path = get_partition_path(
                self._spark, self._rows, "event_date", event_date
            )
            materialize(purchases.drop("event_date").limit(0), partition_path)

    def read(self) -> DataFrame:
        """Return all stored purchases, each with its ``origin``."""
        stored = read_with_matching_schema(
            create_empty_df(self._spark, self.SCHEMA), self._rows
        )
        # An empty string in a partition column is read back as null.
        return stored.fillna({"event_date": ""})

    def _replace_dates(self, events: DataFrame, origin: str) -> DataFrame:
        columns = (
            "transaction_id",
            "ga4_revenue",
            "event_date",
            "event_timestamp_utc",
            "utm_source",
        )
        purchases = stash(
            stage_purchases(events).select(*columns, lit(origin).alias("origin"))
        )
        overwrite_partitions(purchases, self._rows, ["event_date"])
        return purchases


def _collect_shard_dates(dates: DataFrame) -> list[str]:
    """Collect already distinct shard dates to the driver; there is only one per calendar day."""
    return [row.event_date for row in dates.collect()]
