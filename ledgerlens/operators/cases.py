"""Discrepancy case history: how long each case stayed open and how it was closed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, date_diff, lag, lead, struct

from ledgerlens import rules
from ledgerlens.functions.labels import failure_mode, is_reversed
from ledgerlens.functions.times import parse_shard_date, utc_date
from ledgerlens.operators.order_feed import update_sort_key
from ledgerlens.sources.scratch import stash


def build_discrepancy_cases(purchases: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per id and run of consecutive days in the same non-verified mode.

    Modes are evaluated as of each day: a purchase is available from its shard date, and a valid
    update from the UTC date it was received. Open cases are aged to the latest such date.
    Placeholder ids are excluded. Rows are pre-aggregated to one per id and day, so each window
    partition is bounded by the number of days.
    """
    purchase_dates = purchases.select(
        "transaction_id", parse_shard_date(col("event_date")).alias("day")
    )
    order_updates = updates.select(
        col("order_id").alias("transaction_id"),
        utc_date("received_at").alias("day"),
        struct(
            update_sort_key().alias("recency"), is_reversed().alias("reversed")
        ).alias("update"),
    )
    daily_activity = stash(
        purchase_dates.unionByName(order_updates, allowMissingColumns=True)
        .filter(
            col("day").isNotNull() & ~col("transaction_id").isin(*rules.PLACEHOLDER_IDS)
        )
        .groupBy("transaction_id", "day")
        .agg(
            bool_or(col("update").isNull()).alias("tracked"),
            F.max("update").alias("update"),
        )
    )
    window = Window.partitionBy("transaction_id").orderBy("day")
    latest_update = F.max("update").over(window)
    mode = failure_mode(
        bool_or("tracked").over(window),
        latest_update.isNotNull(),
        latest_update["reversed"],
    )
    last_day = daily_activity.agg(F.max("day")).scalar()
    return (
        daily_activity.withColumn("mode", mode)
        .withColumn("before", lag("mode").over(window))
        .filter(~col("mode").eqNullSafe(col("before")))
        .select(
            "transaction_id",
            col("day").alias("opened_on"),
            "mode",
            lead("day").over(window).alias("closed_on"),
            lead("mode").over(window).alias("closed_as"),
        )
        .filter(col("mode") != rules.VERIFIED)
        .withColumn("age_days", date_diff(coalesce("closed_on", last_day), "opened_on"))
    )
