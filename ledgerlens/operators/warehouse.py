"""Dashboard views and the versioned warehouse tables that back them."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import rules
from ledgerlens.operators.reconcile import reconcile
from ledgerlens.sources.sinks import materialize
from ledgerlens.sources.views import (
    quote_identifier,
    create_parquet_view,
    create_or_replace_view,
)

CLASSIFIED_VIEW = "classified_orders"
CHANNEL_VIEW = "channel_health"

_STATUS = rules.INTEGRITY_STATUS

# Catalog views are stored as SQL, so these mirror ``classify_integrity`` and ``channel_health``.
_CLASSIFIED_SQL = f"""
SELECT ga4_transaction_id, shopify_order_id,
       event_timestamp_utc AS ga4_event_timestamp_utc, shopify_created_at_utc AS shopify_timestamp,
       ga4_revenue, shopify_total_price AS shopify_revenue,
       CAST(ifnull(shopify_total_price, 0) - ifnull(ga4_revenue, 0) AS DECIMAL(38, 2))
           AS revenue_delta,
       financial_status, has_ga4_match, join_bucket, session_source, session_medium,
       {", ".join(rules.CAMPAIGN_TAGS)},
       CASE join_bucket
           WHEN 'shopify_only' THEN '{_STATUS[rules.SUPPRESSED]}'
           WHEN 'ga4_only' THEN '{_STATUS[rules.GHOST]}'
           ELSE if(join_bucket = 'both' AND financial_status IN {rules.REVERSED_STATUSES},
                   '{_STATUS[rules.PHANTOM]}', '{_STATUS[rules.VERIFIED]}')
       END AS integrity_status
FROM {{reconciled}}"""

_CHANNEL_COLUMNS_SQL = ", ".join(
    f"ifnull(utm_{part}, '{default}') AS {part}"
    for part, default in rules.DEFAULT_CHANNEL.items()
)
_CHANNEL_HEALTH_SQL = f"""
SELECT *, CAST(round(100 * CAST(phantom_revenue_leak AS DECIMAL(19, 0)) / ga4_reported_revenue, 2)
               AS DOUBLE) AS over_attribution_error_pct
FROM (SELECT {_CHANNEL_COLUMNS_SQL},
             count(ga4_revenue) AS ga4_reported_conversions,
             sum(ga4_revenue) AS ga4_reported_revenue,
             count_if(integrity_status = '{_STATUS[rules.VERIFIED]}') AS true_conversions,
             ifnull(sum(if(integrity_status = '{_STATUS[rules.PHANTOM]}', ga4_revenue, 0)), 0)
                 AS phantom_revenue_leak
      FROM {{classified}}
      WHERE join_bucket <> 'shopify_only'
      GROUP BY ALL)
WHERE ga4_reported_revenue > 0"""


def publish_reports(
    spark: SparkSession, reconciled_table: str, prefix: str = ""
) -> list[DataFrame]:
    """Create or replace the classified and channel views over a reconciliation table or view."""
    classified_view = prefix + CLASSIFIED_VIEW
    channel_view = prefix + CHANNEL_VIEW
    return [
        create_or_replace_view(
            spark, classified_view, _CLASSIFIED_SQL.format(reconciled=reconciled_table)
        ),
        create_or_replace_view(
            spark,
            channel_view,
            _CHANNEL_HEALTH_SQL.format(classified=quote_identifier(classified_view)),
        ),
    ]


class Warehouse:
    """A catalog database with ``purchases``, ``reconciliation`` and the two reporting views.

    Each load writes a version of both tables to a new directory under ``path``. Once both writes
    finish, each table name is atomically switched to it. A query therefore sees a complete version,
    and a failed load changes nothing. Earlier versions are retained for in-flight queries.
    """

    def __init__(self, spark: SparkSession, database: str, path: str):
        self._spark = spark
        self._database = database
        self._path = path
        create_sql = (
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION :path"
        )
        spark.sql(create_sql, {"path": path})

    def load(self, purchases: DataFrame, ledger: DataFrame) -> None:
        """Replace both tables. The first load also creates the reporting views."""
        spark = self._spark
        version_path = f"{self._path}/editions/{uuid.uuid4().hex}"
        stored_purchases = materialize(purchases, f"{version_path}/purchases")
        materialize(
            reconcile(stored_purchases, ledger), f"{version_path}/reconciliation"
        )
        for table in ("purchases", "reconciliation"):
            create_parquet_view(
                spark, f"{self._database}.{table}", f"{version_path}/{table}"
            )
        if not spark.catalog.tableExists(self._name(CHANNEL_VIEW)):
            publish_reports(spark, self._name("reconciliation"), f"{self._database}.")

    def channel_health(self) -> DataFrame:
        """Return a snapshot of the channel view that is unaffected by later loads."""
        return self._spark.table(self._name(CHANNEL_VIEW))

    def _name(self, table: str) -> str:
        return quote_identifier(f"{self._database}.{table}")
