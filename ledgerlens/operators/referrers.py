"""Map referrer URLs to paid channels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when

MAX_HOSTS = 10_000


def with_paid_source(df: DataFrame, paid_referrers: DataFrame) -> DataFrame:
    """Add the ``paid_source`` of the longest host contained in ``page_referrer``, or null if none.

    Ties are broken lexicographically by host. The manually maintained host list is collected into
    a single expression to avoid a shuffle. Raises ``ValueError`` if it exceeds ``MAX_HOSTS``.
    """
    hosts = paid_referrers.select("referrer_host", "paid_source")
    host_rows = hosts.orderBy(length("referrer_host").desc(), "referrer_host").take(
        MAX_HOSTS + 1
    )
    if len(host_rows) > MAX_HOSTS:
        raise ValueError(f"there may be at most {MAX_HOSTS} paid referrers")
    matches = [
        when(col("page_referrer").contains(host), source) for host, source in host_rows
    ]
    return df.withColumn("paid_source", coalesce(*matches, lit(None).cast("string")))
