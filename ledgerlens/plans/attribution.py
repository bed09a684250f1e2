"""Jobs that recover missing UTM parameters and reattribute revenue to its original channel."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import attribution, identity, redirects
from ledgerlens.sources.tables import read_table


def recover_last_touch(
    spark: SparkSession, data_dir: str, *, lookback_days: int = 30
) -> DataFrame:
    """Attribute each untagged purchase to its visitor's last tagged event."""
    return attribution.recover_last_touch(
        read_table(spark, data_dir, "web_events"), lookback_days
    )


def recover_utm_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover UTM parameters that are present in the page URL but were not captured."""
    return attribution.recover_utm_from_url(read_table(spark, data_dir, "web_events"))


def recovered_channel_revenue(
    spark: SparkSession, data_dir: str, *, lookback_days: int = 30
) -> DataFrame:
    """Recover missing UTM parameters and report the revenue each channel gains and loses."""
    tables = (
        read_table(spark, data_dir, name) for name in ("web_events", "paid_referrers")
    )
    return attribution.compute_recovered_channel_revenue(*tables, lookback_days)


def utm_loss_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the funnel steps and hosts where sessions lose their UTM parameters."""
    return attribution.find_utm_loss_points(read_table(spark, data_dir, "web_events"))


def session_revenue(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize events and attribute each session's revenue to its first campaign source."""
    return attribution.compute_session_revenue(
        read_table(spark, data_dir, "web_events"), gap_minutes
    )


def stitch_visitor_identities(
    spark: SparkSession,
    data_dir: str,
    *,
    max_cookies: int = identity.MAX_COOKIES_PER_VISITOR
) -> DataFrame:
    """Resolve visitor IDs that share a server cookie or customer to a single identity."""
    return identity.stitch_visitor_identities(
        read_table(spark, data_dir, "tag_hits"),
        read_table(spark, data_dir, "ledger_orders"),
        max_cookies,
    )


def trace_redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace redirect chains to find those that strip UTM parameters or never resolve."""
    return redirects.trace_redirect_chains(read_table(spark, data_dir, "url_redirects"))
