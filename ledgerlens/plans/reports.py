"""Reports and data quality gates, computed without building the row-level reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlens import rules
from ledgerlens.operators import balances, channels, monitoring
from ledgerlens.operators.order_feed import get_latest_updates
from ledgerlens.operators.totals import compute_reconciled_totals
from ledgerlens.plans import inputs
from ledgerlens.sources.scratch import stash
from ledgerlens.sources.sinks import materialize
from ledgerlens.sources.tables import read_ledger, read_table
from ledgerlens.sources.views import create_parquet_view


def run_reports(
    spark: SparkSession, purchases: str, ledger: str, out_dir: str
) -> DataFrame:
    """Write the standard reports from staged purchases and return the divergence gate result.

    Prefer this job for multiple reports: the event log is scanned only once, during staging. The
    gates run first. Only ``channel_report`` and ``headline`` are meant for publication; the other
    tables include failing days to support investigation.
    """
    input_dfs = spark.read.parquet(purchases), read_ledger(spark, ledger)
    gate_result = materialize(
        monitoring.evaluate_divergence_gate(*input_dfs), f"{out_dir}/divergence_gate"
    )
    _publish_passing_days(*input_dfs, out_dir, rules.DIVERGENCE_THRESHOLD_PCT)
    group_columns = ("session_source", "session_medium", *rules.CAMPAIGN_TAGS)
    totals = stash(
        compute_reconciled_totals(
            *input_dfs, {name: col(name) for name in group_columns}
        )
    )
    reports = {
        "channel_health": channels.channel_health(totals),
        "phantom_exposure": channels.compute_phantom_exposure(totals),
        "integrity_summary": balances.summarize_integrity(totals),
        "revenue_balance": balances.compute_revenue_balance(totals),
        "revenue_bridge": balances.build_revenue_bridge(*input_dfs),
        "conservation_check": balances.check_order_count_balance(*input_dfs),
        "leak_control_chart": monitoring.build_leak_control_chart(*input_dfs),
    }
    for name, report in reports.items():
        materialize(report, f"{out_dir}/{name}")
    return gate_result


def default_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the channel it is attributed to in reports."""
    attributed = channels.with_default_channel(inputs.load_purchases(spark, data_dir))
    return attributed.select("transaction_id", "ga4_revenue", *rules.CHANNEL)


def channel_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's phantom revenue over all dates without writing output tables."""
    return channels.channel_health(
        _load_reconciled_totals(spark, data_dir, *rules.CAMPAIGN_TAGS)
    )


def rank_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by phantom revenue over all dates."""
    return channels.rank_channels(channel_health(spark, data_dir))


def channel_health_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = rules.CUTOVER
) -> DataFrame:
    """Build a point-in-time channel report using order statuses as of ``moment``."""
    purchases = inputs.load_purchases(spark, data_dir).filter(
        col("event_timestamp_utc") <= moment
    )
    updates = inputs.load_valid_updates(spark, data_dir).filter(
        col("updated_at_utc") <= moment
    )
    group_exprs = {name: col(name) for name in rules.CAMPAIGN_TAGS}
    return channels.channel_health(
        compute_reconciled_totals(purchases, get_latest_updates(updates), group_exprs)
    )


def deduplicated_channel_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each channel's revenue into verified, phantom and ghost, deduplicated by ID."""
    return channels.compute_deduplicated_channel_health(
        *inputs.load_purchases_and_ledger(spark, data_dir)
    )


def channel_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's reported return on ad spend (ROAS) with its ROAS net of reversals."""
    spend = read_table(spark, data_dir, "ad_spend")
    return channels.compute_channel_roas(
        *inputs.load_purchases_and_ledger(spark, data_dir), spend
    )


def suppression_adjusted_revenue(
    spark: SparkSession, data_dir: str, *, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Estimate each channel's revenue from browsers that blocked the tracker."""
    orders = read_table(spark, data_dir, "ledger_orders")
    return channels.estimate_suppression_adjusted_revenue(
        inputs.load_purchases(spark, data_dir), orders, cutover
    )


def restate_channel_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each channel's phantom revenue to reflect later voids and refunds."""
    latest_updates = get_latest_updates(inputs.load_valid_updates(spark, data_dir))
    return channels.restate_channel_leak(
        *inputs.load_purchases_and_ledger(spark, data_dir), latest_updates
    )


def phantom_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracked revenue from reversed orders and its share of total tracked revenue."""
    return channels.compute_phantom_exposure(_load_reconciled_totals(spark, data_dir))


def integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reconciled rows by integrity status."""
    return balances.summarize_integrity(_load_reconciled_totals(spark, data_dir))


def conservation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that reconciliation neither drops nor duplicates orders."""
    return balances.check_order_count_balance(
        *inputs.load_purchases_and_ledger(spark, data_dir)
    )


def revenue_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tracked and ledger revenue by session source and medium, with a grand total."""
    return balances.compute_revenue_balance(
        _load_reconciled_totals(spark, data_dir, "session_source", "session_medium")
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the gap between tracked revenue and the shop's net revenue by cause."""
    return balances.build_revenue_bridge(
        *inputs.load_purchases_and_ledger(spark, data_dir)
    )


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's matched, unmatched, reversed, paid and unpriced orders."""
    return balances.summarize_ledger(inputs.load_ledger(spark, data_dir))


def dashboard_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    view_prefix: str = "",
) -> DataFrame:
    """Overwrite and publish ``leak_dashboard`` with all subtotals by day, source and mode."""
    purchases, ledger = inputs.load_purchases_and_ledger(spark, data_dir)
    projected = purchases.select(
        "transaction_id", "ga4_revenue", "event_timestamp_utc", "utm_source"
    )
    path = f"{inputs.resolve_output_dir(spark, out_dir)}/leak_dashboard"
    materialize(balances.build_dashboard_rollup(stash(projected), ledger), path)
    return create_parquet_view(spark, f"{view_prefix}leak_dashboard", path)


def divergence_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_pct: float = rules.DIVERGENCE_THRESHOLD_PCT,
) -> DataFrame:
    """Check whether purchase and order counts agree within the threshold for publishing totals."""
    return monitoring.evaluate_divergence_gate(
        *inputs.load_purchases_and_ledger(spark, data_dir), threshold_pct
    )


def gated_kpi_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold_pct: float = rules.DIVERGENCE_THRESHOLD_PCT,
) -> DataFrame:
    """Publish days that pass the daily gate to ``daily_kpis`` and the rest to ``daily_alerts``.

    Gate results are written to ``daily_gate`` before anything is published. Both output tables are
    then overwritten, so a previously published day that now fails is retracted.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    gate_results = monitoring.evaluate_daily_gate(
        *inputs.load_purchases_and_ledger(spark, data_dir), threshold_pct
    )
    daily_gate = materialize(gate_results, f"{out_dir}/daily_gate")
    kpi_columns = ("published_conversions", "published_revenue")
    materialize(
        daily_gate.filter(~col("alert")).select("day", *kpi_columns),
        f"{out_dir}/daily_kpis",
    )
    materialize(
        daily_gate.filter("alert").drop("alert", *kpi_columns),
        f"{out_dir}/daily_alerts",
    )
    return daily_gate


def gated_channel_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold_pct: float = rules.DIVERGENCE_THRESHOLD_PCT,
) -> DataFrame:
    """Publish ``channel_report`` and ``headline`` using only days that pass the daily gate.

    The other days are written to ``failing_days`` first. All three tables are overwritten, so
    metrics for a previously published day that now fails are retracted.
    """
    purchases, ledger = inputs.load_purchases_and_ledger(spark, data_dir)
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    return _publish_passing_days(stash(purchases), ledger, out_dir, threshold_pct)


def leak_drift(
    spark: SparkSession, data_dir: str, *, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Compare each failure rate before and after the cutover to server-side collection."""
    return monitoring.compute_leak_drift(
        *inputs.load_purchases_and_ledger(spark, data_dir), cutover
    )


def leak_control_chart(
    spark: SparkSession, data_dir: str, *, baseline_days: int = 7, sigmas: float = 3.0
) -> DataFrame:
    """Flag days whose untracked order rate deviates from the trailing baseline."""
    return monitoring.build_leak_control_chart(
        *inputs.load_purchases_and_ledger(spark, data_dir), baseline_days, sigmas
    )


def suppression_by_browser(
    spark: SparkSession, data_dir: str, *, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Report tracker suppression by browser and operating system, before and after the cutover."""
    orders = read_table(spark, data_dir, "ledger_orders")
    return monitoring.compute_suppression_by_browser(
        inputs.load_purchases(spark, data_dir), orders, cutover
    )


def _publish_passing_days(
    purchases: DataFrame, ledger: DataFrame, out_dir: str, threshold_pct: float
) -> DataFrame:
    alerts = monitoring.evaluate_daily_gate(purchases, ledger, threshold_pct).filter(
        "alert"
    )
    counts = alerts.dropna(subset="day").select("day", "purchase_count", "order_count")
    failing_days = materialize(counts, f"{out_dir}/failing_days")
    report = channels.build_gated_channel_report(purchases, ledger, failing_days)
    materialize(
        report.filter(~col("is_total")).drop("is_total"), f"{out_dir}/channel_report"
    )
    materialize(
        report.filter("is_total").drop("is_total", *rules.CHANNEL),
        f"{out_dir}/headline",
    )
    return report


def _load_reconciled_totals(
    spark: SparkSession, data_dir: str, *purchase_columns: str
) -> DataFrame:
    group_exprs = {name: col(name) for name in purchase_columns}
    return compute_reconciled_totals(
        *inputs.load_purchases_and_ledger(spark, data_dir), group_exprs
    )
