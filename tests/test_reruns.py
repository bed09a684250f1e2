"""Tests for the output, idempotency and failure recovery of jobs that write tables."""

import pytest

from ledgerlens.operators.order_feed import get_status_as_of, get_valid_updates
from ledgerlens.operators.stored import (
    DatePartitionedPurchases,
    IncrementalReconciliation,
    StoredLedger,
)
from ledgerlens.plans import collection, events, ledger, reconciliation, reports
from ledgerlens.sources import upserts
from tests.compare import assert_tables_equal, to_row_multiset, run_reference_query
from tests.rows import (
    append_table_files,
    timestamp_at,
    make_event_param,
    event,
    make_df,
    hit,
    message,
    order,
    make_purchase,
    collect_sorted_tuples,
)

DAY = 86_400


def read_output_table(spark, out_dir, table_name):
    return spark.read.parquet(f"{out_dir}/{table_name}")


def fail_before_commit_marker(monkeypatch, markers_allowed: int) -> None:
    """Allow ``markers_allowed`` commits, then fail after writing data but before committing it."""
    create_marker = upserts.create_marker
    remaining_markers = iter(range(markers_allowed))

    def create_marker_or_fail(spark, path):
        if next(remaining_markers, None) is None:
            raise OSError("stopped")
        create_marker(spark, path)

    monkeypatch.setattr(upserts, "create_marker", create_marker_or_fail)


@pytest.mark.parametrize(
    "job, tables",
    [
        (
            reconciliation.reconcile_to_channel_health,
            ["purchases", "repeated_keys", "reconciliation"],
        ),
        (reports.dashboard_rollup, ["leak_dashboard"]),
        (ledger.load_ledger_csv, ["ledger", "quarantine"]),
        (ledger.parse_order_updates, ["updates", "quarantine"]),
        (ledger.order_status_history, ["status_history"]),
        (collection.conversion_retractions, ["retractions"]),
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, job, tables):
    def run():
        job(spark, awkward_dir, str(tmp_path))
        return [
            to_row_multiset(read_output_table(spark, tmp_path, name)) for name in tables
        ]

    first_output = run()
    assert all(first_output) and run() == first_output


def test_batch_run_reports_duplicate_keys_and_registers_views(spark, tmp_path, caplog):
    duplicate_key_params = [
        make_event_param("transaction_id", "A"),
        make_event_param("value", 5),
        make_event_param("value", 9),
    ]
    purchases = [
        event("purchase", params=duplicate_key_params),
        make_purchase("B", 7),
        make_purchase("C", 1, 40 * DAY),
    ]
    data_dir = append_table_files(
        tmp_path, web_events=purchases, ledger_orders=[order("A", status="voided")]
    )
    reconciliation.reconcile_to_channel_health(spark, data_dir, f"{tmp_path}/out")

    report_df = read_output_table(spark, tmp_path, "out/repeated_keys")
    assert collect_sorted_tuples(report_df, "transaction_id", "repeated_keys") == [
        ("A", "value")
    ]
    assert "1 purchases repeat a key" in caplog.text
    assert spark.sql("SELECT * FROM classified_orders").count() == 2
    revenue_leak_df = spark.sql(
        "SELECT ga4_reported_revenue, phantom_revenue_leak FROM channel_health"
    )
    assert collect_sorted_tuples(revenue_leak_df) == [(12, 5)]


def test_reports_from_staged_purchases_match_reports_from_raw_events(
    spark, awkward_dir, tmp_path
):
    events.stage_purchases(
        spark, awkward_dir, str(tmp_path), start="20200101", end="20220101"
    )
    orders_path = f"{awkward_dir}/ledger_orders.parquet"
    reports.run_reports(
        spark, f"{tmp_path}/purchases", orders_path, f"{tmp_path}/reports"
    )
    report_names = {report_dir.name for report_dir in (tmp_path / "reports").iterdir()}
    gated_reports = {"failing_days", "channel_report", "headline"}
    assert gated_reports < report_names and len(report_names - gated_reports) == 8
    for name in report_names - gated_reports:
        assert_tables_equal(
            read_output_table(spark, tmp_path / "reports", name),
            run_reference_query(name, awkward_dir),
        )


def test_published_day_is_removed_when_it_fails_quality_gate(spark, tmp_path):
    def run():
        reports.gated_kpi_publish(spark, str(tmp_path), f"{tmp_path}/out")
        output_dfs = (
            read_output_table(spark, tmp_path, f"out/{name}")
            for name in ("daily_kpis", "daily_alerts")
        )
        return [
            [day.day for day, in collect_sorted_tuples(df, "day")] for df in output_dfs
        ]

    purchases = [make_purchase("A", 5), make_purchase("B", 5, DAY)]
    append_table_files(
        tmp_path,
        web_events=purchases,
        ledger_orders=[order("A"), order("B", seconds=DAY)],
    )
    assert run() == [[5, 6], []]
    append_table_files(tmp_path, ledger_orders=[order("C", seconds=DAY)])
    assert run() == [[5], [6]]


def test_incremental_loads_resume_after_failure_and_apply_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run(cutoff_dates=("20210105", "20210106", "20210201")):
        return reconciliation.incremental_reconcile(
            spark, awkward_dir, str(tmp_path), cuts=cutoff_dates
        )

    table = IncrementalReconciliation(spark, f"{tmp_path}/transactions")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_before_commit_marker(patch, markers_allowed=2)
        run()
    assert table.loads_done() == ["start to 20210105", "20210105 to 20210106"]
    for _ in range(2):
        assert_tables_equal(
            run(), run_reference_query("incremental_reconcile", awkward_dir)
        )
    assert len(table.loads_done()) == 4
    with pytest.raises(ValueError, match="other loads"):
        run(["20210110"])


def test_late_arriving_order_updates_failure_mode_and_duplicate_load_is_skipped(
    spark, tmp_path
):
    def run_load(load_name, event_rows, order_rows):
        data_dir = append_table_files(
            tmp_path / load_name, web_events=event_rows, ledger_orders=order_rows
        )
        input_paths = (
            f"{data_dir}/web_events.parquet",
            f"{data_dir}/ledger_orders.parquet",
        )
        reconciled_df = reconciliation.run_incremental_load(
            spark, load_name, *input_paths, f"{tmp_path}/out"
        )
        return collect_sorted_tuples(reconciled_df, "order_rows", "mode")

    assert run_load("monday", [make_purchase("A")], []) == [(0, "FM-05")]
    for _ in range(2):
        assert run_load("tuesday", [], [order("A", status="voided")]) == [(1, "FM-03")]


def test_ledger_upsert_ignores_stale_updates_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def apply_updates(*messages):
        return table.apply(
            get_valid_updates(make_df(spark, "order_updates", list(messages)))
        )

    def read_statuses():
        return collect_sorted_tuples(
            table.read(), "order_id", "financial_status", "outcome"
        )

    table = StoredLedger(spark, str(tmp_path))
    table.start_from(
        make_df(spark, "ledger_orders", [order("A"), order("A"), order("K")])
    )
    newer_updates = [message(5, "A", "refunded", 60), message(6, "N", "paid", 60)]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_before_commit_marker(patch, markers_allowed=0)
        apply_updates(*newer_updates)
    assert read_statuses() == [("A", "paid", "kept")] * 2 + [("K", "paid", "kept")]

    assert apply_updates(*newer_updates) == 2
    assert (
        apply_updates(
            *newer_updates, message(9, "A", "paid", 30), message(4, "A", "paid", 60)
        )
        == 0
    )
    assert apply_updates(message(7, "N", None, 60)) == 1
    table.start_from(make_df(spark, "ledger_orders", [order("A")]))
    assert read_statuses() == [
        ("A", "refunded", "updated"),
        ("K", "paid", "kept"),
        ("N", None, "inserted"),
    ]


def test_daily_shard_overwrites_only_its_date_partition(spark, tmp_path):
    intraday_df = make_df(
        spark,
        "web_events",
        [make_purchase(f"I{day}", 1, day * DAY) for day in range(3)],
    )
    daily_df = make_df(spark, "web_events", [make_purchase("D0"), event(seconds=DAY)])
    table = DatePartitionedPurchases(spark, str(tmp_path))
    table.load_intraday(intraday_df)
    untouched_files = sorted(tmp_path.glob("*/event_date=20210107/*"))
    for _ in range(2):
        table.load_daily(daily_df)
    assert untouched_files and untouched_files == sorted(
        tmp_path.glob("*/event_date=20210107/*")
    )
    table.load_intraday(intraday_df)
    assert collect_sorted_tuples(table.read(), "transaction_id", "origin") == [
        ("D0", "daily"),
        ("I2", "intraday"),
    ]


def test_csv_load_appends_new_files_and_quarantines_raw_invalid_lines(spark, tmp_path):
    input_dir = tmp_path / "files"
    out_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(
        b"header\r\nA,1.50,paid,,true\r\n\r\nB,free,paid,,true\r\n"
    )
    ledger.run_ledger_load(spark, str(input_dir), out_dir)
    (input_dir / "b.csv").write_bytes(b"header\nA,1.50,paid,,true")
    ledger.run_ledger_load(spark, str(input_dir), out_dir)

    loaded_rows = collect_sorted_tuples(
        read_output_table(spark, out_dir, "ledger"), "file_name", "line_no", "order_id"
    )
    assert loaded_rows == [("a.csv", 2, "A"), ("b.csv", 2, "A")]
    assert collect_sorted_tuples(read_output_table(spark, out_dir, "quarantine")) == [
        ("a.csv", 4, "B,free,paid,,true", "price")
    ]


def test_status_history_supports_point_in_time_lookup(spark, tmp_path):
    updates = [
        message(1, "A"),
        message(2, "A", "voided", 60),
        message(3, "A", "paid", 120),
    ]
    history_df = ledger.order_status_history(
        spark, append_table_files(tmp_path, order_updates=updates)
    )
    versions = [
        collect_sorted_tuples(
            get_status_as_of(history_df, timestamp_at(second)), "version"
        )
        for second in (-1, 59, 60, 999)
    ]
    assert versions == [[], [(1,)], [(2,)], [(3,)]]


def test_outputs_are_partitioned_by_destination_and_target(spark, tmp_path):
    params = [
        make_event_param("page_location", "/"),
        make_event_param("value", 3),
        make_event_param("value", 4),
    ]
    data_dir = append_table_files(
        tmp_path, tag_hits=[hit(1, event_params=params), hit(2, ad_storage=None)]
    )
    collection.route_by_consent(spark, data_dir, data_dir)
    collection.forward_events(spark, data_dir, data_dir)

    assert collect_sorted_tuples(
        read_output_table(spark, data_dir, "routed/destination=advertising"), "hit_id"
    ) == [(1,)]
    anonymized_df = read_output_table(
        spark, data_dir, "routed/destination=analytics"
    ).filter("hit_id = 2")
    pii_cols = ("user_pseudo_id", "server_cookie_id", "ip_address", "user_properties")
    assert collect_sorted_tuples(anonymized_df, *pii_cols) == [(None,) * 4]
    restricted_df = read_output_table(
        spark, data_dir, "forwarded/target=restricted"
    ).filter("hit_id = 1")
    forwarded_rows = collect_sorted_tuples(
        restricted_df,
        "event_params.value.int_value",
        "user_properties.value",
        "ip_address",
    )
    assert forwarded_rows == [([3, 4], ["gold"], None)]
