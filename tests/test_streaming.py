"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

import os
import time
from pathlib import Path

import pytest

from ledgerlens.plans import live
from ledgerlens.session import settings
from ledgerlens.streaming import collection, intraday
from ledgerlens.streaming.reconcile import OUTCOME_COLUMNS
from ledgerlens.streaming.runner import read_table_stream
from tests.compare import assert_tables_equal, run_reference_query
from tests.rows import (
    append_table_files,
    timestamp_at,
    event,
    hit,
    message,
    order,
    make_purchase,
    collect_sorted_tuples,
)

HOUR, DAY = 3600, 86_400

INPUTS = {
    "stream_stage_purchases": ["intraday_events"],
    "stream_validate_intraday": ["intraday_events"],
    "stream_duplicate_fires": ["intraday_events"],
    "stream_collect_and_route": ["tag_hits"],
    "stream_forward_events": ["tag_hits"],
    "stream_server_feed_outages": ["tag_hits"],
    "stream_reconcile": ["web_events", "ledger_orders"],
    "stream_divergence_alerts": ["web_events", "ledger_orders"],
    "stream_phantom_corrections": ["web_events", "order_updates"],
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_checkpoint_commit(out_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in out_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            file.unlink()


def route_one_feed(hits, out_dir: str):
    return collection.collect_and_route([hits], out_dir)


def test_reconcile_matches_order_arriving_weeks_late(spark, tmp_path):
    def run_stream(**tables):
        outcomes = live.stream_reconcile(
            spark, append_table_files(tmp_path, **tables), f"{tmp_path}/out"
        )
        actual = spark.read.parquet(f"{tmp_path}/out/outcomes").select(*OUTCOME_COLUMNS)
        assert_tables_equal(actual, run_reference_query("stream_reconcile", tmp_path))
        return collect_sorted_tuples(outcomes, "ga4_transaction_id", "shopify_order_id")

    before_midnight = 14 * HOUR - 1
    purchases = [
        make_purchase("A", 5, before_midnight),
        make_purchase("B", 5, 20 * DAY),
    ]
    assert run_stream(web_events=purchases, ledger_orders=[]) == [
        ("A", None),
        ("B", None),
    ]
    next_day_order = order("A", seconds=before_midnight + 300)
    assert run_stream(ledger_orders=[next_day_order]) == [("A", "A"), ("B", None)]
    delete_last_checkpoint_commit(tmp_path / "out")
    assert run_stream() == [("A", "A"), ("B", None)]


def test_deduplicates_across_feeds_and_quarantines_late_hits(spark, tmp_path):
    def run_stream(browser_hits, server_hits):
        input_dirs = [
            append_table_files(tmp_path / "b", tag_hits=browser_hits),
            append_table_files(tmp_path / "s", tag_hits=server_hits),
        ]
        feeds = [
            read_table_stream(spark, input_dir, "tag_hits") for input_dir in input_dirs
        ]
        routed = collection.collect_and_route(feeds, f"{tmp_path}/out").wait()
        return collect_sorted_tuples(
            routed, "hit_id", "destination", "server_cookie_id"
        )

    clock_skew_fields = {"seconds": 900 * DAY, "received": 0, "ad_storage": None}
    run_stream(
        [
            hit(1, "A", "browser", ad_storage="denied"),
            hit(2, "F", "browser", **clock_skew_fields),
        ],
        [hit(3, "F", **clock_skew_fields)],
    )
    routed = run_stream(
        [],
        [
            hit(4, "A", received=5),
            hit(5, "B", received=HOUR),
            hit(6, "C", received=HOUR + 1),
        ],
    )
    assert routed == [
        (1, "analytics", None),
        (2, "analytics", None),
        (5, "advertising", "cookie"),
        (5, "analytics", "cookie"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/late_hits"), "hit_id"
    ) == [(6,)]


@pytest.mark.parametrize("start", [collection.forward_server_hits, route_one_feed])
def test_hits_in_out_of_order_files_are_delivered_exactly_once(spark, tmp_path, start):
    def run_stream():
        hits = read_table_stream(spark, str(tmp_path), "tag_hits", batch_bytes=1)
        job = start(hits, f"{tmp_path}/out")
        delivered = collect_sorted_tuples(job.wait(), "hit_id")
        assert not job.queries[0].lastProgress.stateOperators
        return delivered

    initial_hits = [hit(1, "A"), hit(2, None)]
    append_table_files(tmp_path, tag_hits=initial_hits)
    append_table_files(tmp_path, tag_hits=[hit(3, "B", seconds=30 * DAY)])
    run_stream()
    append_table_files(
        tmp_path,
        tag_hits=[*initial_hits, hit(4, "C", seconds=-DAY), hit(5, None), hit(5, None)],
    )
    os.utime(max(tmp_path.glob("tag_hits.parquet/*")), (0, time.time() - 30 * DAY))
    run_stream()
    delete_last_checkpoint_commit(tmp_path / "out")
    assert run_stream() == [(hit_id,) for hit_id in range(1, 6) for _ in range(2)]
    assert len(list(tmp_path.glob("out/checkpoints/*/commits/[0-9]*"))) == 3


def test_invalid_events_are_quarantined_with_validation_errors(spark, tmp_path):
    events = [
        make_purchase("A", 5),
        make_purchase(None, 5),
        event(visitor=None, exported_at=timestamp_at(301)),
    ]
    live.stream_validate_intraday(
        spark, append_table_files(tmp_path, intraday_events=events), f"{tmp_path}/out"
    )
    faults = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "faults"
    )
    assert faults == [(["missing_id"],), (["missing_visitor", "late"],)]


def test_invalid_updates_are_quarantined_with_raw_values(spark, tmp_path):
    updates = [message(1, "A", "voided", updated_at="yesterday")]
    input_dir = append_table_files(
        tmp_path, web_events=[make_purchase("A")], order_updates=updates
    )
    classifications = live.stream_phantom_corrections(
        spark, input_dir, f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(classifications, "mode") == [("FM-05",)]
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_sorted_tuples(quarantine, "updated_at", "problem") == [
        ("yesterday", "updated_at")
    ]


def test_running_job_processes_new_files(spark, tmp_path):
    input_dir = append_table_files(tmp_path, intraday_events=[make_purchase("A")])
    events = read_table_stream(spark, input_dir, "intraday_events")
    job = intraday.flag_duplicate_fires(
        events, f"{tmp_path}/out", every="100 milliseconds"
    )
    try:
        job.queries[0].processAllAvailable()
        assert collect_sorted_tuples(job.read()) == []
        append_table_files(tmp_path, intraday_events=[make_purchase("A")])
        deadline = time.monotonic() + 60
        while job.read().isEmpty() and time.monotonic() < deadline:
            job.queries[0].processAllAvailable()
        assert collect_sorted_tuples(
            job.read(), "transaction_id", "fire_count", "distinct_times"
        ) == [("A", 2, 1)]
    finally:
        job.stop()
