"""Test the command-line interface."""

from datetime import datetime, timezone

import pytest

from ledgerlens import cli
from ledgerlens.plans.catalog import discover_jobs
from ledgerlens.sources.csv_files import write_ledger_csv
from ledgerlens.sources.shards import write_event_shards
from tests.rows import make_df, order, make_purchase, collect_sorted_tuples


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


@pytest.mark.parametrize(
    "words, option, value",
    [
        (
            "leak_drift d --cutover 2021-02-01",
            "cutover",
            datetime(2021, 2, 1, tzinfo=timezone.utc),
        ),
        ("match_window_sweep d --windows 5 10", "windows", [5, 10]),
        ("run_control_ledger i o --suppress 0.2", "suppress", 0.2),
        ("stream_reconcile d --out-dir o", "out_dir", "o"),
    ],
)
def test_option_types_are_inferred_from_job_signature(words, option, value):
    assert getattr(cli.build_parser().parse_args(words.split()), option) == value


def test_batch_reconciliation_with_event_shards_and_csv_ledger(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    events_dir, ledger_dir, out_dir = (
        str(tmp_path / name) for name in ("events", "ledger", "out")
    )
    write_event_shards(
        make_df(
            spark, "web_events", [make_purchase("A", 8), make_purchase("B", 2, 86_400)]
        ),
        events_dir,
    )
    write_ledger_csv(
        make_df(spark, "ledger_orders", [order("A", status="voided")]), ledger_dir
    )

    options = ["--end", "20210105", "--ledger-format", "csv", "--save", out_dir]
    cli.main(["run_reconciliation", events_dir, ledger_dir, out_dir, *options])
    saved_df = spark.read.parquet(f"{out_dir}/run_reconciliation")
    assert collect_sorted_tuples(saved_df) == [
        ("direct", "none", "not set", 1, 8, 0, 8, 100.0, 1)
    ]
    assert "phantom_revenue_leak" in capsys.readouterr().out
