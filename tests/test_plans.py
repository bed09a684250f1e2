"""Query plan tests for predicate pushdown, column pruning and minimal shuffles in count reports."""

import re
from unittest.mock import patch

import pytest

from ledgerlens.operators import balances, faults
from ledgerlens.operators.staging import stage_purchases
from ledgerlens.plans import attribution, control, detection, events, inputs, reports
from tests.plans import get_physical_plan, recording_writes, count_shuffled_rows
from tests.rows import append_table_files, event, make_df, order, make_purchase

DAY = 86_400


@pytest.fixture(scope="module")
def shop(data_root) -> str:
    return str(data_root / "sf0.001")


def test_duplicate_fires_pushes_down_filter_and_prunes_nested_columns(spark, shop):
    plan = get_physical_plan(detection.duplicate_fires(spark, shop))
    assert "EqualTo(event_name,purchase)" in plan
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<event_name:string,"
        "event_params:array<struct<key:string,value:struct<string_value:string>>>>"
    ]


def test_staging_uses_single_codegen_stage_without_shuffle(spark, shop):
    plan_lines = get_physical_plan(inputs.load_purchases(spark, shop)).splitlines()
    assert (
        all("*(1)" in line for line in plan_lines[:-1]) and "FileScan" in plan_lines[-1]
    )


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (detection.cross_domain_dropoffs, 0),
        (reports.divergence_gate, 0),
        (reports.conservation_check, 1),
        (reports.revenue_bridge, 1),
        (detection.risk_priority, 1),
        (detection.join_fanout_audit, 1),
    ],
)
def test_per_id_reports_avoid_joins_and_extra_shuffles(spark, shop, job, shuffles):
    plan = get_physical_plan(job(spark, shop))
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == shuffles


def test_sampling_applies_map_side_window_group_limit(spark, shop):
    plan = get_physical_plan(detection.sample_discrepancies(spark, shop))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job, sorts",
    [
        (control.impute_revenue, 0),
        (control.mark_reversals, 0),
        (control.inject_faults, 2),
    ],
)
def test_control_jobs_avoid_unnecessary_sorts(spark, shop, job, sorts):
    with patch.object(
        faults, "number_rows", wraps=faults.number_rows
    ) as number_rows_spy:
        job(spark, shop)
    assert number_rows_spy.call_count == sorts


def test_staging_writes_purchases_once(spark, shop):
    with recording_writes() as writes:
        staged_count = events.stage_purchases(spark, shop).count()
    [written_dfs] = writes.values()
    assert (
        len(written_dfs) == 2
        and written_dfs[0].count() == staged_count > 10 * written_dfs[1].count()
    )


def test_last_touch_recovery_prefilters_to_visitors_with_untagged_purchases(
    spark, tmp_path
):
    touchpoints = [
        event(visitor=f"v{i}", params={"utm_source": "ads"}) for i in range(500)
    ]
    data_dir = append_table_files(
        tmp_path, web_events=[*touchpoints, make_purchase("A", seconds=1, visitor="v7")]
    )
    with recording_writes() as writes:
        assert (
            attribution.recover_last_touch(spark, data_dir).first().touch_source
            == "ads"
        )
    [written_dfs] = writes.values()
    assert [(len(df.collect()), count_shuffled_rows(df) < 5) for df in written_dfs] == [
        (1, True)
    ] * 2


def test_rollup_avoids_fanout_for_placeholder_id_across_days(spark):
    offsets = [day * DAY for day in range(200)]
    events_df = make_df(
        spark, "web_events", [make_purchase("", 1, offset) for offset in offsets]
    )
    ledger_df = make_df(
        spark, "ledger_orders", [order("", seconds=offset) for offset in offsets]
    )
    rollup_df = balances.build_dashboard_rollup(stage_purchases(events_df), ledger_df)
    assert (
        max(row.row_count for row in rollup_df.collect())
        == 200 * 200
        > 10 * count_shuffled_rows(rollup_df)
    )
