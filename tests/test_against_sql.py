"""Test that every job with a reference SQL query returns exactly the same result as the query."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlens.plans import sql
from ledgerlens.plans.catalog import discover_jobs
from ledgerlens.session import settings
from tests.compare import assert_tables_equal, run_reference_query
from tests.conftest import SKEW_STRESS_CONF
from tests.plans import assert_plan_scales, get_physical_plan, recording_writes


@pytest.fixture(scope="module", params=["shop", "awkward", "empty"])
def runs(request, spark, data_root, awkward_dir, empty_dir):
    """Run the selected jobs and return the data directory and completed futures by job name.

    Small jobs spend most of their time waiting, so they run concurrently. The edge-case
    (``awkward``) dataset runs with hot-key splitting enabled.
    """
    dataset = request.param
    data_dir = {
        "shop": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[dataset]
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    job_names = [
        params["name"] for params in selected_params if params["runs"] == dataset
    ]

    def run_job(name):
        result_df = discover_jobs()[name](spark, data_dir)
        result_table = result_df.toArrow()
        output_dfs = [result_df, *writes_by_thread.pop(threading.get_ident(), [])]
        return result_table, [get_physical_plan(df) for df in output_dfs]

    with settings(
        spark, SKEW_STRESS_CONF if dataset == "awkward" else {}
    ), recording_writes() as writes_by_thread:
        with ThreadPoolExecutor(6) as pool:
            return data_dir, {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_query(runs, empty_dir, name):
    data_dir, futures = runs
    result_table, plans = futures[name].result()
    assert_tables_equal(result_table, run_reference_query(name, data_dir))
    assert result_table.num_rows > 0 or data_dir == empty_dir
    for plan in plans:
        assert_plan_scales(plan)
