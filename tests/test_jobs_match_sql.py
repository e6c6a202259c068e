"""Tests that each job with a reference SQL query matches it exactly and has a scalable plan."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, expected, get_physical_plan
from tripline import jobs
from tripline.sqltext import has_sql


@pytest.fixture(scope="module")
def results(request, spark, given_dir, odd_dir, empty_dir):
    """Start the selected test cases up front and in parallel, as they spend most time waiting."""
    data_dirs = {"given": given_dir, "odd": odd_dir, "empty": empty_dir}

    def run_job(job: str, data: str):
        result_df = getattr(jobs, job)(spark, data_dirs[data])
        return result_df.toArrow(), get_physical_plan(result_df), data_dirs[data]

    cases = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (c.params["job"], c.params["data"]): pool.submit(run_job, **c.params)
            for c in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["given", "odd", "empty"])
@pytest.mark.parametrize("job", [job for job in jobs.__all__ if has_sql(job)])
def test_result_matches_sql(results, job, data):
    actual, plan, data_dir = results[job, data].result()
    assert_same_table(actual, expected(job, data_dir))
    # The edge-case topic ends over a day before the last maintenance run, so all its alerts expire.
    assert (
        actual.num_rows > 0
        or data == "empty"
        or (job, data) == ("compact_alert_tables", "odd")
    )
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
