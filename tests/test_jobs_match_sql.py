"""Tests that each deterministic job matches its independent reference SQL query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.plans import sql
from martwright.plans.registry import JOBS
from martwright.warehouse.schemas import LEAD_FACT, ORDER_FACT
from tests.support import LARGE_TABLE_SETTINGS, assert_matches_sql, rows, settings

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
)
MAX_CONCURRENT_JOBS = 6
DASHBOARD = "warehouse_dashboard"


def check_job(spark, job, folder):
    result_df = JOBS[job](spark, folder)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(
        result_df._jdf.queryExecution().executedPlan().toString()
    )
    if job in (ORDER_FACT, LEAD_FACT):
        keys = sorted(key for (key,) in rows(result_df, result_df.columns[0]))
        assert keys == list(range(1, len(keys) + 1))
        result_df = result_df.drop(result_df.columns[0])
    assert_matches_sql(result_df, sql.statement(job), folder)


@pytest.fixture(
    scope="module", params=["sample_folder", "messy_folder", "empty_folder"]
)
def outcomes(spark, request):
    """Check each job on one dataset and return the completed futures by job name.

    The checks run concurrently because a single job this small leaves most cores idle.
    """
    folder = request.getfixturevalue(request.param)
    spark_conf = LARGE_TABLE_SETTINGS if request.param == "messy_folder" else {}
    with settings(spark, spark_conf), ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            job: pool.submit(check_job, spark, job, folder)
            for job in sql.list_sql_jobs()
        }


@pytest.mark.parametrize("job", sql.list_sql_jobs())
def test_job_matches_reference_sql(outcomes, job):
    outcomes[job].result()


def test_empty_dashboard_has_only_totals_and_checks(spark, empty_folder):
    metrics = rows(JOBS[DASHBOARD](spark, empty_folder))
    check_reports = ("quality_area_values", "warehouse_completeness")
    assert {
        label for report, label, _, _ in metrics if report not in check_reports
    } == {"all"}


@pytest.mark.parametrize("job", sorted(JOBS.keys() - sql.list_sql_jobs() - {DASHBOARD}))
def test_jobs_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_folder, job
):
    assert rows(JOBS[job](spark, empty_folder)) == []
