"""Tests that every job with an exact result matches its reference SQL on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, get_reference_sql
from tillwise.jobs import JOBS

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
SHOPS = ["small_shop", "odd_shop", "empty_shop"]


def compare(spark, name, data_dir):
    assert_matches_sql(
        JOBS[name](spark, data_dir), get_reference_sql(JOBS[name]), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since small jobs spend most of their time in query planning."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_matches_sql"
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["shop"]): pool.submit(
            compare, spark, case["name"], request.getfixturevalue(case["shop"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("shop", SHOPS)
def test_job_matches_sql(comparisons, name, shop):
    comparisons[name, shop].result()


def test_only_learned_approximate_and_release_jobs_lack_reference_sql():
    jobs_without_sql = JOBS.keys() - JOBS_WITH_SQL
    assert all(
        name.startswith(("learned_", "approx_")) or name == "weekly_release"
        for name in jobs_without_sql
    )
