"""Check each job's output against its reference SQL on realistic, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pytest

from plateflow.catalog import discover_jobs, load_reference_sql
from tests.support import assert_matches_spec

JOBS_WITH_SQL_SPEC = {
    name: job for name, job in discover_jobs().items() if load_reference_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(spark, tiny_slices, request):
    """Yield a future for each selected comparison, keyed by job name and dataset.

    Comparisons run concurrently because each spends most of its time waiting on Spark.
    """

    def run_comparison(name: str, data_dir: str) -> None:
        assert_matches_spec(
            JOBS_WITH_SQL_SPEC[name](spark.newSession(), data_dir),
            JOBS_WITH_SQL_SPEC[name],
            data_dir,
        )

    pool = ThreadPoolExecutor(max_workers=4)
    futures: dict[tuple[str, str], Future] = {}
    for item in request.session.items:
        if getattr(item, "function", None) is test_job_returns_what_its_sql_states:
            name, dataset = (
                item.callspec.params["name"],
                item.callspec.params["dataset"],
            )
            with suppress(pytest.skip.Exception):
                data_dir = request.getfixturevalue(dataset)
                futures[name, dataset] = pool.submit(run_comparison, name, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_returns_what_its_sql_states(comparisons, request, name, dataset):
    request.getfixturevalue(dataset)
    comparisons[name, dataset].result()
