"""Compare every job that can be expressed in SQL with its reference query."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from reelkin.jobs import JOBS
from reelkin.limits import CONF_PREFIX
from reelkin.sources.scratch import scratch_scope
from tests.support import assert_tables_equal, query, statement

JOBS_WITH_SQL = [name for name in JOBS if statement(name)]
# These limits force a few hundred rows through the large-input paths: salting, tiling, pruning and range-based ranking.
TINY_LIMITS = {
    "small_bytes": 0,
    "broadcast_rows": 0,
    "task_rows": 48,
    "prune_terms": 0,
    "prune_depth": 2,
    "lookup_terms": 0,
    "cell_copies": 0,
}


@pytest.fixture(scope="module")
def folders(data_root, odd_dir, empty_dir) -> dict[str, str]:
    return {
        "generated": str(data_root / "sf0.01"),
        "odd": odd_dir,
        "odd, as if huge": odd_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, session, folders):
    """Yield futures for the selected tests' jobs, which run concurrently because small jobs leave cores idle."""

    def run_job(name: str, tables: str):
        spark = session.newSession()
        if tables == "odd, as if huge":
            for limit, value in TINY_LIMITS.items():
                spark.conf.set(CONF_PREFIX + limit, str(value))
        with scratch_scope(spark):
            return JOBS[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "tables"), [*product(JOBS_WITH_SQL, ["generated", "odd", "empty"])]
)
def test_job_matches_reference_sql(results, folders, name, tables):
    assert_tables_equal(
        results[name, tables].result(), query(folders[tables], statement(name))
    )


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_reference_sql_return_rows_only_for_nonempty_input(
    results, name, tables
):
    result = results[name, tables].result()
    if name == "approx_similarity_shares":
        assert [share > 0 for share in result["share"].to_pylist()] == [
            tables == "odd"
        ] * 6
    else:
        assert (len(result) > 0) == (tables == "odd")
