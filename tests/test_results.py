"""Validate each job against its reference SQL on typical, edge-case and empty datasets.

A job on such small inputs leaves most cores idle, so the selected cases run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.catalog import JOBS, get_reference_sql
from tests.compare import assert_matches_sql
from tests.tables import MULTI_PARTITION_CONF

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
CASES = [(name, data) for data in ("small", "odd") for name in JOBS_WITH_SQL]
CASES += [(name, "empty") for name in JOBS]

# The typical dataset runs with Spark's defaults instead of the recommended settings.
SPARK_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    ),
}
SETTINGS = {"small": SPARK_DEFAULTS, "odd": MULTI_PARTITION_CONF, "empty": {}}


@pytest.fixture(scope="module")
def checked_rows(request, spark, small, odd, empty):
    """Map each case to a future of its row count, validated against reference SQL if available."""
    folders = {"small": small, "odd": odd, "empty": empty}

    def run_and_validate(name: str, data: str) -> int:
        session = spark.newSession()
        for key, value in SETTINGS[data].items():
            session.conf.set(key, value)
        result = JOBS[name](session, folders[data])
        sql = get_reference_sql(JOBS[name])
        return (
            assert_matches_sql(result, sql, folders[data])
            if sql
            else len(result.collect())
        )

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        item.name: pool.submit(run_and_validate, **item.callspec.params)
        for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, data", CASES)
def test_job_matches_reference_sql(request, checked_rows, name, data):
    row_count = checked_rows[request.node.name].result()
    if data != "empty":
        assert row_count > 0
    elif name not in JOBS_WITH_SQL:
        assert row_count == 0
