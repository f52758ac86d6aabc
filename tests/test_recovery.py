"""Verify that results stay correct when shuffle output is lost mid-run, as on executor failure."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest

from orderloom.catalog import JOBS, get_reference_sql
from tests.compare import assert_matches_sql


@contextmanager
def losing_shuffle_output(spark, every_seconds: float) -> Iterator[None]:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def remove_shuffle_output() -> None:
        interval = every_seconds
        while not stop_event.wait(interval):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            # Back off exponentially so the job can finish even on a slow machine.
            interval *= 1.1

    fault_injector = Thread(target=remove_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize("name", ["last_touch", "abc_classes", "duplicate_accounts"])
def test_lost_shuffle_output_is_recomputed(spark, odd, spread, name):
    with losing_shuffle_output(spark, every_seconds=0.15):
        assert_matches_sql(JOBS[name](spark, odd), get_reference_sql(JOBS[name]), odd)
