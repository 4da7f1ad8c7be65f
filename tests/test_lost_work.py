"""Test that jobs return the same rows when completed shuffle output is lost, as happens on executor failure."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from idlemast import catalog
from tests.comparing import assert_matches_sql

pytestmark = pytest.mark.usefixtures("many_tasks")


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, times: int, every_seconds: float
) -> Iterator[None]:
    """Simulate shuffle data loss by periodically unregistering map outputs from Spark's MapOutputTracker."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_map_outputs() -> None:
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=remove_map_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "name", ["leasing_leads", "vacant_site_groups", "stream_lease_transitions"]
)
def test_job_recovers_from_lost_shuffle_output(spark, odd_tables, name):
    # Spark aborts a stage after four consecutive failures, so inject at most three.
    with losing_shuffle_output(spark, times=3, every_seconds=0.9):
        rows = catalog.jobs()[name](spark, odd_tables).toArrow()
    assert_matches_sql(rows, catalog.get_reference_sql(name), odd_tables)
