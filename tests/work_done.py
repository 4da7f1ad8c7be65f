"""Collect actual per-operator row counts from the SQL metrics of executed query plans."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def rows_made(
    spark: SparkSession, step: str, measure: str = "number of output rows"
) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the ``measure`` metric of each plan node whose name contains ``step``."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    counts = []
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    wait_for_metrics = spark._jsc.sc().listenerBus().waitUntilEmpty
    spark.range(1).collect()
    wait_for_metrics()
    first_execution_id = status_store.executionsList().last().executionId() + 1
    yield counts
    spark.range(1).collect()
    wait_for_metrics()
    for execution_id in range(
        first_execution_id, status_store.executionsList().last().executionId()
    ):
        metric_entries = (
            status_store.executionMetrics(execution_id).mkString("\0").split("\0")
        )
        metric_values = dict(
            entry.split(" -> ", 1) for entry in metric_entries if entry
        )
        for node in as_list(status_store.planGraph(execution_id).allNodes()):
            for metric in as_list(node.metrics()) if step in node.name() else []:
                if metric.name() == measure:
                    counts.append(
                        int(
                            metric_values.get(str(metric.accumulatorId()), "0").replace(
                                ",", ""
                            )
                        )
                    )
