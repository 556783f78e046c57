"""Helpers for collecting SQL metrics from executed Spark plans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class ExecutionMetrics:
    """Descriptions of executed plan nodes (``steps``) and their metric totals (``counts``)."""

    def __init__(self) -> None:
        self.steps: list[str] = []
        self.counts: Counter[tuple[str, str]] = Counter()

    def total(self, *substrings: str, metric: str = "number of output rows") -> int:
        """Sum ``metric`` over the plan nodes whose description contains all ``substrings``."""
        return sum(
            count
            for (description, name), count in self.counts.items()
            if name == metric
            and all(substring in description for substring in substrings)
        )


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect metrics for every action in the block. The yielded object is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    metrics = ExecutionMetrics()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return executions.last().executionId() if executions.size() else -1

    first_execution_id = get_last_execution_id() + 1
    yield metrics
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        metric_values = {
            pair._1(): pair._2()
            for pair in as_java(status_store.executionMetrics(execution_id).toList())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            metrics.steps.append(node.desc())
            for metric in as_java(node.metrics()):
                if metric.metricType() == "sum":
                    count = metric_values.get(metric.accumulatorId(), "0").replace(
                        ",", ""
                    )
                    metrics.counts[node.desc(), metric.name()] += int(count)
