"""Capture Spark task metrics and query plans for a block of code using a dedicated event log."""

import json
from contextlib import contextmanager
from dataclasses import dataclass, field


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    plans: dict[int, dict] = field(default_factory=dict)

    def nodes(self):
        """Yield each node of the executed plans with the names of its ancestors, nearest first."""
        stack = [(plan, []) for plan in self.plans.values()]
        while stack:
            node, ancestors = stack.pop()
            yield node, ancestors
            stack += [
                (child, [node["nodeName"], *ancestors]) for child in node["children"]
            ]


@contextmanager
def recorded(spark, folder):
    folder.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
        elif "sparkPlanInfo" in event:
            metrics.plans[event["executionId"]] = event["sparkPlanInfo"]
