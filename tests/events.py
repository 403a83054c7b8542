"""Collect Spark execution metrics from an event log."""

import json
import re
from collections import defaultdict
from contextlib import contextmanager
from dataclasses import dataclass, field

_RELEVANT_EVENT_PATTERN = re.compile(
    r'{"Event":"[\w.]*SparkListener(JobStart|TaskEnd|SQLExecutionStart)"'
)


@dataclass
class ExecutionMetrics:
    """Task input, output, shuffle and result size totals, plus the operator names from all plans."""

    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    result_bytes: int = 0
    operators: set = field(default_factory=set)


class EventLog:
    """Context manager that logs a running Spark session's events to a directory."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        jvm = spark._jvm
        self._context = spark.sparkContext._jsc.sc()
        conf = self._context.getConf()
        conf.set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        self._listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
        )

    def __enter__(self):
        self._listener.start()
        self._context.addSparkListener(self._listener)
        return self

    def __exit__(self, *exc_info):
        self._context.removeSparkListener(self._listener)
        self._listener.stop()

    @contextmanager
    def labelled(self, job_group):
        """Set the job group for this thread and any threads that inherit its local properties."""
        self._spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            yield
        finally:
            self._spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    def read(self):
        """Return the metrics recorded so far, keyed by job group."""
        self._context.listenerBus().waitUntilEmpty(300_000)
        metrics_by_group = defaultdict(ExecutionMetrics)
        group_by_stage = {}
        with next(self._folder.glob("events*")).open() as log_file:
            for event in map(
                json.loads, filter(_RELEVANT_EVENT_PATTERN.match, log_file)
            ):
                event_type = event["Event"].rpartition("SparkListener")[2]
                if event_type == "JobStart":
                    job_group = event["Properties"].get("spark.jobGroup.id")
                    group_by_stage |= dict.fromkeys(event["Stage IDs"], job_group)
                elif event_type == "TaskEnd" and (
                    task_metrics := event.get("Task Metrics")
                ):
                    totals = metrics_by_group[group_by_stage.get(event["Stage ID"])]
                    totals.rows_read += task_metrics["Input Metrics"]["Records Read"]
                    totals.rows_written += task_metrics["Output Metrics"][
                        "Records Written"
                    ]
                    shuffle_metrics = task_metrics["Shuffle Write Metrics"]
                    totals.rows_shuffled += shuffle_metrics["Shuffle Records Written"]
                    totals.result_bytes += task_metrics["Result Size"]
                elif event_type == "SQLExecutionStart":
                    metrics_by_group[event.get("jobGroupId")].operators.update(
                        _iter_operator_names(event["sparkPlanInfo"])
                    )
        return metrics_by_group


def _iter_operator_names(plan):
    yield plan["nodeName"]
    for child in plan["children"]:
        yield from _iter_operator_names(child)
