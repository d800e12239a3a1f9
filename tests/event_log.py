"""Read executed plans from the Spark event log, including checkpoints, writes and streams."""

import json
from collections import defaultdict
from pathlib import Path

EXCLUDED_EVENTS = [
    *(
        f"SparkListener{event_type}"
        for event_type in "TaskStart TaskEnd StageSubmitted StageCompleted JobStart JobEnd".split()
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


def event_log_settings(log_dir):
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_EVENTS),
    }


def _steps(plan):
    yield plan["simpleString"]
    for child in plan["children"]:
        yield from _steps(child)


def read_plan_nodes_by_tag(spark):
    """Map each job tag to the nodes of all physical plans executed under it."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")
    nodes_by_tag = defaultdict(set)
    with log_path.open() as lines:
        for event in (
            json.loads(line) for line in lines if "SQLExecutionStart" in line[:100]
        ):
            for tag in event["jobTags"]:
                nodes_by_tag[tag].update(_steps(event["sparkPlanInfo"]))
    return nodes_by_tag
