"""Read executed query plans from the Spark event log, including those of intermediate writes."""

import json
import threading
import uuid
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path


class EventLog:
    """Incremental event log reader. Threads can capture their own plans concurrently."""

    def __init__(self, spark):
        self._context = spark.sparkContext
        (self._path,) = Path(self._context.getConf().get("spark.eventLog.dir")).glob(
            "local-*"
        )
        self._position, self._lock = 0, threading.Lock()
        self._groups, self._nodes = defaultdict(list), {}

    @contextmanager
    def watching(self):
        """Yield a list that is populated on exit with the plan nodes executed in the block."""
        job_group_id, nodes = uuid.uuid4().hex, []
        self._context.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            yield nodes
        finally:
            self._context.setLocalProperty("spark.jobGroup.id", None)
        self._context._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        with self._lock:
            self._catch_up()
            nodes += [
                node
                for execution_id in self._groups.pop(job_group_id)
                for node in self._nodes.pop(execution_id)
            ]

    def _catch_up(self):
        with self._path.open("rb") as log:
            log.seek(self._position)
            while (line := log.readline()).endswith(b"\n"):
                self._position += len(line)
                if b'"sparkPlanInfo"' in line:
                    event = json.loads(line)
                    self._nodes[event["executionId"]] = list(
                        _nodes(event["sparkPlanInfo"])
                    )
                    if event.get("jobGroupId"):
                        self._groups[event["jobGroupId"]].append(event["executionId"])


def _nodes(plan):
    yield plan["simpleString"]
    if plan["nodeName"] != "ReusedExchange":
        for child in plan["children"]:
            yield from _nodes(child)
