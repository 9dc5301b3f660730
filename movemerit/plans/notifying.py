"""Notification stage: queue a run's messages in an outbox table, then send them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movemerit.operators import notifications
from movemerit.plans.rewards import read_snapshot
from movemerit.policy import Run
from movemerit.sources.store import Store

log = logging.getLogger(__name__)

Sender = Callable[[str], object]
"""Posts one JSON payload and raises on failure. Runs on the executors."""

_MESSAGE_KEY = ["run_id", "kind", "seq"]
_ATTEMPTS_SCHEMA = "run_id string, kind string, seq int, error string"


class SendCounts(NamedTuple):
    """Sent and failed message counts for one attempt. Failed messages stay queued."""

    sent: int
    failed: int


def queue_messages(store: Store, run: Run) -> DataFrame:
    """Overwrite the run's ``outbox`` rows with recap and latest-activity messages; return them."""
    employees = store.read("employees")
    activities = store.read("activities")
    snapshot = read_snapshot(store, run.run_id)
    recap = notifications.build_recaps(snapshot, employees, store.read("run_log"), run)
    latest = notifications.latest_activities(
        activities, employees, run.policy.message_count
    )
    congratulations = notifications.build_congratulations(
        latest, store.read("sport_catalog"), run.policy.brand
    )
    messages = notifications.build_outbox(recap, congratulations, run.run_id)
    metrics = store.replace_slice("outbox", "run_id", run.run_id, messages)
    log.info("run %s: %d messages queued", run.run_id, metrics["rows"])
    return store.read_slice("outbox", "run_id", run.run_id)


def send_messages(
    store: Store, messages: DataFrame, sender: Sender | None
) -> SendCounts:
    """Send pending messages and record each attempt in ``outbox_attempts``.

    Without a sender this is a dry run. A failed send is logged and does not fail the job. Delivery
    is at-least-once: if a task fails between sending and recording, its messages are resent.
    """
    if sender is None:
        log.info("dry run: no message is sent")
        return SendCounts(0, 0)

    @F.udf("string", useArrow=True)
    def try_send(payload: str) -> str | None:
        try:
            sender(payload)
        except Exception as error:
            # Record only the exception type, because the message may contain the secret webhook URL.
            return type(error).__name__
        return None

    sent = store.read("outbox_attempts", _ATTEMPTS_SCHEMA).filter(
        F.col("error").isNull()
    )
    pending = messages.join(sent, _MESSAGE_KEY, "left_anti").orderBy("run_id", "seq")
    error = try_send.asNondeterministic()("payload").alias("error")
    attempts = pending.select(*_MESSAGE_KEY, error)
    metrics = store.append(
        "outbox_attempts", attempts, F.count("error").alias("failed")
    )
    if metrics["failed"]:
        log.warning(
            "%d messages could not be sent; see outbox_attempts", metrics["failed"]
        )
    return SendCounts(metrics["rows"] - metrics["failed"], metrics["failed"])


def notify(store: Store, run: Run, sender: Sender | None = None) -> SendCounts:
    """Queue the run's messages and send them."""
    return send_messages(store, queue_messages(store, run), sender)
