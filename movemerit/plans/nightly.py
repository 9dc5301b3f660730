"""Nightly job: load source data, apply the quality gate, compute rewards, report and notify."""

from __future__ import annotations

import json
import logging
import math
import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Row
from pyspark.sql import functions as F

from movemerit.functions.dates import timestamp_literal
from movemerit.operators.geocoding import Resolver
from movemerit.plans import (
    commutes,
    loading,
    notifying,
    publishing,
    quality,
    rewards,
    runs,
)
from movemerit.plans.journal import StageJournal
from movemerit.plans.notifying import Sender
from movemerit.plans.personal_data import forget_leavers
from movemerit.plans.publishing import Outputs
from movemerit.policy import Run
from movemerit.sources import workbooks
from movemerit.sources.bundles import Format
from movemerit.sources.store import Store
from movemerit.sources.tables import Tables

log = logging.getLogger(__name__)

# Reference tables that the job reads but that source loads never overwrite.
LOOKUP_TABLES = ("sport_catalog", "gazetteer", "geocode_cache")

# Tables covered by the quality score.
_SCORED_TABLES = ("employees", "employee_sports", "activities")

PRE_GATE_STAGES = ("roster", "activities", "commutes", "quality")
POST_GATE_STAGES = ("rewards", "report", "notify", "finalize")
STAGES = PRE_GATE_STAGES + POST_GATE_STAGES


@dataclass(frozen=True)
class NightlyJob:
    """The stages of one run. They share state only through the store, so each can run separately.

    ``deliveries`` holds hr_rows, sport_rows and activities. With a ``workbook_folder``, the first
    two are read from its spreadsheets. Reports and audit records go under ``output_folder``.
    ``forgets_leavers`` also erases former employees' reward history. This rewrites all previous
    runs and happens only after the quality gate, so a blocked load erases nothing.
    The logged duration is the sum over all stages, unless a scheduler sets ``duration_seconds``.
    """

    deliveries: Tables
    store: Store
    output_folder: str
    run: Run
    workbook_folder: str | None = None
    resolver: Resolver | None = None
    sender: Sender | None = None
    report_format: Format = "parquet"
    forgets_leavers: bool = False
    duration_seconds: float | None = None

    @property
    def outputs(self) -> Outputs:
        """Output paths for the report and the audit record."""
        return Outputs(self.output_folder)

    def execute(self, stop_after: str = STAGES[-1]) -> None:
        """Run the stages in order. Raises ``RunBlocked`` if the data fails the quality gate.

        A run that is already in the log was loaded, geocoded and scored. It resumes at the gate
        with its logged timestamp, so it produces the same outputs under the same names.
        """
        stages = STAGES[: STAGES.index(stop_after) + 1]
        entry = quality.get_log_entry(self.store, self.run.run_id)
        if entry:
            log.info("run %s was scored before; resuming at the gate", self.run.run_id)
            self._require_passed(entry)
            stages = stages[len(PRE_GATE_STAGES) :]
        for stage in stages:
            self._as_logged(entry)._perform(stage, time.monotonic())

    def execute_stage(self, stage: str) -> None:
        """Run one stage. Post-gate stages require the run to have passed the quality gate."""
        start_time = time.monotonic()
        entry = quality.get_log_entry(self.store, self.run.run_id)
        if stage in POST_GATE_STAGES:
            self._require_passed(entry)
        self._as_logged(entry)._perform(stage, start_time)

    def _require_passed(self, entry: Row | None) -> None:
        """Enforce the gate on the logged score, and reassess if the tables have changed since."""
        quality.enforce_quality_gate(self.run, entry.dq_score if entry else None)
        newer_rows = self.store.read("employees").filter(
            F.col("loaded_at") > timestamp_literal(entry.run_date)
        )
        if not newer_rows.isEmpty():
            raise quality.RunBlocked(
                f"the roster was loaded again after run {entry.run_id}"
            )
        if (
            StageJournal(self.store, entry.run_id).details().get("quality")
            != self._revisions()
        ):
            run = self._as_logged(entry).run
            quality.enforce_quality_gate(
                run, quality.assess_quality(self.store, run).score
            )

    def _revisions(self) -> dict[str, int]:
        return {table: self.store.revision(table) for table in _SCORED_TABLES}

    def _as_logged(self, entry: Row | None) -> NightlyJob:
        return (
            replace(self, run=replace(self.run, at=entry.run_date)) if entry else self
        )

    def _perform(self, stage: str, start_time: float) -> None:
        """Run a stage and journal its duration (except finalize), even if it fails or is blocked."""
        result = None
        try:
            result = self._action(stage)()
        finally:
            if stage != "finalize":
                details = result if isinstance(result, dict) else {}
                StageJournal(self.store, self.run.run_id).add(
                    stage, time.monotonic() - start_time, details
                )

    def _action(self, stage: str) -> Callable[[], object]:
        store, run = self.store, self.run
        return {
            "roster": self._load_roster,
            "activities": self._load_activities,
            "commutes": lambda: commutes.validate_commutes(
                store, run.policy, self.resolver
            ),
            "quality": self._score,
            "rewards": self._reward,
            "report": self._report,
            "notify": lambda: notifying.notify(store, run, self.sender),
            "finalize": self._finalize,
        }[stage]

    def _load_roster(self) -> dict[str, int]:
        if self.workbook_folder:
            files = workbooks.read_workbook_files(
                self.store.spark, self.workbook_folder
            )
            loading.load_workbooks(self.store, files)
            hr_rows, sport_rows = workbooks.split_deliveries(
                self.store.read("workbook_rows")
            )
        else:
            hr_rows, sport_rows = map(
                self.deliveries.as_delivered, ("hr_rows", "sport_rows")
            )
        employee_counts, sport_counts = loading.load_roster(
            self.store, hr_rows, sport_rows, self.run.at
        ).values()
        return {"employees": employee_counts.loaded, "sports": sport_counts.loaded}

    def _load_activities(self) -> dict[str, int]:
        counts = loading.load_activities(self.store, self.deliveries["activities"])
        return {"activities": counts.loaded}

    def _score(self) -> dict[str, int]:
        scored_revisions = self._revisions()
        quality.score_run(self.store, self.run)
        return scored_revisions

    def _reward(self) -> None:
        if self.forgets_leavers:
            forget_leavers(self.store)
        rewards.compute_rewards(self.store, self.run)

    def _report(self) -> dict[str, str]:
        folder = self.outputs.reports
        return {
            "path": publishing.publish_report(
                self.store, self.run, folder, self.report_format
            )
        }

    def _finalize(self) -> None:
        run_id = self.run.run_id
        journal = StageJournal(self.store, run_id)
        entry = quality.get_log_entry(self.store, run_id)
        stage_details = journal.details()
        logged_details = _parse_logged_details(entry)
        details = {
            "volumes": {
                **stage_details.get("roster", {}),
                **stage_details.get("activities", {}),
            },
            "dq_checks": logged_details.pop("checks", None)
            or logged_details.get("dq_checks"),
            "excel_path": stage_details.get("report", {}).get("path"),
        }
        seconds = math.ceil(journal.seconds() * 100) / 100
        runs.finalize(
            self.store,
            run_id,
            self.duration_seconds or seconds,
            details=logged_details | details,
        )
        runs.audit_run(self.store, run_id, self.outputs.audit)


def _parse_logged_details(entry: Row) -> dict:
    """Parse ``details_json``, or return ``{}``, since imported logs may not hold a JSON object."""
    try:
        return {**json.loads(entry.details_json)}
    except (TypeError, ValueError):
        return {}
