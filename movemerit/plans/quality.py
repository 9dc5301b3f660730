"""Quality stage: score the stored tables and log the report before enforcing the quality gate."""

from __future__ import annotations

import logging
import math

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from movemerit.operators import run_log
from movemerit.operators.expectations import STANDARD_SUITES, between, evaluate
from movemerit.operators.keyed import union_by_name
from movemerit.operators.quality import QualityReport, count_people_findings
from movemerit.plans.commutes import checked_roster
from movemerit.plans.loading import may_have_duplicates
from movemerit.policy import Run
from movemerit.session import run_concurrently
from movemerit.sources.store import Store

log = logging.getLogger(__name__)


class RunBlocked(Exception):
    """Raised when the quality score is too low or missing, blocking payouts and notifications."""


def assess_quality(store: Store, run: Run) -> QualityReport:
    """Run the weighted checks and the standard expectations on the stored tables."""
    roster = checked_roster(store, run.policy)
    sports = store.read("employee_sports")
    findings = count_people_findings(roster, sports, run.at.date())
    actions = {"findings": findings.first, "rules": lambda: _run_expectations(store)}
    findings_row, (negative_distance_count, *rule_counts) = run_concurrently(
        store.spark, actions
    ).values()
    finding_counts = findings_row.asDict() | {
        "negative_distance": negative_distance_count
    }
    return QualityReport(finding_counts, run.policy.quality_threshold, *rule_counts)


def log_report(store: Store, report: QualityReport, *runs: Run) -> None:
    """Upsert the report into the run log under each run's id."""
    entries = union_by_name(
        run_log.build_scored_entry(store.spark, run, report) for run in runs
    )
    store.replace(
        "run_log", run_log.upsert_scored_entries(store.read("run_log"), entries)
    )


def score_run(store: Store, run: Run) -> QualityReport:
    """Assess quality and log the report, then raise ``RunBlocked`` for a failing score."""
    report = assess_quality(store, run)
    log_report(store, report, run)
    log.info(
        "quality: %d/100, rules %d/%d",
        report.score,
        report.rules_passed,
        report.rules_total,
    )
    enforce_quality_gate(run, report.score)
    return report


def get_log_entry(store: Store, run_id: str) -> Row | None:
    """Return the run's log entry, or None if it has not been logged."""
    return store.read("run_log").filter(F.col("run_id") == run_id).first()


def enforce_quality_gate(run: Run, score: int | None) -> None:
    """Raise ``RunBlocked`` unless the score meets the threshold in the run's policy."""
    if score is None:
        raise RunBlocked(f"run {run.run_id} has not been scored")
    if score < run.policy.quality_threshold:
        raise RunBlocked(
            f"run {run.run_id} scored {score}, below {run.policy.quality_threshold}"
        )


def require_table_quality(store: Store, run: Run) -> None:
    """Enforce the quality gate for payouts or publishing outside the nightly job.

    The current stored tables must pass, and so must the run's own score if one was logged.
    """
    entry = get_log_entry(store, run.run_id)
    if entry and entry.dq_score is not None:
        enforce_quality_gate(run, entry.dq_score)
    enforce_quality_gate(run, assess_quality(store, run).score)


def _run_expectations(store: Store) -> tuple[int, int, int]:
    """Return the counts of negative distances, evaluated rules and passed rules.

    Negative distances are counted in the same scan as the rules. Expectations are informational,
    so a failure to evaluate them must not stop the checks.
    """
    suites = dict(STANDARD_SUITES)
    suites["activities"] = (
        *suites.pop("activities"),
        between("distance_m", 0, math.inf),
    )
    unique_keys = () if may_have_duplicates(store) else ("activity_id",)
    try:
        results = union_by_name(
            evaluate(store.read(name), suite, unique_keys)
            for name, suite in suites.items()
        )
        *rule_results, distance_result = results.select("n_bad", "success").collect()
        return (
            distance_result.n_bad,
            len(rule_results),
            sum(result.success for result in rule_results),
        )
    except (Py4JJavaError, PySparkException):
        log.exception("the expectation suites could not be evaluated")
        return store.read("activities").filter(F.col("distance_m") < 0).count(), 0, 0
