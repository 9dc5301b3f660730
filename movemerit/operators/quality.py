"""Weighted data quality checks and the score out of 100 that gates a run's payouts."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions.benefits import is_bonus_rejected
from movemerit.functions.dates import parse_date
from movemerit.functions.numbers import is_true, zero_if_null
from movemerit.functions.text import parse_salary
from movemerit.operators.cleaning import deduplicate_by_employee, select_and_rename
from movemerit.operators.keyed import union_by_name
from movemerit.policy import VALID_MODES
from movemerit.sources.schemas import HR_COLUMNS

MAX_SCORE = 100

# Checks in report order, with the points deducted if a check finds any violation.
CHECK_WEIGHTS = {
    "duplicate_ids": 20,
    "orphan_sports": 10,
    "invalid_salary": 20,
    "unknown_mode": 5,
    "future_hire": 5,
    "negative_distance": 10,
    "geo_alerts": 5,
}

# A failed check with at least this weight is an error; otherwise it is a warning.
_ERROR_WEIGHT = 15

_CHECK_DETAILS = {
    "negative_distance": "Une distance ne peut pas être négative",
    "geo_alerts": "Domicile trop éloigné pour le mode déclaré",
}


@dataclass(frozen=True)
class QualityReport:
    """Violation counts per check, and expectation rule results. Rules never affect the score."""

    findings: Mapping[str, int]
    threshold: int
    rules_total: int = 0
    rules_passed: int = 0

    @property
    def score(self) -> int:
        """The maximum score minus the weights of all failed checks."""
        penalty = sum(
            weight for name, weight in CHECK_WEIGHTS.items() if self.findings[name]
        )
        return MAX_SCORE - penalty

    @property
    def blocking(self) -> bool:
        """Whether the score blocks the run. A score equal to the threshold passes."""
        return self.score < self.threshold

    def status(self, check: str) -> str:
        """Return the check's status: OK, WARNING or ERREUR."""
        if not self.findings[check]:
            return "OK"
        return "WARNING" if CHECK_WEIGHTS[check] < _ERROR_WEIGHT else "ERREUR"

    def to_json(self) -> str:
        """Serialise the report to JSON for the run log."""
        checks = [
            {
                "name": name,
                "value": self.findings[name],
                "status": self.status(name),
                "weight": weight,
                "detail": _CHECK_DETAILS.get(name, ""),
            }
            for name, weight in CHECK_WEIGHTS.items()
        ]
        summary = {"total": self.rules_total, "passed": self.rules_passed}
        outcome = {"score": self.score, "blocking": self.blocking}
        report = {**outcome, "checks": checks, "ge_summary": summary}
        return json.dumps(report, ensure_ascii=False, separators=(",", ":"))


def count_people_findings(
    roster: DataFrame, sports: DataFrame, today: date
) -> DataFrame:
    """Count each employee check's violations in one row. ``roster`` must be commute-validated."""
    duplicate_count = F.count("*") - F.count_distinct(F.struct("employee_id"))
    roster_counts = roster.agg(
        duplicate_count.alias("duplicate_ids"),
        *_count_field_violations(today),
        F.count_if(is_bonus_rejected(F.col("geo_status"))).alias("geo_alerts"),
    )
    orphan_ids = sports.select("employee_id").subtract(roster.select("employee_id"))
    counts = union_by_name(
        [roster_counts, orphan_ids.agg(F.count("*").alias("orphan_sports"))]
    )
    return counts.agg(*(F.max(name).alias(name) for name in counts.columns))


def score_by_file(hr_rows: DataFrame, today: date, threshold: int) -> DataFrame:
    """Score each raw HR file using the checks that need no other table.

    A duplicate id counts against the file with the later row, whichever file has the first one.
    """
    renamed = select_and_rename(hr_rows, HR_COLUMNS)
    deduplicated_counts = (
        deduplicate_by_employee(renamed)
        .groupBy("source_file")
        .agg(F.count("*").alias("n_first"))
    )
    parsed = renamed.withColumns(
        {
            "gross_salary": parse_salary(F.col("gross_salary")),
            "hire_date": parse_date(F.col("hire_date")),
        }
    )
    per_file = (
        parsed.groupBy("source_file")
        .agg(F.count("*").alias("n_rows"), *_count_field_violations(today))
        .join(deduplicated_counts, "source_file", "left")
        .withColumn("duplicate_ids", F.col("n_rows") - zero_if_null("n_first"))
    )
    checks = [name for name in CHECK_WEIGHTS if name in per_file.columns]
    penalty = sum(
        (F.col(name) > 0).cast("int") * CHECK_WEIGHTS[name] for name in checks
    )
    return per_file.select(
        "source_file",
        "n_rows",
        *(F.col(name).alias(f"n_{name}") for name in checks),
        (MAX_SCORE - penalty).alias("score"),
    ).withColumn("blocking", F.col("score") < threshold)


def _count_field_violations(today: date) -> list[Column]:
    return [
        F.count_if(~is_true(F.col("gross_salary") > 0)).alias("invalid_salary"),
        F.count_if(~is_true(F.col("transport_mode").isin(*VALID_MODES))).alias(
            "unknown_mode"
        ),
        F.count_if(F.col("hire_date") > today).alias("future_hire"),
    ]
