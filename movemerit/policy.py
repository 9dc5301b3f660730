"""Benefit policy settings, domain constants and run metadata."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

# The four commute modes, spelt as in the HR source data. The first two are active modes.
WALK = "Marche/running"
CYCLE = "Vélo/Trottinette/Autres"
CAR = "véhicule thermique/électrique"
TRANSIT = "Transports en commun"
VALID_MODES = (WALK, CYCLE, CAR, TRANSIT)

# Known misspellings of sports, replaced on exact match when data is loaded.
SPORT_LABEL_FIXES = {"Runing": "Running"}

# Inclusive valid ranges, in euros per year, metres and seconds respectively.
SALARY_RANGE = (1, 500_000)
DISTANCE_RANGE = (0, 200_000)
DURATION_RANGE = (0, 86_400)


@dataclass(frozen=True)
class Policy:
    """Eligibility rules, reward amounts and the data quality threshold required for payout.

    ``trailing_months`` is the lookback window before the run for activities that count towards
    wellness days; ``None`` counts all activities. ``geocoder`` names the provider whose cached
    results are used.
    """

    bonus_rate: float = 0.05
    wellness_days: int = 5
    min_activities: int = 15
    trailing_months: int | None = None
    walk_limit_km: float = 15.0
    cycle_limit_km: float = 25.0
    office: tuple[float, float] = (43.5657, 3.9001)
    geocoder: str = "primary"
    quality_threshold: int = 80
    message_count: int = 3
    brand: str = "MoveMerit"
    job_version: str = "3.1.0"

    def __post_init__(self) -> None:
        if not 0 <= self.bonus_rate <= 1:
            raise ValueError(
                f"bonus_rate is a share of salary from 0 to 1, not {self.bonus_rate}"
            )
        for name in ("wellness_days", "min_activities", "message_count"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} cannot be negative")

    @property
    def rate_label(self) -> str:
        """The bonus rate formatted for reports, such as ``5 %``."""
        return f"{self.bonus_rate * 100:g} %"


@dataclass(frozen=True)
class Run:
    """One execution of the job. ``at`` is the logical run time, used instead of the wall clock."""

    run_id: str
    at: datetime
    policy: Policy = Policy()

    @classmethod
    def starting(cls, at: datetime, policy: Policy = Policy()) -> Run:
        """Create a run whose id is derived from its start time."""
        return cls(f"{at:%Y%m%d%H%M%S}", at, policy)

    def with_policy(self, **overrides: object) -> Run:
        """Return a copy of this run with the given policy fields overridden."""
        return replace(self, policy=replace(self.policy, **overrides))

    @property
    def file_stamp(self) -> str:
        """The run time formatted as a suffix for published report names."""
        return f"{self.at:%Y%m%d_%H%M%S}"

    @property
    def clock_text(self) -> str:
        """The run time formatted for messages."""
        return f"{self.at:%Y-%m-%d %H:%M}"
