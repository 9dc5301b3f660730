"""Spark jobs that compute commute bonuses and wellness days from HR and sport data."""

from movemerit.policy import Policy, Run

__all__ = ["Policy", "Run"]
