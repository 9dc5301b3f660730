"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from movemerit.queries import (
    activities,
    commutes,
    live,
    loading,
    messages,
    models,
    nightly,
    privacy,
    quality,
    reports,
    rewards,
    run_log,
)

_QUERY_MODULES = (
    nightly,
    loading,
    commutes,
    quality,
    rewards,
    reports,
    messages,
    run_log,
    privacy,
    activities,
    live,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
