"""Shared fixtures. The session time zone observes DST to catch code that assumes UTC."""

import os
from functools import partial
from pathlib import Path

import pytest

from movemerit.cli import main
from movemerit.policy import CAR, WALK
from movemerit.session import build_session
from movemerit.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.builders import NOW, RUN, frame, write_tables
from tests.events import EventLog

# Jobs on tiny tables finish long before the optimising JIT compiler would pay off.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
EXCLUDED_EVENTS = (
    "TaskStart",
    "TaskEnd",
    "StageSubmitted",
    "StageCompleted",
    "JobStart",
)

# Synthetic employees: id -> (overrides for the default HR row, activity count).
SAMPLE_EMPLOYEES = {
    "both": ({}, 15),
    "bonus": ({"salaire_brut": "42000.10"}, 14),
    "wellness": ({"moyen_deplacement": WALK, "adresse": "far"}, 18),
    "nothing": ({"moyen_deplacement": CAR}, 0),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"SparkListener{event}" for event in EXCLUDED_EVENTS
        ),
        "spark.sql.maxMetadataStringLength": "500",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def events(spark):
    return EventLog(spark)


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast and partition coalescing off, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def company_dir():
    """Return the dataset directory for a company of 1,500 employees."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["company_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark):
    """``table("employees", {...}, {...})`` builds a DataFrame with defaults for omitted fields."""
    return partial(frame, spark)


@pytest.fixture
def new_store(spark, tmp_path):
    """``new_store(employees=...)`` opens the test's store with the given initial tables."""
    return lambda **initial_tables: Store(
        spark, str(tmp_path / "store"), initial_tables
    )


@pytest.fixture
def stocked_store(new_store, table):
    """Like ``new_store``, but the employee, activity and lookup tables default to empty."""
    required_tables = (
        "employees",
        "employee_sports",
        "activities",
        "gazetteer",
        "sport_catalog",
    )
    return lambda **initial_tables: new_store(
        **{name: table(name) for name in required_tables} | initial_tables
    )


@pytest.fixture
def cli(spark, tmp_path):
    """Return a CLI runner for a small input dataset with a data quality score of 95."""
    write_tables(
        tmp_path / "inputs",
        hr_rows=[
            {"id_salarie": name, **overrides}
            for name, (overrides, _) in SAMPLE_EMPLOYEES.items()
        ],
        sport_rows=[{"id_salarie": name} for name in SAMPLE_EMPLOYEES],
        activities=[
            {"employee_id": name}
            for name, (_, n) in SAMPLE_EMPLOYEES.items()
            for _ in range(n)
        ],
        gazetteer=[{}, {"address": "far", "lat": 45.0}],
        sport_catalog=[{}],
        privacy_requests=[{"employee_id": "both", "request_kind": "erase"}],
    )
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("inputs", "store", "output")
    ]
    common_args = [*path_args, f"--run-id={RUN.run_id}", f"--at={NOW}"]
    return lambda command, *options: main([command, *common_args, *options], spark)
