"""Queries that ingest source data into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from movemerit.operators.cleaning import with_declared_sport
from movemerit.plans import loading
from movemerit.plans.onboarding import onboard
from movemerit.queries.common import GEO_TABLES, NOW, CURRENT_RUN, scratch_store
from movemerit.sources import workbooks
from movemerit.sources.tables import Tables


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid HR and sport workbooks and return their rows as strings with target column names."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables)
    loading.load_workbooks(store, tables["workbooks"])
    return store.read("workbook_rows")


def source_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's missing and extra headers before loading."""
    return workbooks.check_headers(
        workbooks.read_sheets(Tables(spark, data_dir)["workbooks"])
    )


def clean_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the HR and sport extracts and return the new roster with declared sports."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables)
    hr_df = tables.as_delivered("hr_rows")
    sports_df = tables.as_delivered("sport_rows")
    loading.load_roster(store, hr_df, sports_df, NOW)
    employees_df = store.read("employees").drop("loaded_at")
    return with_declared_sport(employees_df, store.read("employee_sports"))


def load_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich, validate and store the activity feed, then return the stored activities."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables, "employees", "sport_catalog")
    loading.load_activities(store, tables["activities"])
    return store.read("activities").drop("loaded_at")


def upsert_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the HR extract into the roster and return every row with its merge action."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables, "employees")
    return loading.merge_employees(store, tables.as_delivered("hr_rows"), NOW)


def onboard_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboard new employees from the workbooks and return them with commute status and bonus."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables, "employees", "employee_sports", *GEO_TABLES)
    output_columns = """employee_id source_file source_row last_name first_name birth_date hire_date
        business_unit gross_salary transport_mode declared_sport distance_km geo_status
        eligible_prime prime_amount"""
    return onboard(store, tables["workbooks"], CURRENT_RUN).select(
        output_columns.split()
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three sources and return quarantined row counts by source and reason."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables, "sport_catalog")
    loading.load_roster(store, tables["hr_rows"], tables["sport_rows"], NOW)
    loading.load_activities(store, tables["activities"])
    return loading.summarize_quarantine(store)


def employees_with_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored roster with each employee's declared sport, if any."""
    tables = Tables(spark, data_dir)
    return with_declared_sport(tables["employees"], tables["employee_sports"])
