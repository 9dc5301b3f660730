"""Queries for the dashboard's report tables and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.operators import kpis, reports
from movemerit.operators.cleaning import with_declared_sport
from movemerit.operators.keyed import union_by_name
from movemerit.plans import publishing
from movemerit.queries.common import (
    GEO_TABLES,
    LAST_RUN,
    PEOPLE_TABLES,
    TODAY,
    get_latest_snapshot,
    build_roster_with_commutes,
    scratch_store,
)
from movemerit.sources.bundles import list_bundle_tables
from movemerit.sources.folders import Folder
from movemerit.sources.scratch import create_scratch_dir
from movemerit.sources.tables import Tables


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest stored run's report and return the row count of each bundle table."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables, "rewards", "run_log", *PEOPLE_TABLES, *GEO_TABLES)
    bundle = Folder(
        spark, publishing.publish_report(store, LAST_RUN, create_scratch_dir(spark))
    )
    return union_by_name(
        spark.read.parquet(bundle.child(name)).agg(
            F.lit(table_no).alias("table_no"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.substring_index(F.lit(bundle.path), "_", -2).alias("bundle_suffix"),
        )
        for table_no, name in enumerate(list_bundle_tables(bundle), 1)
    )


def employee_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's age, seniority, commute, sport and rewards in the latest stored run."""
    tables = Tables(spark, data_dir)
    roster_df = build_roster_with_commutes(tables)
    sports_df = tables["employee_sports"]
    details_df = reports.build_employee_details(
        roster_df, sports_df, get_latest_snapshot(tables), TODAY
    )
    return details_df.orderBy("employee_id")


def bonus_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bonus list for payroll, sorted by descending amount."""
    output_cols = (
        *reports.IDENTITY_COLUMNS,
        "gross_salary",
        "transport_mode",
        "prime_amount",
        "reward_category",
    )
    tables = Tables(spark, data_dir)
    employees_df = tables["employees"].join(get_latest_snapshot(tables), "employee_id")
    return reports.bonus_list(employees_df.select(*output_cols, "eligible_prime")).drop(
        "eligible_prime"
    )


def wellness_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wellness days to grant, sorted by descending activity count."""
    wellness_cols = (
        "declared_sport",
        "nb_activities",
        "wellness_days",
        "reward_category",
    )
    tables = Tables(spark, data_dir)
    employees_df = with_declared_sport(
        tables["employees"].join(get_latest_snapshot(tables), "employee_id"),
        tables["employee_sports"],
    ).select(*reports.IDENTITY_COLUMNS, *wellness_cols, "eligible_wellness")
    return reports.wellness_list(employees_df).drop("eligible_wellness")


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven headline KPIs of the latest stored run."""
    tables = Tables(spark, data_dir)
    employees_df = tables["employees"].join(
        get_latest_snapshot(tables), "employee_id", "left"
    )
    return reports.build_kpi_summary(employees_df, tables["run_log"], LAST_RUN)


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all activities with a global row number, newest first."""
    return reports.activity_log(Tables(spark, data_dir)["activities"])


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rewards of all runs with employee names and a global row number, newest first."""
    tables = Tables(spark, data_dir)
    return reports.run_history(tables["rewards"], tables["employees"])


def kpi_by_bu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount, beneficiaries and cost per run and business unit."""
    tables = Tables(spark, data_dir)
    return kpis.compute_kpis_by_business_unit(tables["rewards"], tables["employees"])


def kpi_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute beneficiaries, cost and alerts per run, with its date, version and quality score."""
    tables = Tables(spark, data_dir)
    return kpis.compute_company_kpis(tables["rewards"], tables["run_log"])


def run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored run's five KPIs from its rewards rather than from the run log."""
    return kpis.compute_kpis_by_run(Tables(spark, data_dir)["rewards"])


def commute_verdicts_by_bu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize commute alerts and home addresses without coordinates by business unit."""
    return kpis.summarize_commute_statuses(
        build_roster_with_commutes(Tables(spark, data_dir))
    )


def eligibility_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of employees eligible for each benefit, per run."""
    return kpis.compute_eligibility_rates(Tables(spark, data_dir)["rewards"])


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of employees across reward categories, per run."""
    return kpis.compute_category_distribution(Tables(spark, data_dir)["rewards"])
