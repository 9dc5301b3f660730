"""Pseudonymised views and data subject requests for access, rectification and erasure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions.dates import whole_years
from movemerit.functions.numbers import total_euros, zero_if_null
from movemerit.functions.text import empty_if_null, pseudonym
from movemerit.operators.keyed import union_by_name
from movemerit.operators.ordering import get_top_n_per_key
from movemerit.operators.skew import skew_aware_join


def pseudonymize_roster(roster: DataFrame, today: date, salt: str = "") -> DataFrame:
    """Pseudonymise a commute-validated roster, dropping id, name, address and dates.

    The result is not anonymous.
    """
    return roster.select(
        pseudonym(F.col("employee_id"), salt).alias("pseudo_id"),
        *_quasi_identifiers(today),
        "gross_salary",
        "transport_mode",
        "distance_km",
        "geo_status",
    )


def pseudonymize_rewards(
    rewards: DataFrame, employees: DataFrame, salt: str = ""
) -> DataFrame:
    """Return current employees' rewards for all runs, using the same pseudonyms as the roster."""
    return rewards.join(employees, "employee_id").select(
        pseudonym(F.col("employee_id"), salt).alias("pseudo_id"),
        "run_id",
        "business_unit",
        "nb_activities",
        "eligible_prime",
        "prime_amount",
        "eligible_wellness",
        "wellness_days",
        "reward_category",
        "row_hash",
        "job_version",
        "created_at",
    )


def compute_reidentification_risk(
    employees: DataFrame, today: date, min_group_size: int = 5
) -> DataFrame:
    """Count the employees per unit who fail k-anonymity, with k set to ``min_group_size``."""
    group_size = F.col("count")
    return (
        employees.groupBy(*_quasi_identifiers(today))
        .count()
        .groupBy("business_unit")
        .agg(
            F.sum(group_size).alias("n_employees"),
            F.count("*").alias("n_groups"),
            F.count_if(group_size == 1).alias("n_alone"),
            F.sum(F.when(group_size < min_group_size, group_size).otherwise(0)).alias(
                "n_at_risk"
            ),
        )
        .withColumn("unit_too_small", F.col("n_employees") < min_group_size)
    )


def get_requester_ids(requests: DataFrame, kind: str) -> DataFrame:
    """Return the distinct ids of employees who made a request of the given kind."""
    return _filter_requests_by_kind(requests, kind).select("employee_id").distinct()


def get_latest_rectifications(requests: DataFrame) -> DataFrame:
    """Return each employee's latest address, mode and salary correction, as roster columns."""
    newest_first = [F.desc("requested_at"), F.desc("request_id")]
    latest = get_top_n_per_key(
        _filter_requests_by_kind(requests, "rectify"), ["employee_id"], newest_first
    )
    rectified_cols = ("address", "transport_mode", "gross_salary")
    return latest.select(
        "employee_id", *(F.col(f"new_{name}").alias(name) for name in rectified_cols)
    )


def filter_to_people(df: DataFrame, people: DataFrame) -> DataFrame:
    """Keep the rows whose employee_id is in ``people``."""
    return _filter_by_person(df, people, "left_semi")


def exclude_people(df: DataFrame, people: DataFrame) -> DataFrame:
    """Drop the rows whose employee_id is in ``people``. Rows with a null id are kept."""
    return _filter_by_person(df, people, "left_anti")


def find_unshared_addresses(
    people: DataFrame, homes: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return the addresses of ``people`` in ``homes`` that nobody else on the roster shares."""
    address = empty_if_null("address").alias("address")
    subject_addresses = homes.join(people, "employee_id", "left_semi").select(address)
    return subject_addresses.subtract(
        roster.join(people, "employee_id", "left_anti").select(address)
    )


def find_leavers(employees: DataFrame, hr_rows: DataFrame) -> DataFrame:
    """Return stored employees missing from the HR extract. Invalid rows still count as present."""
    source_ids = hr_rows.select(F.col("id_salarie").alias("employee_id")).distinct()
    return employees.join(source_ids, "employee_id", "left_anti")


def build_erasure_receipt(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build a one-row comparison of row and employee counts before and after an erasure."""
    before_ids = before.select("employee_id", F.lit(True).alias("old"))
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    has_id = F.col("employee_id").isNotNull()
    return (
        before_ids.union(after.select("employee_id", F.lit(False)))
        .groupBy("employee_id")
        .agg(
            F.count_if("old").alias("n_before"),
            F.count_if(~F.col("old")).alias("n_after"),
        )
        .agg(
            F.sum(n_before).alias("rows_before"),
            F.sum(n_before - n_after).alias("rows_erased"),
            F.sum(n_after).alias("rows_after"),
            F.count_if(has_id & (n_after == 0)).alias("ids_erased"),
            F.count_if(has_id & (n_after > 0)).alias("ids_after"),
        )
        .fillna(0)
    )


def with_personal_data_summary(
    people: DataFrame, sports: DataFrame, activities: DataFrame, rewards: DataFrame
) -> DataFrame:
    """Add each person's sport, activity and reward row counts, and their total bonus."""
    row_count = F.count("*")
    summaries = union_by_name(
        [
            sports.groupBy("employee_id").agg(row_count.alias("n_sport_rows")),
            activities.groupBy("employee_id").agg(row_count.alias("n_activity_rows")),
            rewards.groupBy("employee_id").agg(
                row_count.alias("n_reward_rows"), F.sum("prime_amount").alias("bonus")
            ),
        ]
    )
    count_cols = ("n_sport_rows", "n_activity_rows", "n_reward_rows")
    return (
        people.join(summaries, "employee_id", "left")
        .groupBy(*people.columns)
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in count_cols),
            total_euros("bonus").alias("total_bonus"),
        )
    )


def _quasi_identifiers(today: date) -> list[Column]:
    return [
        F.col("business_unit"),
        F.col("contract_type"),
        zero_if_null(whole_years(F.col("birth_date"), today)).alias("age"),
        zero_if_null(whole_years(F.col("hire_date"), today)).alias("seniority_years"),
    ]


def _filter_requests_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.filter(
        (F.col("request_kind") == kind) & F.col("employee_id").isNotNull()
    )


def _filter_by_person(df: DataFrame, people: DataFrame, how: str) -> DataFrame:
    ids = people.select("employee_id")
    spread_by = [*df.columns, F.spark_partition_id()]
    return skew_aware_join(df, ids, "employee_id", how, spread_by=spread_by).select(
        *df.columns
    )
