"""Queries for tiered data access and data subject requests (access, rectification, erasure)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.operators import privacy
from movemerit.operators.keyed import union_by_name
from movemerit.operators.rewards import compute_bonus
from movemerit.plans import erasure, personal_data, publishing
from movemerit.plans.personal_data import PERSONAL_TABLES
from movemerit.queries.common import (
    GEO_TABLES,
    LAST_RUN,
    POLICY,
    TODAY,
    CURRENT_RUN,
    build_roster_with_commutes,
    scratch_store,
)
from movemerit.session import run_concurrently
from movemerit.sources.bundles import list_bundle_tables
from movemerit.sources.folders import Folder
from movemerit.sources.scratch import materialize, create_scratch_dir
from movemerit.sources.tables import Tables

# Exported table -> (record key column, timestamp column, free-text column).
_RECORD_COLUMNS = {
    "employees": ("employee_id", "loaded_at", "address"),
    "employee_sports": ("employee_id", "loaded_at", "declared_sport"),
    "activities": ("activity_id", "loaded_at", "comment_text"),
    "rewards": ("run_id", "created_at", "reward_category"),
}


def employees_pseudo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pseudonymized roster for analysts."""
    return privacy.pseudonymize_roster(
        build_roster_with_commutes(Tables(spark, data_dir)), TODAY
    )


def rewards_pseudo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pseudonymized rewards of all runs for analysts."""
    tables = Tables(spark, data_dir)
    return privacy.pseudonymize_rewards(tables["rewards"], tables["employees"])


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees who could be re-identified from the published datasets, per business unit."""
    return privacy.compute_reidentification_risk(
        Tables(spark, data_dir)["employees"], TODAY
    )


def publish_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each access tier's datasets, read them back, and return row counts and columns."""
    store = scratch_store(
        Tables(spark, data_dir), "employees", "rewards", "run_log", *GEO_TABLES
    )
    output_dir = create_scratch_dir(spark)
    publishing.publish_tiers(store, CURRENT_RUN, output_dir)
    return union_by_name(
        df.agg(
            F.lit(tier).alias("tier"),
            F.lit(name).alias("dataset"),
            F.count("*").alias("n_rows"),
            F.lit(",".join(sorted(df.columns))).alias("column_names"),
        )
        for (tier, name), df in publishing.read_published_tiers(
            spark, output_dir
        ).items()
    )


def personal_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export personal data to CSV for access requests and return an index of the records."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables, *PERSONAL_TABLES)
    requests_df = tables["privacy_requests"]
    exported = personal_data.export(
        store, requests_df, create_scratch_dir(spark), CURRENT_RUN.file_stamp
    )
    return union_by_name(
        exported[table].select(
            "employee_id",
            F.lit(table).alias("source_table"),
            F.col(key_col).cast("string").alias("record_key"),
            F.col(timestamp_col).alias("recorded_at"),
            F.col(text_col).alias("free_text"),
        )
        for table, (key_col, timestamp_col, text_col) in _RECORD_COLUMNS.items()
    )


def rectify_and_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rectification requests and return the roster with each bonus before and after."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables, "employees", *GEO_TABLES)
    requests_df = tables["privacy_requests"]
    personal_data.rectify(store, requests_df, POLICY)
    bonus = compute_bonus(POLICY)
    before_df = build_roster_with_commutes(tables).select(
        "employee_id", bonus.alias("prime_before")
    )
    requesters_df = privacy.get_requester_ids(requests_df, "rectify").withColumn(
        "asked", F.lit(True)
    )
    return (
        store.read("employees")
        .join(before_df, "employee_id")
        .join(requesters_df, "employee_id", "left")
        .select(
            "employee_id",
            F.col("asked").isNotNull().alias("rectified"),
            "address",
            "transport_mode",
            "gross_salary",
            "geo_status",
            "prime_before",
            bonus.alias("prime_after"),
        )
    )


def cascade_erase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests and return each table's row and employee counts before and after."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables, *PERSONAL_TABLES)
    requesters_df = privacy.get_requester_ids(tables["privacy_requests"], "erase")
    personal_data.erase(store, requesters_df)
    return union_by_name(
        privacy.build_erasure_receipt(tables[name], store.read(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in PERSONAL_TABLES
    )


def erase_everywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to a store and its published outputs.

    Return each dataset's row counts before and after, and its number of residual traces.
    """
    tables = Tables(spark, data_dir)
    table_names = (*PERSONAL_TABLES, "geocode_cache")
    store = scratch_store(tables, "run_log", "gazetteer")
    outputs = publishing.Outputs(create_scratch_dir(spark))
    run_concurrently(
        spark,
        {name: partial(store.replace, name, tables[name]) for name in table_names},
    )
    publishing.publish_tiers(store, LAST_RUN, outputs.tiers)
    bundle = Folder(spark, publishing.publish_report(store, LAST_RUN, outputs.reports))
    join_keys = ["location", "dataset"]

    def count_rows(count_col: str) -> DataFrame:
        datasets = {("store", name): store.read(name) for name in table_names}
        datasets |= publishing.read_published_tiers(spark, outputs.tiers)
        datasets |= {
            ("report", table): spark.read.parquet(bundle.child(table))
            for table in list_bundle_tables(bundle)
        }
        count_dfs = (
            df.agg(*map(F.lit, key), F.count("*")) for key, df in datasets.items()
        )
        return materialize(
            union_by_name(
                count_df.toDF(*join_keys, count_col) for count_df in count_dfs
            )
        )

    before_df = count_rows("rows_before")
    requesters_df = privacy.get_requester_ids(tables["privacy_requests"], "erase")
    traces_df = erasure.erase_everywhere(store, requesters_df, LAST_RUN, outputs)
    residual_df = traces_df.groupBy(*join_keys).agg(
        F.sum("n_traces").alias("traces_left")
    )
    return (
        before_df.join(count_rows("rows_after"), join_keys)
        .join(residual_df, join_keys, "left")
        .fillna(0)
    )


def refresh_drop_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase employees missing from the new HR delivery and summarize the data removed for each."""
    tables = Tables(spark, data_dir)
    removed_df = personal_data.drop_leavers(
        scratch_store(tables, *PERSONAL_TABLES), tables["hr_rows"]
    )
    return removed_df.withColumnRenamed("total_bonus", "prime_removed")
