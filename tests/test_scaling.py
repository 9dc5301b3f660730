"""Tests for operator correctness and partition balance on large and skewed tables."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from movemerit.operators import skew
from movemerit.operators.activities import rollup
from movemerit.operators.components import connected_components
from movemerit.operators.ordering import (
    BlockedWindow,
    get_top_n_per_key,
    with_row_numbers,
    get_top_n,
)
from movemerit.operators.privacy import exclude_people
from movemerit.operators.reports import activity_log
from movemerit.operators.skew import (
    detect_hot_keys,
    detect_hot_keys_in_sample,
    transform_by_key,
    skew_aware_join,
)
from movemerit.operators.wellness import compute_rolling_qualification
from movemerit.plans import publishing
from movemerit.queries.catalog import QUERIES
from movemerit.queries.common import GEO_TABLES, LAST_RUN, scratch_store
from movemerit.sources.scratch import checkpoint
from movemerit.sources.tables import Tables
from tests.builders import collect_by_key, collect_sorted
from tests.comparison import get_physical_plan


@pytest.fixture
def facts(shuffling_spark):
    """Return a skewed fact table where 60% of rows have key 0 and 20% have a null key."""
    key = F.when(F.col("id") % 10 < 6, 0).when(F.col("id") % 10 < 8, F.col("id") % 997)
    return shuffling_spark.range(20_000).withColumn("key", key)


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join_with_less_skew(shuffling_spark, facts, how):
    dimension_df = shuffling_spark.range(500).select(
        F.col("id").alias("key"), -F.col("id")
    )
    plain_df = facts.join(dimension_df, "key", how)
    salted_df = skew_aware_join(facts, dimension_df, "key", how, spread_by=["id"])
    assert collect_sorted(salted_df) == collect_sorted(plain_df)
    assert (
        largest_partition_share(salted_df)
        < 0.45
        < 0.6
        < largest_partition_share(plain_df)
    )


def test_small_dimension_is_broadcast_and_not_salted(spark):
    plan = get_physical_plan(
        skew_aware_join(spark.range(10**9), spark.range(9), "id", spread_by=["id"])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("key", ["key", "id"])
def test_transform_by_key_matches_plain_aggregation(facts, key):
    def aggregate(df):
        return df.groupBy(key, F.col("id") % 7).count().groupBy(key).agg(F.max("count"))

    expected_df = aggregate(facts.filter(F.col(key).isNotNull()))
    assert collect_sorted(transform_by_key(facts, key, aggregate)) == collect_sorted(
        expected_df
    )


def test_exclude_people_distributes_identical_hot_key_rows(shuffling_spark):
    df = shuffling_spark.range(20_000, numPartitions=32)
    duplicates_df = df.select(F.lit("E1").alias("employee_id"))
    excluded_df = shuffling_spark.range(9).select(
        F.col("id").cast("string").alias("employee_id")
    )
    assert (
        largest_partition_share(exclude_people(checkpoint(duplicates_df), excluded_df))
        < 0.5
    )


def test_uniform_distribution_has_no_hot_keys(shuffling_spark):
    assert detect_hot_keys(shuffling_spark.range(20_000), "id") is None


def test_detects_large_number_of_hot_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    sample_df = session.range(15_000, numPartitions=1).select(
        (F.col("id") % 1500).alias("key")
    )
    assert (
        sample_df.filter(detect_hot_keys_in_sample(sample_df, "key")).count() == 15_000
    )


def test_row_numbers_are_consecutive_across_partitions(facts):
    ranked_df = with_row_numbers(facts, F.desc("key"), "id")
    expected = facts.orderBy(F.desc("key"), "id").collect()
    assert ranked_df.collect() == [
        (row_no, *row) for row_no, row in enumerate(expected, 1)
    ]
    assert largest_partition_share(ranked_df) < 0.4


def test_row_numbers_are_stable_after_shuffle_and_cache_loss(spark, facts):
    ranked_df = with_row_numbers(facts.repartition(7), F.desc("key"), "id")
    expected = ranked_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert ranked_df.filter("row_no > 0").collect() == expected


def test_top_n_assigns_ranks(facts):
    assert collect_by_key(get_top_n(facts, 3, F.desc("id")), "seq", "id") == {
        1: 19_999,
        2: 19_998,
        3: 19_997,
    }


def test_top_n_per_key_applies_limit_before_shuffle(facts):
    assert "row_number(), 1, Partial" in get_physical_plan(
        get_top_n_per_key(facts, ["key"], ["id"])
    )


def test_blocked_window_matches_native_window(facts):
    df = facts.filter("key IS NOT NULL")
    value = F.hash("id") % 1000
    blocked_window = BlockedWindow(["key"], ["id"], F.floor(F.col("id") / 300))
    native_window = Window.partitionBy("key").orderBy("id")
    preceding_window = native_window.rowsBetween(Window.unboundedPreceding, -1)
    for cumulative_fn, expected in [
        (blocked_window.sum_so_far, F.sum(value).over(native_window)),
        (blocked_window.max_so_far, F.max(value).over(native_window)),
        (blocked_window.max_before, F.max(value).over(preceding_window)),
    ]:
        result_df = cumulative_fn(df, x=value)
        assert collect_by_key(result_df, "id", "x") == collect_by_key(
            df.withColumn("x", expected), "id", "x"
        )
    assert largest_partition_share(result_df.filter("x IS NOT NULL")) < 0.45


def test_connected_components_span_partitions_and_long_chains(shuffling_spark):
    nodes = list(range(400))
    random.Random(1).shuffle(nodes)
    chain, star = nodes[:300], nodes[300:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    edges_df = shuffling_spark.createDataFrame(
        sorted(map(sorted, edges)), "low bigint, high bigint"
    )
    components_df = connected_components(edges_df, max_nodes_in_memory=60)
    expected = {
        node: min(group)
        for group in (chain, star)
        for node in group
        if node != min(group)
    }
    assert collect_by_key(components_df, "high", "low") == expected


@pytest.mark.parametrize(
    ("name", "wanted", "unwanted"),
    [
        ("compare_runs", "EqualTo(run_id,manual_20250409)", "nb_activities"),
        ("employee_report", "EqualTo(run_id,20260101020000)", "Python"),
        ("geo_alert_list", "StringStartsWith(cache_key,primary::)", "gross_salary"),
        ("row_hash_changes", "struct<activity_id:bigint,employee_id:string>", "Python"),
        ("kpi_by_bu", "struct<employee_id:string,business_unit:string>", "row_hash"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, empty_dir, name, wanted, unwanted
):
    plan = get_physical_plan(QUERIES[name](spark, empty_dir))
    assert wanted in plan and unwanted not in plan


@pytest.mark.parametrize(
    ("name", "pattern", "times"),
    [
        ("load_activities", r"FileScan.*comment_text.*/activities\.parquet", 1),
        ("quality_report", r"FileScan.*/activities\.parquet", 2),
        ("rewards_run_gated", r"FileScan parquet \[\w.*/store/activities/", 1),
        ("activity_log", r"Exchange.*start_date", 1),
        ("clean_sources", r"Window \[row_number", 2),
    ],
)
def test_expensive_operators_are_not_recomputed(
    spark, events, company_dir, name, pattern, times
):
    with events.watching() as plan_nodes:
        QUERIES[name](spark, company_dir)
    assert sum(bool(re.match(pattern, node)) for node in plan_nodes) == times


@pytest.fixture
def long_feed(spark, monkeypatch):
    """Return 20 activities each, 10 days apart, for 1,000 employees; target 1,000 rows per task."""
    monkeypatch.setattr(skew, "_ROWS_PER_CHAIN", 1000, raising=False)
    return spark.range(20_000).selectExpr(
        "id AS activity_id",
        "concat('E', id % 1000) AS employee_id",
        "timestampadd(DAY, 10 * (id DIV 1000), TIMESTAMP_NTZ '2025-01-01') AS start_date",
        "'Running' AS sport_type",
        "5000 AS distance_m",
        "1800 AS elapsed_seconds",
    )


def count_employee_shuffle_tasks(df):
    partition_counts = re.findall(
        r"employee_id#\d+, (\d+)\), REPARTITION_BY_NUM", get_physical_plan(df)
    )
    return max(map(int, partition_counts), default=0)


def test_rollup_parallelism_scales_with_input_size(long_feed, table):
    result_df = rollup(long_feed, table("employees", {}))
    assert count_employee_shuffle_tasks(result_df) >= 15
    assert collect_by_key(
        result_df.filter("totalled = 7"), "n_employees", "n_activities"
    ) == {1: 20}


def test_rolling_count_parallelism_scales_with_input_size(long_feed, table):
    employee_dfs = table("employees", {}), table("employee_sports", {})
    result_df = compute_rolling_qualification(*employee_dfs, long_feed, 15)
    assert count_employee_shuffle_tasks(result_df) >= 15
    assert result_df.collect() == [
        ("E1", 20, datetime(2025, 5, 21), datetime(2025, 7, 10))
    ]


@pytest.fixture
def feed_with_terminals(spark, long_feed):
    """Add 12 accounts, each with 4,000 hourly activities: 4x the task size but only 6% of rows."""
    terminals_df = spark.range(48_000).selectExpr(
        "-1 - id AS activity_id",
        "concat('T', id % 12) AS employee_id",
        "timestampadd(HOUR, id DIV 12, TIMESTAMP_NTZ '2025-04-01') AS start_date",
    )
    return terminals_df.unionByName(long_feed.select(*terminals_df.columns))


def test_hot_keys_with_small_row_share_do_not_create_oversized_partitions(
    feed_with_terminals,
):
    partitioned_df = transform_by_key(
        feed_with_terminals,
        "employee_id",
        lambda df: df.withColumn("task", F.spark_partition_id()),
        lambda hot_df: hot_df.withColumn("task", F.lit(-1)),
    )
    sizes = dict(partitioned_df.groupBy("task").count().collect())
    hot_row_count = sizes.pop(-1, 0)
    assert max(sizes.values()) <= 1000
    assert (hot_row_count, sum(sizes.values())) == (48_000, 20_000)


def test_rolling_counts_partition_hot_keys_by_block(feed_with_terminals, table):
    employee_rows = {"employee_id": "E1"}, {"employee_id": "T1"}
    employee_dfs = table("employees", *employee_rows), table(
        "employee_sports", *employee_rows
    )
    result_df = compute_rolling_qualification(
        *employee_dfs, feed_with_terminals, 3, timedelta(days=30)
    )
    assert re.search(
        r"hashpartitioning\(employee_id#\d+, _block", get_physical_plan(result_df)
    )
    assert sorted(result_df.collect()) == [
        ("E1", 3, datetime(2025, 1, 21), datetime(2025, 7, 10)),
        ("T1", 720, datetime(2025, 4, 1, 2), datetime(2025, 9, 14, 15)),
    ]


def test_large_activity_log_is_numbered_without_repartitioning(spark, events):
    """Half of the activities share a start time, some have a null start and a few are duplicated."""
    unique_df = spark.range(160_000).selectExpr(
        "id AS activity_id",
        """IF(id % 999 = 0, NULL, timestampadd(
            MICROSECOND, id % 2 * hash(id), TIMESTAMP_NTZ '2025-03-30 02:30:00')) AS start_date""",
    )
    with events.watching() as plan_nodes:
        log_df = activity_log(unique_df.union(unique_df.filter("activity_id % 50 = 0")))
        actual = log_df.toArrow().to_pydict()
    expected = (
        unique_df.orderBy(F.desc("start_date"), "activity_id").toArrow().to_pydict()
    )
    assert actual == {"row_no": list(range(1, 160_001)), **expected}
    assert not any(
        re.match("Exchange.*REPARTITION|Scan ExistingRDD", node) for node in plan_nodes
    )
    assert "Exchange" not in get_physical_plan(log_df)
    assert largest_partition_share(log_df.filter("row_no > 0")) < 0.45


def test_publish_tiers_joins_large_roster_without_shuffling_rewards(
    shuffling_spark, events, awkward_dir, tmp_path
):
    tables = Tables(shuffling_spark, awkward_dir)
    store = scratch_store(tables, "employees", "rewards", "run_log", *GEO_TABLES)
    with events.watching() as plan_nodes:
        publishing.publish_tiers(store, LAST_RUN, str(tmp_path))
    assert (
        sum(
            bool(re.match("FileScan.*prime_amount.*Bucketed: true", node))
            for node in plan_nodes
        )
        == 2
    )
    published = publishing.read_published_tiers(shuffling_spark, str(tmp_path))
    expected_df = tables["rewards"].join(tables["employees"], "employee_id")
    assert published["analyst", "rewards_pseudo"].count() == expected_df.count()
