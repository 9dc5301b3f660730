"""Sketch estimates stay within their error bounds, and samples are unbiased."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from movemerit.operators import profiling
from movemerit.operators.sampling import sample_per_group
from movemerit.queries import activities
from movemerit.queries.models import bonus_audit_sample
from movemerit.queries.sql import render_sql
from tests.builders import collect_by_key, collect_sorted
from tests.comparison import connect_duckdb


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def index_by_key(rows):
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def query_exact_results(data_dir, sql):
    return index_by_key(connect_duckdb(data_dir).sql(sql).fetchall())


def test_approx_active_employees_within_error_bound(spark, data_dir):
    sql = """
        SELECT sport_type, period, count(*), count(DISTINCT employee_id)
        FROM activities,
            unnest([strftime(start_date, '%Y-%m'), year(start_date)::TEXT, 'all']) p (period)
        WHERE employee_id IS NOT NULL GROUP BY ALL"""
    expected = {
        key: (n, approx_estimate(n_employees))
        for key, (n, n_employees) in query_exact_results(data_dir, sql).items()
    }
    assert (
        index_by_key(activities.approx_active_employees(spark, data_dir).collect())
        == expected
    )


def test_approx_feed_profile_within_error_bound(spark, data_dir):
    sql = """
        SELECT date_trunc('month', loaded_at)::DATE, name, count(*), count(*) - count(cell),
            count(DISTINCT cell)
        FROM (SELECT loaded_at, COLUMNS(* EXCLUDE (loaded_at))::TEXT FROM activities)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (loaded_at)))) GROUP BY ALL"""
    expected = {
        key: (*row[:2], approx_estimate(row[2]))
        for key, row in query_exact_results(data_dir, sql).items()
    }
    assert (
        index_by_key(activities.approx_feed_profile(spark, data_dir).collect())
        == expected
    )


def test_approx_quantiles_within_rank_error_bound(spark, data_dir):
    sql = """
        SELECT sport_type, metric, list(cell ORDER BY cell)
        FROM activities UNPIVOT (cell FOR metric IN (distance_m, elapsed_seconds)) GROUP BY ALL"""
    exact = query_exact_results(data_dir, sql)
    estimated = index_by_key(
        activities.approx_activity_quantiles(spark, data_dir).collect()
    )
    assert estimated.keys() == exact.keys()
    for key, (n, min_value, *estimates, max_value) in estimated.items():
        (values,) = exact[key]
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, estimate in zip(
            profiling.QUANTILES.values(), estimates, strict=True
        ):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1


def test_heavy_hitters_within_error_bound(spark, data_dir):
    sql = """
        SELECT sport_type, employee_id, count(*), sum(count(*)) OVER (PARTITION BY sport_type)
        FROM activities JOIN sport_catalog USING (sport_type)
        WHERE employee_id IS NOT NULL GROUP BY sport_type, employee_id"""
    exact = query_exact_results(data_dir, sql)
    estimated = index_by_key(
        activities.approx_heavy_accounts(spark, data_dir).collect()
    )
    assert {
        key for key, (n, total) in exact.items() if n >= total / 100
    } <= estimated.keys()
    for key, counts in estimated.items():
        n, total = exact[key]
        assert n >= total / 200 and counts == (pytest.approx(n, abs=total / 200), total)


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark, table):
    bucket = F.col("id") % 1000
    account = (
        F.when(bucket < 10, "1 %")
        .when(bucket < 14, "0.4 %")
        .when(bucket < 347, "a third")
    )
    activities_df = spark.range(300_000, numPartitions=24).select(
        F.lit("Running").alias("sport_type"),
        account.otherwise(F.col("id").cast("string")).alias("employee_id"),
    )
    heavy_hitters_df = profiling.find_heavy_hitters(
        activities_df, table("sport_catalog", {})
    )
    expected = {"1 %": 3000, "a third": 99_900}
    assert collect_by_key(
        heavy_hitters_df, "employee_id", "approx_rows"
    ) == pytest.approx(expected, abs=1500)


def test_audit_samples_five_percent_of_recipients_per_business_unit(spark, data_dir):
    sql = f"SELECT business_unit, employee_id, prime_amount FROM ({render_sql('bonus_list')})"
    recipients = query_exact_results(data_dir, sql)
    unit_sizes = Counter(unit for unit, _ in recipients)
    sample = bonus_audit_sample(spark, data_dir).collect()
    assert Counter(row[:3] for row in sample) == Counter(
        (unit, i + 1, n)
        for unit, n in unit_sizes.items()
        for i in range(math.ceil(n / 20))
    )
    assert len({row.employee_id for row in sample}) == len(sample)
    assert all(
        recipients[row.business_unit, row.employee_id] == row[4:] for row in sample
    )


def test_sample_is_unbiased_and_independent_of_row_order(shuffling_spark):
    df = shuffling_spark.range(100_001).withColumn("unit", F.lit(None).cast("string"))
    sample = collect_sorted(sample_per_group(df, "unit", "id", one_in=20))
    assert sorted(row.draw_no for row in sample) == list(range(1, 5002))
    for predicate in (lambda n: n % 2, lambda n: n < 50_000):
        assert sum(predicate(row.id) for row in sample) / 5001 == pytest.approx(
            0.5, abs=0.028
        )
    assert (
        collect_sorted(sample_per_group(df.orderBy(F.desc("id")), "unit", "id", 20))
        == sample
    )
