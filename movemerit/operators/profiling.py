"""Approximate profiling of the full feed. Tasks shuffle bounded-size sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions.dates import month_start
from movemerit.operators.activities import with_catalog

# 2**14 registers give a standard error of 0.8 % and use at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_active_employees(activities: DataFrame) -> DataFrame:
    """Count rows and estimate distinct employees per sport by month, year and overall (``all``).

    Yearly and overall estimates merge the monthly sketches, so the feed is read and hashed once.
    """
    monthly = (
        activities.filter(F.col("employee_id").isNotNull())
        .groupBy("sport_type", month_start(F.col("start_date")).alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            _distinct_sketch("employee_id").alias("people"),
        )
    )
    date_text = F.col("month").cast("string")
    periods = F.array(
        F.substring_index(date_text, "-", 2),
        F.substring_index(date_text, "-", 1),
        F.lit("all"),
    )
    return (
        monthly.withColumn("period", F.explode(periods))
        .groupBy("sport_type", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("approx_employees"),
        )
    )


def estimate_quantiles_by_sport(
    activities: DataFrame,
    metrics: Sequence[str],
    quantiles: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quantiles, per sport and metric."""
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        activities.unpivot("sport_type", list(metrics), "metric", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("sport_type", "metric")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("value").alias("max_value"),
        )
    )


def find_heavy_hitters(
    activities: DataFrame, catalog: DataFrame, share: float = 0.01
) -> DataFrame:
    """Find all accounts with at least ``share`` of a known sport's rows, and none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows. It is sized
    to keep the error below ``share / 4``, and the cutoff is midway between the two thresholds.
    """
    max_accounts = F.lit(math.ceil(2 / share))
    n_counters = F.lit(math.ceil(16 / share))
    top_k = F.call_function(
        "approx_top_k", F.col("employee_id"), max_accounts, n_counters
    )
    return (
        with_catalog(activities, catalog, "left_semi")
        .filter(F.col("employee_id").isNotNull())
        .groupBy("sport_type")
        .agg(top_k.alias("top"), F.count("*").alias("sport_total"))
        .select(
            "sport_type",
            F.inline("top").alias("employee_id", "approx_rows"),
            "sport_total",
        )
        .filter(F.col("approx_rows") >= F.col("sport_total") * 0.75 * share)
    )


def profile_by_month(df: DataFrame, time_col: str) -> DataFrame:
    """Count each other column's rows, nulls and approximate cardinality by ``time_col`` month."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(name).isNull()).alias("n_null"),
            F.hll_sketch_estimate(_distinct_sketch(name)).alias("approx_distinct"),
        )
        for name in df.columns
        if name != time_col
    )
    return (
        df.groupBy(month_start(F.col(time_col)).alias("month"))
        .agg(F.array(*profiles).alias("profiles"))
        .select("month", F.inline("profiles"))
    )


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch from hashes, since sketches support few types and skip empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _HLL_LG_CONFIG_K
    )
