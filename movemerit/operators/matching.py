"""Fuzzy matching of misspelt labels and record linkage for duplicate employees."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions.text import lower_trim, null_if_empty
from movemerit.operators.components import connected_components
from movemerit.operators.skew import skew_aware_join, with_reliable_size_estimate
from movemerit.sources.scratch import materialize


def suggest_labels(
    df: DataFrame, column: str, known_labels: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unknown value with its count and closest label within ``max_edits``, if any.

    ``known_labels`` is a single-column DataFrame of any size. Each known label is split into
    ``max_edits + 1`` segments, so every match contains at least one of them unchanged, shifted by
    at most ``max_edits``. Joining on segments therefore finds all matches without a cross join.
    """
    known_labels = known_labels.toDF("label").distinct()
    labels = df.select(F.col(column).alias("label")).filter(F.col("label").isNotNull())
    counts = labels.groupBy("label").agg(F.count("*").alias("n_rows"))
    unknown_labels = materialize(counts.join(known_labels, "label", "left_anti"))

    def generate_segments(texts: DataFrame, tolerance: int) -> DataFrame:
        """Split labels into segments, varying the label length and offset by up to ``tolerance``."""

        def explode_range(centre: Column) -> Column:
            return F.explode(F.sequence(centre - tolerance, centre + tolerance))

        text = lower_trim(F.col("label"))
        length = F.col("size")
        index = F.col("index")
        start, end = (F.floor(i * length / (max_edits + 1)) for i in (index, index + 1))
        return (
            texts.select("label", explode_range(F.length(text)).alias("size"))
            .withColumn("index", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
            .withColumn("place", explode_range(start + 1))
            .select(
                "label",
                length,
                index,
                F.substr(text, F.col("place"), end - start).alias("piece"),
            )
            .distinct()
        )

    known_segments = (
        generate_segments(known_labels, 0)
        .withColumnRenamed("label", "suggestion")
        .hint("merge")
    )
    edit_distance = F.levenshtein(
        lower_trim(F.col("label")), lower_trim(F.col("suggestion")), max_edits
    )
    best_matches = (
        generate_segments(unknown_labels, max_edits)
        .join(known_segments, ["size", "index", "piece"])
        .filter(edit_distance >= 0)
        .groupBy("label")
        .agg(
            F.min(F.struct(edit_distance.alias("n_edits"), "suggestion")).alias(
                "nearest"
            )
        )
    )
    return unknown_labels.join(best_matches, "label", "left").select(
        F.lit(column).alias("column_name"),
        "label",
        "n_rows",
        "nearest.suggestion",
        "nearest.n_edits",
    )


def link_persons(employees: DataFrame) -> DataFrame:
    """Link matching records transitively and return ``person_id`` and ``n_records`` per employee.

    Two records match if they share a first name and at least two of last name, birth date and
    address. Each record is linked only to the minimum id with the same match key, so the number of
    edges grows linearly rather than quadratically.
    """
    first_name = null_if_empty(lower_trim(F.col("first_name")))
    match_fields = [
        null_if_empty(lower_trim(F.col("last_name"))),
        F.col("birth_date").cast("string"),
        null_if_empty(lower_trim(F.col("address"))),
    ]
    match_keys = (
        F.when(
            first_name.isNotNull() & field_a.isNotNull() & field_b.isNotNull(),
            F.array(first_name, F.lit(str(pair_index)), field_a, field_b),
        )
        for pair_index, (field_a, field_b) in enumerate(combinations(match_fields, 2))
    )
    employee_keys = employees.select(
        F.col("employee_id").alias("high"),
        F.explode(F.array(*match_keys)).alias("signature"),
    ).filter(F.col("signature").isNotNull())
    shared_keys = (
        employee_keys.groupBy("signature")
        .agg(F.min("high").alias("low"), F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    # Linked records always share a first name, so partitioning by name resolves most components
    # in the first local contraction. The rebalance hint splits skewed partitions.
    edges = (
        skew_aware_join(
            employee_keys,
            with_reliable_size_estimate(shared_keys),
            "signature",
            "inner",
            spread_by=["high"],
        )
        .filter(F.col("high") != F.col("low"))
        .select("high", "low", F.col("signature")[0].alias("name"))
        .hint("rebalance", "name")
        .sortWithinPartitions("name")
    )
    components = connected_components(edges).toDF("employee_id", "person_id")
    component_sizes = components.groupBy("person_id").agg(
        (F.count("*") + 1).alias("n_records")
    )
    linked = skew_aware_join(
        components, component_sizes, "person_id", spread_by=["employee_id"]
    ).unionByName(component_sizes.withColumn("employee_id", F.col("person_id")))
    return employees.join(linked, "employee_id", "left").select(
        "employee_id",
        F.coalesce("person_id", "employee_id").alias("person_id"),
        F.coalesce("n_records", F.lit(1)).alias("n_records"),
    )
