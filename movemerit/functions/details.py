"""Parse the run log's ``details_json``, which has two schema versions and may be malformed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from movemerit.functions.numbers import zero_if_null


def parse_details(json_text: Column) -> Column:
    """Parse a JSON object as a variant. Null, malformed or non-object JSON yields ``{}``."""
    # Spark's parser stops after the first value. Wrap the input in an array to reject trailing text.
    wrapped = F.try_parse_json(F.concat(F.lit("[["), json_text, F.lit("],true]")))
    is_single_object = (
        json_text.rlike(r"\A\s*\{")
        & F.try_variant_get(wrapped, "$[0][1]", "variant").isNull()
        & F.try_variant_get(wrapped, "$[1]", "boolean")
    )
    return F.coalesce(
        F.when(is_single_object, F.try_variant_get(wrapped, "$[0][0]", "variant")),
        _parse_known_fields(json_text),
        F.parse_json(F.lit("{}")),
    )


def extract_checks(details: Column) -> Column:
    """Extract the ``checks`` array, falling back to ``dq_checks`` and then to null."""
    return F.coalesce(
        F.try_variant_get(details, "$.checks", "array<variant>"),
        F.try_variant_get(details, "$.dq_checks", "array<variant>"),
    )


def rule_count(details: Column, field_name: str) -> Column:
    """Extract ``total`` or ``passed`` from the expectation summary, or 0 if not a whole number."""
    # In JSON, strings stay quoted and booleans stay true/false, so only numbers cast to double.
    json_value = F.to_json(
        F.try_variant_get(details, f"$.ge_summary.{field_name}", "variant")
    )
    number = json_value.try_cast("double")
    return zero_if_null(F.when(number == F.rint(number), number.try_cast("int")))


def _parse_known_fields(json_text: Column) -> Column:
    """Parse only the known fields, using an explicit schema.

    Variant parsing fails on any duplicate key, whereas a struct ignores fields outside its schema.
    """
    field_names = (
        "score",
        "blocking",
        "checks",
        "volumes",
        "dq_checks",
        "ge_summary",
        "excel_path",
    )
    schema = f"details struct<{', '.join(f'{name} variant' for name in field_names)}>, ended boolean"
    wrapped = F.concat(F.lit('{"details":'), json_text, F.lit(',"ended":true}'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(wrapped, schema, strict_options)
    return F.when(parsed.ended, F.try_parse_json(F.to_json(parsed.details)))
