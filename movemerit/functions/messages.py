"""Build chat messages and their JSON payloads. Each function lists the columns it reads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from movemerit.functions.numbers import format_one_decimal, positive_part
from movemerit.functions.text import concat_text, null_if_empty
from movemerit.policy import Policy

# Fallback message values for sports missing from the catalog.
DEFAULT_LEAD_IN = "Activité réalisée —"
DEFAULT_EMOJI = "🏅"

# Shorter distances would be displayed as 0.0 km.
_MIN_DISPLAY_DISTANCE_M = 50

_TEXT_SCHEMA = "struct<type:string,text:string>"


def duration_text(seconds: Column) -> Column:
    """Format a duration as ``1h05``, or ``46 min`` under an hour; ``0 min`` if null or negative."""
    total_seconds = positive_part(seconds)
    hours = F.floor(total_seconds / 3600)
    minutes = F.floor(total_seconds % 3600 / 60).cast("string")
    return F.when(
        hours > 0, concat_text(hours, "h", F.lpad(minutes, 2, "0"))
    ).otherwise(concat_text(minutes, " min"))


def yearly_cost_text(amount: Column) -> Column:
    """Format a yearly cost as ``1,234 EUR / an``, using half-even rounding to whole euros."""
    return concat_text(F.format_number(F.bround(amount, 0), 0), " EUR / an")


def format_congratulation() -> Column:
    """Format the congratulation message for an activity.

    Reads first_name, last_name, lead_in, emoji, distance_m, elapsed_seconds and comment_text.
    """
    duration = duration_text(F.col("elapsed_seconds"))
    activity_summary = F.when(
        F.col("distance_m") >= _MIN_DISPLAY_DISTANCE_M,
        concat_text(
            "*",
            format_one_decimal(F.col("distance_m") / 1000),
            " km* en *",
            duration,
            "* !",
        ),
    ).otherwise(concat_text("*", duration, "* d'effort !"))
    full_name = concat_text("*", F.col("first_name"), " ", F.col("last_name"), "*")
    lead_in = concat_text("*", F.coalesce("lead_in", F.lit(DEFAULT_LEAD_IN)), "*")
    closing = concat_text(
        "Quelle énergie ! ", F.coalesce("emoji", F.lit(DEFAULT_EMOJI)), " 🔥"
    )
    comment = concat_text("_", null_if_empty(F.col("comment_text")), "_")
    return F.concat_ws(
        "\n",
        F.concat_ws(" ", full_name, F.lit("—"), lead_in, activity_summary, closing),
        comment,
    )


def build_activity_payload(brand: str) -> Column:
    """Build the JSON payload for an activity message. Reads message, start_text and unit_text."""
    footer = F.concat_ws(
        "  |  ",
        concat_text("📅 ", F.col("start_text")),
        concat_text("🏢 ", F.col("unit_text")),
        F.lit(f"⚡ *{brand}*"),
    )
    return _build_payload(
        _build_block("section", text=_build_text_object(F.col("message"))),
        _build_block("context", elements=F.array(_build_text_object(footer))),
        _build_block("divider"),
    )


def build_recap_payload(policy: Policy) -> Column:
    """Build the JSON payload for a run's recap.

    Reads date_text, n_total, n_prime, n_wellness, cost_text, n_alerts and dq_score.
    """
    title = F.lit(f"{policy.brand} : bilan des avantages sportifs")
    footer = concat_text(
        f"Version {policy.job_version} · qualité ", F.col("dq_score"), "/100"
    )
    return _build_payload(
        _build_block("header", text=_build_text_object(title, "plain_text")),
        _build_fields_section(date_text="Date", n_total="Effectif"),
        _build_fields_section(
            n_prime=f"Primes à {policy.rate_label}",
            n_wellness="Bénéficiaires bien-être",
        ),
        _build_fields_section(
            cost_text="Coût des primes", n_alerts="Trajets à vérifier"
        ),
        _build_block("divider"),
        _build_block("context", elements=F.array(_build_text_object(footer))),
    )


def _build_fields_section(**labels: str) -> Column:
    fields = (
        _build_text_object(concat_text(f"*{label}*\n", F.col(column)))
        for column, label in labels.items()
    )
    return _build_block("section", fields=F.array(*fields))


def _build_text_object(content: Column, text_type: str = "mrkdwn") -> Column:
    return F.struct(F.lit(text_type).alias("type"), content.alias("text"))


def _build_block(
    block_type: str,
    text: Column | None = None,
    fields: Column | None = None,
    elements: Column | None = None,
) -> Column:
    """Build a message block with a fixed schema.

    Array elements must share one type, so unused fields are null and ``to_json`` omits them.
    """
    return F.struct(
        F.lit(block_type).alias("type"),
        F.lit(text).cast(_TEXT_SCHEMA).alias("text"),
        F.lit(fields).cast(f"array<{_TEXT_SCHEMA}>").alias("fields"),
        F.lit(elements).cast(f"array<{_TEXT_SCHEMA}>").alias("elements"),
    )


def _build_payload(*blocks: Column) -> Column:
    return F.to_json(
        F.struct(F.array(*blocks).alias("blocks")), {"ignoreNullFields": "true"}
    )
