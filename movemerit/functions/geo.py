"""Column expressions for coordinates, distances and commute validation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from movemerit.functions.numbers import format_one_decimal
from movemerit.functions.text import concat_text
from movemerit.policy import CYCLE, WALK

EARTH_RADIUS_KM = 6371.0

# Commute validation statuses.
OK = "OK"
ALERT = "ALERTE"
UNKNOWN = "INCONNU"
NOT_CHECKED = "N/A"

Position = tuple[Column | float, Column | float]


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that both coordinates are finite. NaN also fails, as Spark orders it above infinity."""
    return (F.abs(lat) < math.inf) & (F.abs(lon) < math.inf)


def haversine_km(start: Position, end: Position) -> Column:
    """Compute the great-circle distance between two (latitude, longitude) pairs given in degrees."""
    lat_a, lon_a, lat_b, lon_b = (
        F.radians(F.lit(degrees)) for degrees in (*start, *end)
    )
    lat_term = F.pow(F.sin((lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin((lon_b - lon_a) / 2), 2)
    half_chord = F.sqrt(F.abs(lat_term + F.cos(lat_a) * F.cos(lat_b) * lon_term))
    # ``least`` skips nulls, so without this guard null coordinates would still yield a distance.
    has_coordinates = (lat_a + lon_a + lat_b + lon_b).isNotNull()
    return F.when(
        has_coordinates, 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))
    )


def rounded_km(distance: Column) -> Column:
    """Round a distance to the two decimal places used for storage and validation."""
    return distance.cast("decimal(7,2)")


def distance_limit(
    mode: Column, walk_km: Column | float, cycle_km: Column | float
) -> Column:
    """Return the maximum plausible commute distance for a mode, or null for unchecked modes."""
    return F.when(mode == WALK, walk_km).when(mode == CYCLE, cycle_km).cast("double")


def commute_status(distance_km: Column, limit_km: Column) -> Column:
    """Return the validation status for a commute distance. The limit is inclusive."""
    distance = distance_km.cast("double")
    return (
        F.when(limit_km.isNull(), NOT_CHECKED)
        .when(distance.isNull() | F.isnan(distance), UNKNOWN)
        .when(distance <= limit_km, OK)
        .otherwise(ALERT)
    )


def commute_reason(status: Column, distance_km: Column, limit_km: Column) -> Column:
    """Build the message that explains a commute status to HR."""
    distance = format_one_decimal(distance_km)
    limit = format_one_decimal(limit_km)
    return (
        F.when(status == NOT_CHECKED, "Mode non contrôlé")
        .when(status == UNKNOWN, "Distance non calculable")
        .when(status == OK, concat_text(distance, " km <= ", limit, " km"))
        .otherwise(concat_text(distance, " km > ", limit, " km — déclaration suspecte"))
    )
