"""Distance, bounding box and dead reckoning expressions over the standard state columns."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, expr, nanvl, pi, sqrt, when

from wakeline.settings import BoundingBox

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_320
FORECAST_HORIZON_S = 90
# Keeps the longitude displacement finite near the poles.
MIN_LATITUDE_COSINE = 0.05


class Forecast(NamedTuple):
    """Predicted position assuming constant course, speed and vertical rate."""

    latitude: Column
    longitude: Column
    altitude_m: Column


def great_circle_m(start: str, end: str) -> Column:
    """Return the haversine distance in metres, or null if any coordinate is null.

    ``start`` and ``end`` are column prefixes: ``"target_"`` selects ``target_latitude``
    and ``target_longitude``, and ``""`` selects ``latitude`` and ``longitude``.
    """
    haversine = expr(
        f"pow(sin(radians({end}latitude - {start}latitude) * 0.5D), 2)"
        f" + cos(radians({start}latitude)) * cos(radians({end}latitude))"
        f" * pow(sin(radians({end}longitude - {start}longitude) * 0.5D), 2)"
    )
    half_angle = nanvl(asin(sqrt(F.abs(haversine))), pi() / 2)
    return half_angle * (2 * EARTH_RADIUS_M)


def inside(bbox: BoundingBox) -> Column:
    """Return whether a state is within the bounding box, or null if it has no position."""
    return col("latitude").between(bbox.lamin, bbox.lamax) & col("longitude").between(
        bbox.lomin, bbox.lomax
    )


def reported_altitude() -> Column:
    """Return barometric altitude, falling back to geometric altitude when null or zero."""
    return expr("if(baro_altitude != 0, baro_altitude, geo_altitude)")


def has_forecast_inputs() -> Column:
    """Return whether a state has the position, speed and course required for dead reckoning."""
    return expr(
        "latitude is not null and longitude is not null"
        " and velocity is not null and true_track is not null"
    )


def course_displacement(
    velocity: Column, horizon_s: int = FORECAST_HORIZON_S
) -> tuple[Column, Column]:
    """Return the (north, east) displacement in degrees on the current course at the given speed."""
    degrees = velocity * horizon_s / METRES_PER_DEGREE
    cos_latitude = expr(f"greatest(cos(radians(latitude)), {MIN_LATITUDE_COSINE}D)")
    north = degrees * expr("cos(radians(true_track))")
    east = degrees * expr("sin(radians(true_track))") / cos_latitude
    return north, east


def dead_reckoning(horizon_s: int = FORECAST_HORIZON_S) -> Forecast:
    """Extrapolate a position with a planar approximation. Results are not wrapped or clamped."""
    has_inputs = has_forecast_inputs()
    north, east = course_displacement(col("velocity"), horizon_s)
    return Forecast(
        latitude=when(has_inputs, col("latitude") + north),
        longitude=when(has_inputs, col("longitude") + east),
        altitude_m=forecast_altitude(horizon_s),
    )


def forecast_altitude(horizon_s: int = FORECAST_HORIZON_S) -> Column:
    """Return the ``dead_reckoning`` altitude, treating a null vertical rate as level flight."""
    climb = expr(f"coalesce(vertical_rate, 0) * {horizon_s}")
    return when(has_forecast_inputs(), reported_altitude() + climb)
