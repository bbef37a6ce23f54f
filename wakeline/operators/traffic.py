"""Aggregate traffic volume by area and by hour."""

from dataclasses import fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    zeroifnull,
)

from wakeline.functions.coerce import floor_to_interval
from wakeline.functions.literals import names_where
from wakeline.operators.balance import join_lookup
from wakeline.operators.history import HOUR_S
from wakeline.settings import BoundingBox

GRID_DEGREES = 5
# Theta sketches are exact up to 2 ** SKETCH_BITS distinct values and within about 1% above that.
SKETCH_BITS = 14

_BOUND_COLUMNS = [field.name for field in fields(BoundingBox)]


def join_states_to_areas(states: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each state to every bounding box that contains it.

    Boxes are exploded into the grid cells they overlap and the cell is used as the join key, so
    each state is compared only with nearby boxes.
    """
    area_cells = (
        areas.filter("lamin <= lamax and lomin <= lomax")
        .withColumn(
            "grid_row",
            explode(sequence(_grid_index("lamin", 90), _grid_index("lamax", 90))),
        )
        .withColumn(
            "grid_col",
            explode(sequence(_grid_index("lomin", 180), _grid_index("lomax", 180))),
        )
    )
    indexed_states = states.withColumns(
        {
            "grid_row": _grid_index("latitude", 90),
            "grid_col": _grid_index("longitude", 180),
        }
    )
    return (
        join_lookup(indexed_states, area_cells, ["grid_row", "grid_col"])
        .filter(
            "latitude between lamin and lamax and longitude between lomin and lomax"
        )
        .drop("grid_row", "grid_col")
    )


def count_by_area(states: DataFrame, areas: DataFrame) -> DataFrame:
    """Count states, aircraft and snapshots per area; counts are null if a bound is missing."""
    positions = states.select("icao24", "source_snapshot", "latitude", "longitude")
    count_exprs = {
        "states": count("*"),
        "aircraft": count_distinct("icao24"),
        "snapshots": count_distinct("source_snapshot"),
    }
    area_counts = (
        join_states_to_areas(positions, areas.select("area_id", *_BOUND_COLUMNS))
        .groupBy("area_id")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    missing_bounds = names_where(
        {bound: col(bound).isNull() for bound in _BOUND_COLUMNS}
    )
    return (
        areas.select("area_id", missing_bounds.alias("missing_bounds"))
        .join(area_counts, "area_id", "left")
        .selectExpr(
            "area_id",
            "missing_bounds",
            *[
                f"if(size(missing_bounds) = 0, coalesce({n}, 0), null) as {n}"
                for n in count_exprs
            ],
        )
    )


def approx_distinct_by_hour(states: DataFrame) -> DataFrame:
    """Estimate distinct aircraft and countries per hour, plus an overall row with a null hour.

    The overall row merges the hourly sketches, so the states are read once.
    """
    sketch_columns = {"aircraft": "icao24", "countries": "origin_country"}
    hourly = (
        states.filter("last_contact is not null")
        .groupBy(floor_to_interval(col("last_contact"), HOUR_S).alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            *[
                _distinct_sketch(column).alias(name)
                for name, column in sketch_columns.items()
            ],
        )
    )
    overall = hourly.agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *[theta_union_agg(name, SKETCH_BITS).alias(name) for name in sketch_columns],
    )
    sketches = hourly.unionByName(overall, allowMissingColumns=True)
    return sketches.withColumns(
        {name: theta_sketch_estimate(name) for name in sketch_columns}
    )


def _distinct_sketch(column: str) -> Column:
    # Theta sketches ignore empty strings, so add a prefix to count them like any other value.
    return theta_sketch_agg(concat(lit("."), column), SKETCH_BITS)


def _grid_index(coordinate: str, limit: int) -> Column:
    """Return the grid index of a coordinate after clamping it to ``[-limit, limit]``."""
    return F.expr(
        f"floor(greatest(-{limit}, least({limit}, {coordinate})) / {GRID_DEGREES})"
    )
